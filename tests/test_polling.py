"""Tests for polling a table that receives new rows between and during streaming runs."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

import keyfan
from keyfan import Scan
from tests.databases import ITEM_SCHEMA, ITEMS, fail_on
from tests.results import bag

SCAN_BY_LABEL = Scan("items", ["label"])
AMOUNT_IN_QUARTERS_SQL = "CAST(amount * 4 AS INTEGER)"
INITIAL_ROWS = [row for row in ITEMS if (row[3] or 0) <= 9]


@pytest.fixture
def mirror(spark, tmp_path):
    """Provide a function that streams to the same Parquet sink on each call and returns all rows in the sink."""

    def run_stream(stream_df):
        writer = stream_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "progress")
        ).trigger(availableNow=True)
        writer.start(str(tmp_path / "mirror"), "parquet").awaitTermination()
        return bag(spark.read.schema(ITEM_SCHEMA).parquet(str(tmp_path / "mirror")))

    return run_stream


def test_stream_delivers_rows_exactly_once_after_failure(duck, mirror):
    def poll(rows, before_statement=None):
        return mirror(
            keyfan.stream_scan(
                duck.with_items(rows).source(before_statement),
                SCAN_BY_LABEL,
                AMOUNT_IN_QUARTERS_SQL,
            )
        )

    assert poll(INITIAL_ROWS) == bag(INITIAL_ROWS)
    assert (
        sum(sql.startswith("SELECT * FROM items") for sql, _ in duck.log.statements())
        == 4
    )
    with pytest.raises(StreamingQueryException, match="went away"):
        poll(ITEMS, fail_on(36))
    assert poll(ITEMS) == poll(ITEMS) == bag(ITEMS)


def test_stream_polls_initially_empty_table_with_offset_lag(spark, sqlite):
    stream_df = keyfan.stream_scan(
        sqlite.with_items([]).source(),
        sqlite.declare(SCAN_BY_LABEL),
        "id",
        until="MAX(id) - 5",
    )
    query = (
        stream_df.writeStream.format("memory")
        .queryName("followed")
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        for start in (0, 35):
            query.processAllAvailable()
            sqlite.insert(
                "items", [row for row in ITEMS if start <= row[0] < start + 35]
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert bag(spark.table("followed")) == bag(row for row in ITEMS if row[0] <= 64)


def test_mirror_includes_late_rows_with_equal_or_null_watermark(duck, open_table):
    first_ts = datetime(2024, 3, 10, 2, 30)
    second_ts = datetime(2024, 3, 10, 2, 31)
    rows = []
    for new_rows in (
        [(1, first_ts)],
        [(2, first_ts), (3, None), (4, second_ts), (1, first_ts)],
        [(4, second_ts), (3, None)],
        [],
    ):
        rows += new_rows
        source = duck.load("events", "id int, stored timestamp_ntz", rows).source()
        keyfan.mirror_table(
            source, Scan("events", ["id"]), "stored", open_table()
        ).awaitTermination()
        assert bag(open_table().read().drop("run_no")) == bag(rows)


def test_stream_rejects_unsupported_sources_and_scans(duck, derby):
    for source, scan in [
        (derby.source(), SCAN_BY_LABEL),
        (duck.source(max_connections=2), SCAN_BY_LABEL),
        (duck.source(), Scan("items", ["label"], select="COUNT(*)")),
        (duck.source(), Scan("items", ["label", "channel"])),
    ]:
        with pytest.raises(ValueError):
            keyfan.stream_scan(source, scan, "id")
