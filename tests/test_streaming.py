"""Tests for micro-batch processing and recovery from crashes just before or after a commit."""

import math
import random
import uuid
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

import keyfan
from keyfan import Lookup, Scan, files
from tests.databases import ITEM_SCHEMA, ITEMS, write_parquet
from tests.results import bag

SCHEMA = "id bigint, label string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes one file (one micro-batch) per list of rows and returns a stream of all files."""

    def add_micro_batches(*micro_batches):
        for rows in micro_batches:
            write_parquet(
                tmp_path / "inbox" / f"{uuid.uuid4().hex}.parquet", SCHEMA, rows
            )
        return (
            spark.readStream.schema(SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "inbox"))
        )

    return add_micro_batches


@pytest.fixture(params=["before the commit", "after the commit"])
def crash_and_restart(request, monkeypatch):
    """Provide a function that crashes a stream before or after its first sink commit, then reruns it to completion."""
    original_publish = files.publish

    def publish_and_crash(spark, location, content):
        if request.param == "after the commit":
            original_publish(spark, location, content)
        raise OSError("power cut")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(files, "publish", publish_and_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.mark.parametrize("database", ["duck", "sqlite"])
def test_lookup_requests_are_processed_exactly_once(
    request, database, deliver, open_table, crash_and_restart
):
    source = request.getfixturevalue(database).with_items().source()
    lookup = Lookup(
        "SELECT id AS item FROM items WHERE label = ?", ["label"], schema="item bigint"
    )

    def start_query():
        return keyfan.answer_requests(source, lookup, deliver(), ["id"], open_table())

    deliver([(1, "A"), (1, "A"), (2, None)])
    start_query().awaitTermination()
    deliver([(3, "A"), (1, "A")], [(4, "?"), (3, "A")])
    crash_and_restart(start_query)
    matched_requests = [(1, "A"), (3, "A"), (4, "?")]
    expected = [
        (request_id, row[0])
        for request_id, label in matched_requests
        for row in ITEMS
        if row[1] == label
    ]
    assert bag(open_table().read()) == bag(expected)


def test_change_events_apply_inserts_updates_and_deletes(
    spark, duck, deliver, open_table, crash_and_restart
):
    stale_rows = [(item_id, "old", 0, 0.0) for item_id in (1, 1, 2, 2, 99)]
    open_table().replace(spark.createDataFrame(stale_rows, ITEM_SCHEMA))
    source = duck.with_items().source()

    def start_query():
        return keyfan.follow_changes(
            source, Scan("items", ["id"], batch_size=5), deliver(), open_table()
        )

    deliver([(1, None), (1, None)])
    start_query().awaitTermination()
    deliver([(99, None), (1, None)], [(5, None), (100, None)])
    crash_and_restart(start_query)
    assert bag(open_table().read()) == bag([ITEMS[1], ITEMS[5], *stale_rows[2:4]])


def test_key_catalog_counts_each_row_exactly_once(
    deliver, open_table, crash_and_restart
):
    def start_query():
        return keyfan.maintain_key_catalog(deliver(), ["label"], "id", open_table())

    deliver([(5, "a"), (5, "a"), (None, None), (7, "")])
    start_query().awaitTermination()
    deliver([(1, "a"), (None, None)], [(9, "a"), (2, "A")])
    crash_and_restart(start_query)
    assert bag(open_table().read()) == bag(
        [("a", 4, 1, 9), (None, 2, None, None), ("", 1, 7, 7), ("A", 1, 2, 2)]
    )


def test_batches_are_full_regardless_of_micro_batch_boundaries(
    deliver, open_table, crash_and_restart
):
    key_counts = {"hot": 43, None: 10, "": 3, "a": 6}
    rows = [(i // 2, label) for i, label in enumerate(Counter(key_counts).elements())]
    random.Random(2).shuffle(rows)

    def start_query():
        return keyfan.collect_batches(deliver(), ["label"], "id", 5, open_table())

    deliver(rows[:4], [], rows[4:30])
    start_query().awaitTermination()
    deliver(rows[30:31], rows[31:])
    crash_and_restart(start_query)
    assert [len(batch.items) for batch in open_table().read().collect()] == [5] * 11

    keyfan.flush_batches(open_table())
    keyfan.flush_batches(open_table())
    batches = open_table().read().collect()
    expected_batch_ids = [
        (label, i)
        for label, count in key_counts.items()
        for i in range(math.ceil(count / 5))
    ]
    assert bag(batch[:2] for batch in batches) == bag(expected_batch_ids)
    assert bag((item, batch.label) for batch in batches for item in batch.items) == bag(
        rows
    )
    assert all(batch.items == sorted(batch.items) for batch in batches)


def test_batch_ids_are_not_reused_after_flush(deliver, open_table):
    for rows in ([(None, "a")], [(2, "a"), (2, "a"), (2, "a")]):
        keyfan.collect_batches(
            deliver(rows), ["label"], "id", 2, open_table()
        ).awaitTermination()
        keyfan.flush_batches(open_table())
    assert sorted(open_table().read().collect()) == [
        ("a", 0, [None]),
        ("a", 1, [2, 2]),
        ("a", 2, [2]),
    ]
    with pytest.raises(ValueError, match="batch size"):
        keyfan.collect_batches(deliver(), ["label"], "id", 3, open_table())


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, deliver, open_table
):
    query = keyfan.maintain_key_catalog(
        deliver([(1, "a")]), ["label"], "id", open_table()
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
