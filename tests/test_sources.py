"""Tests for connection handling, retries and query plans of each source type."""

import os
import sqlite3
import subprocess
import sys
import time
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

import keyfan
from keyfan import ConnectionSettings, DbApiSource, Dialect, JdbcSource, Lookup, Scan
from keyfan.cluster import get_shared_dir
from keyfan.plans.statement import Statement
from keyfan.sources.cursors import Session
from keyfan.sources.dialects import get_dialect
from tests.databases import ITEMS, TYPED_KEYS, fail_on
from tests.results import bag, get_query_plan, get_partition_sizes

SCAN_BY_LABEL = Scan("items", ["label"])


@pytest.mark.parametrize(
    "build",
    [
        lambda spark: DbApiSource(spark, None),
        lambda spark: DbApiSource(spark, dict, paramstyle="dollar"),
        lambda spark: DbApiSource(spark, dict, max_connections=0),
        lambda spark: DbApiSource(spark, dict, retry_wait=-1),
        lambda spark: JdbcSource(spark, None),
        lambda spark: JdbcSource(spark, "postgresql://host/name"),
    ],
)
def test_invalid_connection_settings_are_rejected(spark, build):
    with pytest.raises(ValueError):
        build(spark)


def test_connection_settings_repr_hides_arguments():
    # Dummy password, used only in this test.
    assert "swordfish" not in repr(
        ConnectionSettings("sqlite3", {"password": "swordfish"})
    )


def test_fetches_are_distributed_across_tasks(duck):
    assert (
        len(
            get_partition_sizes(
                keyfan.keyed_scan(duck.with_items().source(tasks=5), SCAN_BY_LABEL)
            )
        )
        == 5
    )


def test_task_count_scales_with_fetch_count(sqlite):
    source = sqlite.with_items([(i, "a", 0, 0.0) for i in range(2560)]).source()
    assert (
        get_partition_sizes(
            keyfan.keyed_scan(source, sqlite.declare(Scan("items", ["id"])))
        )
        == [256] * 10
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_connection_limit_is_enforced_after_union_and_repartition(duck, limit):
    source = duck.with_items().source(
        lambda *_: time.sleep(0.1), max_connections=limit, tasks=6
    )
    df = keyfan.keyed_scan(source, SCAN_BY_LABEL)
    assert bag(df.union(df).repartition(8)) == bag(ITEMS * 2)
    assert max(duck.log.open_connections()) == limit
    assert duck.log.open_connections()[-1] == 0


def test_connection_limit_is_shared_across_exported_tables(duck, tmp_path):
    source = duck.with_items().source(max_connections=2)
    keyfan.export_tables(
        source,
        {"a": SCAN_BY_LABEL, "b": SCAN_BY_LABEL, "c": SCAN_BY_LABEL},
        str(tmp_path / "out"),
    )
    assert max(duck.log.open_connections()) <= 2


def test_parallelism_is_task_count_capped_by_connection_limit(derby):
    assert derby.source(tasks=7, max_connections=3).parallelism == 3
    assert (
        len(
            get_partition_sizes(
                keyfan.range_scan(
                    derby.with_items().source(tasks=7), Scan("items", ["id"])
                )
            )
        )
        == 7
    )


def test_speculative_tasks_count_towards_connection_limit():
    mock_spark = SimpleNamespace(conf={"spark.speculation": "true"})
    assert DbApiSource(mock_spark, dict, max_connections=9).parallelism == 4
    with pytest.raises(ValueError, match="speculation"):
        DbApiSource(mock_spark, dict, max_connections=1)


def test_connections_are_released_after_failure(duck):
    df = keyfan.keyed_scan(
        duck.with_items().source(fail_on("O'B"), tasks=1), SCAN_BY_LABEL
    )
    with pytest.raises(Exception, match="went away"):
        df.collect()
    assert duck.log.open_connections()[-1] == 0


def test_task_retry_does_not_drop_or_duplicate_rows(duck, tmp_path):
    failure_marker = tmp_path / "failed"

    def fail_once(_, params):
        if "区画" in params and not failure_marker.exists():
            failure_marker.touch()
            raise ConnectionError("the database went away")

    assert bag(
        keyfan.extract(duck.with_items().source(fail_once), SCAN_BY_LABEL)
    ) == bag(ITEMS)
    assert failure_marker.exists()


def test_retry_backoff_recovers_from_transient_outage(duck, tmp_path):
    outage_marker = tmp_path / "outage"

    def fail_for_two_seconds(_, params):
        if params and not outage_marker.exists():
            outage_marker.touch()
        if params and time.time() < outage_marker.stat().st_mtime + 2:
            raise ConnectionError("the database went away")

    source = duck.with_items().source(fail_for_two_seconds, retry_wait=2)
    assert bag(keyfan.keyed_scan(source, SCAN_BY_LABEL)) == bag(ITEMS)
    assert outage_marker.exists()


def test_keys_are_discovered_once_across_multiple_actions(duck):
    df = keyfan.keyed_scan(duck.with_items().source(), SCAN_BY_LABEL)
    assert df.count() == df.count()
    assert len(duck.log.statements()) - len(duck.log.fetches()) == 1


def test_keys_are_stable_after_executor_and_shuffle_file_loss(spark, duck):
    df = keyfan.keyed_scan(
        duck.with_items().source(), Scan("items", ["label"], batch_size=2)
    )
    assert bag(df) == bag(ITEMS)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    duck.with_items([*ITEMS, (99, "!new key", 0, 0.0)])
    assert bag(df) == bag(ITEMS)


def test_results_of_unknown_size_are_not_broadcast(spark, duck):
    source = duck.with_items().source()
    scan_df = keyfan.keyed_scan(source, SCAN_BY_LABEL)
    lookup_df = keyfan.look_up(
        source, Lookup("SELECT * FROM items WHERE id > ?", ["id"]), spark.range(1)
    )
    for df in (scan_df, lookup_df, keyfan.query_scan(source, "SELECT * FROM items")):
        assert "Broadcast" not in get_query_plan(
            spark.range(10**9).join(df.select("id"), "id")
        )


def test_results_and_key_batches_can_span_arrow_batches(sqlite, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    scan = sqlite.declare(Scan("items", ["id"], batch_size=10))
    assert bag(
        keyfan.keyed_scan(sqlite.with_items().source(fetch_size=2), scan)
    ) == bag(ITEMS)
    assert len(sqlite.log.fetches()) == 7


@pytest.mark.parametrize("size, params", [("10000000", ()), ("?", (10_000_000,))])
def test_read_streams_rows_before_query_completes(duck, size, params):
    row_counts = []

    def record_row_count(values):
        row_counts.append(len(values))
        return values

    connection = duck.settings()()
    connection.create_function(
        "counted", record_row_count, ["BIGINT"], "BIGINT", type="arrow"
    )
    statement = Statement(f"SELECT counted(n) FROM range({size}) numbers (n)", params)
    with Session(lambda: connection, "qmark", 1000) as session:
        batches = session.read(statement, pa.schema([("n", pa.int64())]))
        assert next(batches).num_rows == 1000
        assert sum(row_counts) < 3_000_000
        assert sum(batch.num_rows for batch in batches) == 10_000_000 - 1000


def test_read_propagates_error_after_first_batch(duck):
    sql = "SELECT CASE WHEN n < ? THEN n ELSE error('the database went away') END FROM range(10000000) numbers (n)"
    with Session(duck.settings(), "qmark", 1000) as session:
        batches = session.read(
            Statement(sql, (9_000_000,)), pa.schema([("n", pa.int64())])
        )
        assert next(batches).num_rows == 1000
        with pytest.raises(Exception, match="went away"):
            list(batches)


def test_schema_is_inferred_for_non_arrow_driver_despite_leading_nulls(sqlite):
    rows = [
        *[(None, None, 0, 0.5)] * 150,
        (2**53, None, 1, 1.0),
        (2**53 + 1, None, 1, 1.0),
    ]
    df = keyfan.keyed_scan(
        sqlite.with_items(rows).source(), Scan("items", ["label", "id"])
    )
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,label:string,channel:bigint,amount:double>"
    )
    assert bag(df) == bag(rows)


def test_text_and_numbers_are_cast_to_declared_types(sqlite):
    sql = "SELECT '2024-02-29', '2024-02-29 01:02:03.000004', 1"
    schema = "a date, b timestamp_ntz, c boolean"
    df = keyfan.query_scan(sqlite.with_items().source(), sql, schema=schema)
    assert bag(df) == bag(
        [(date(2024, 2, 29), datetime(2024, 2, 29, 1, 2, 3, 4), True)]
    )


@pytest.mark.parametrize("sql", ["SELECT 1.5", "SELECT 3000000000", "SELECT 1, 2"])
def test_read_fails_on_schema_mismatch(sqlite, sql):
    with Session(sqlite.settings(), "qmark", 10) as session, pytest.raises(ValueError):
        list(session.read(Statement(sql), pa.schema([("a", pa.int32())])))


@pytest.mark.parametrize(
    "paramstyle, expected",
    [
        ("qmark", "a % 2 = ? AND b LIKE '?%' AND c = ?"),
        ("pyformat", "a %% 2 = %s AND b LIKE '?%%' AND c = %s"),
        ("numeric", "a % 2 = :1 AND b LIKE '?%' AND c = :2"),
    ],
)
def test_placeholders_use_driver_paramstyle(paramstyle, expected):
    calls = []
    cursor = SimpleNamespace(
        execute=lambda *args: calls.append(args),
        fetchmany=lambda _: [],
        close=lambda: None,
    )
    connection = SimpleNamespace(cursor=lambda: cursor, close=lambda: None)
    with Session(lambda: connection, paramstyle, 10) as session:
        list(
            session.read(
                Statement("a % 2 = ? AND b LIKE '?%' AND c = ?", (1, 2)), pa.schema([])
            )
        )
    assert calls == [(expected, (1, 2))]


def test_cursor_options_are_applied(spark, sqlite):
    class UppercaseCursor(sqlite3.Cursor):
        def fetchmany(self, size):
            return [(text.upper(),) for (text,) in super().fetchmany(size)]

    source = DbApiSource(
        spark, sqlite.settings(), cursor_options={"factory": UppercaseCursor}
    )
    assert bag(keyfan.query_scan(source, "SELECT 'a'", schema="text string")) == bag(
        [("A",)]
    )


def test_jdbc_scan_has_one_partition_per_fetch_and_pushes_down_filters(derby):
    df = keyfan.keyed_scan(
        derby.with_items().source(), Scan("items", ["channel"], batch_size=2)
    )
    assert len(get_partition_sizes(df)) == 2
    filtered_df = df.filter("amount > 16").select("id")
    assert "GreaterThan(AMOUNT,16.0)" in get_query_plan(filtered_df, "formatted")
    assert "ReadSchema: struct<ID:bigint>" in get_query_plan(filtered_df, "formatted")
    assert bag(filtered_df) == bag(row[:1] for row in ITEMS if (row[3] or 0) > 16)


@pytest.mark.parametrize("n_keys", [70, 3000])
@pytest.mark.parametrize("null_keys", ["keep", "drop"])
def test_jdbc_scan_is_single_lazy_relation_with_full_batches_for_any_key_count(
    derby, n_keys, null_keys
):
    table = "(SELECT a.channel, a.id * 70 + b.id AS id FROM items a, items b) pairs"
    scan = Scan(
        table,
        ["channel", "id"],
        where="id >= ?",
        params=[4900 - n_keys],
        batch_size=10,
        null_keys=null_keys,
    )
    source = derby.with_items(ITEMS[:70]).source()
    expected = [
        (row[2], row[0] * 70 + right_id) for row in ITEMS[:70] for right_id in range(70)
    ][-n_keys:]
    expected = [row for row in expected if null_keys == "keep" or row[0] is not None]
    batches = keyfan.plan_batches(source, scan)
    df = source.fetch(scan, batches)
    assert batches.rows.count() == len(expected) / 10
    assert get_query_plan(df).count("JDBCRelation") == 1
    fetched = df.selectExpr("*", "spark_partition_id()").collect()
    assert bag(row[:2] for row in fetched) == bag(expected)
    assert set(bag(row[2:] for row in fetched).values()) == {10}


def test_jdbc_rejects_reads_that_would_pass_values_through_spark_driver(spark, derby):
    source = derby.with_items().source()
    scan = Scan("items", ["id"])
    for read in [
        lambda: keyfan.look_up(
            source,
            Lookup("SELECT label FROM items WHERE id = ?", ["id"]),
            spark.range(1),
        ),
        lambda: keyfan.fetch_keys(source, scan, spark.range(1)),
        lambda: keyfan.missing_keys(source, scan, spark.range(1)),
        lambda: keyfan.sample_keys(source, scan, 0.5),
    ]:
        with pytest.raises(ValueError, match="needs a DbApiSource"):
            read()


@pytest.mark.parametrize("instant", ["TIMESTAMP('{}')", None])
def test_jdbc_supports_timestamp_ltz_keys_with_or_without_dialect_literal(
    derby, instant
):
    derby.load(
        "typed",
        "id int, k timestamp_ntz",
        list(enumerate([*TYPED_KEYS["timestamp_ntz"], None])),
    )
    dialect = replace(get_dialect(derby.url), instant=instant)
    source = derby.source(properties={"preferTimestampNTZ": "false"}, dialect=dialect)
    assert bag(keyfan.keyed_scan(source, Scan("typed", ["k"], select="id"))) == bag(
        (i,) for i in range(4)
    )


def test_jdbc_prepends_prefix_to_query(derby):
    source = derby.with_items().source()
    assert keyfan.keyed_scan(
        source, Scan("items", ["channel"], prefix="-- nightly")
    ).count() == len(ITEMS)
    with pytest.raises(Exception, match='"WITH" at line 1, column 1'):
        keyfan.keyed_scan(
            source,
            Scan("named", ["channel"], prefix="WITH named AS (SELECT * FROM items)"),
        )


@pytest.mark.parametrize("batch_size", [1, 2, 7])
def test_jdbc_supports_binary_and_backslash_keys_without_dialect_literals(
    derby, batch_size
):
    rows = [
        (text, raw)
        for text in ["\\", "a\\'", "a", None]
        for raw in [b"", b"\x00", b"a", b"a ", b"a\x00", None]
    ]
    source = derby.load("typed", "s string, k binary", rows).source(
        dialect=Dialect(forms=get_dialect(derby.url).forms)
    )
    assert bag(
        keyfan.keyed_scan(source, Scan("typed", ["s", "k"], batch_size=batch_size))
    ) == bag(rows)


def test_historical_timestamp_keys_round_trip_over_jdbc(derby):
    days = [
        (1, 1, 1),
        (100, 2, 28),
        (100, 3, 1),
        (1500, 1, 1),
        (1500, 3, 1),
        (1582, 10, 4),
        (1582, 10, 15),
    ]
    rows = [(datetime(*day, 23, 59, 59, 999999),) for day in days]
    source = derby.load("typed", "k timestamp_ntz", rows).source()
    assert bag(keyfan.keyed_scan(source, Scan("typed", ["k"], batch_size=2))) == bag(
        rows
    )


def test_jdbc_rejects_jvm_timezone_that_could_shift_timestamp_ntz(spark, derby):
    source = derby.load("typed", "k timestamp_ntz", [(datetime(2024, 1, 1),)]).source()
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/London"))
    try:
        with pytest.raises(RuntimeError, match="user.timezone"):
            keyfan.keyed_scan(source, Scan("typed", ["k"]))
    finally:
        timezone_cls.setDefault(original_timezone)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_runs_without_worker_install_or_extra_config(duck, tmp_path):
    root = Path(keyfan.__file__).resolve().parent.parent
    script = f"""
import sys
sys.path.insert(0, {str(root)!r})
import keyfan
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
settings = keyfan.embedded_database(spark, {{"items": {str(duck.with_items().folder / "items.parquet")!r}}})
source, scan = keyfan.DbApiSource(spark, settings), keyfan.Scan("items", ["label"])
writer = keyfan.stream_scan(source, scan, "id").writeStream.format("memory").queryName("streamed")
writer.trigger(availableNow=True).start().awaitTermination()
print(keyfan.keyed_scan(source, scan).count(), spark.table("streamed").count())
"""
    paths = [
        entry
        for entry in os.environ.get("PYTHONPATH", "").split(os.pathsep)
        if Path(entry).resolve() != root
    ]
    env = {
        **os.environ,
        "PYTHONPATH": os.pathsep.join(paths),
        "SPARK_CONF_DIR": str(tmp_path),
    }
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        timeout=300,
    )
    assert result.stdout.split() == [str(len(ITEMS)).encode()] * 2, result.stderr
