"""Tests that StoredTable commits atomically and never modifies existing data files."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from keyfan import StoredTable
from tests.databases import EDGE_CASE_LABELS
from tests.results import bag, get_query_plan

SCHEMA = "id int, site string"


def inject_failure(df):
    return df.withColumn(
        "id", when(col("id") < 3, col("id")).otherwise(raise_error("stopped"))
    )


def test_reading_missing_table_raises(open_table):
    assert not open_table().exists
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, open_table):
    df = spark.createDataFrame([(i, "a") for i in range(4)], SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        open_table().replace(inject_failure(df))
    assert not open_table().exists
    open_table().replace(df, notes={"mark": 1})
    with pytest.raises(Exception, match="stopped"):
        open_table().append(inject_failure(df), notes={"mark": 2})
    with pytest.raises(Exception, match="stopped"):
        open_table().replace_keys(df.select("site"), inject_failure(df))
    assert (bag(open_table().read()), open_table().notes) == (bag(df), {"mark": 1})


def test_stale_writer_is_rejected(spark, open_table):
    writer, stale_writer = open_table(), open_table()
    writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(2))
    assert open_table().read().count() == 1


@pytest.mark.parametrize(
    "other", ["id bigint, site string", "id int, site string, extra int", "id int"]
)
def test_append_rejects_schema_mismatch(spark, open_table, other):
    open_table().replace(spark.createDataFrame([], SCHEMA))
    with pytest.raises(ValueError, match="match"):
        open_table().append(spark.createDataFrame([], other))


def test_partition_keys_get_distinct_directories_and_round_trip(spark, open_table):
    sites = [
        *EDGE_CASE_LABELS,
        "49",
        "0049",
        "../a=b",
        "é",
        "é",
        "k" * 300 + "a",
        "k" * 300 + "b",
    ]
    df = spark.createDataFrame(list(enumerate(sites)), SCHEMA)
    open_table().replace(df, folder_keys=["site"])
    (data_dir,) = open_table().data_folders()
    assert len(
        {path.name.lower() for path in Path(data_dir).iterdir() if path.is_dir()}
    ) == len(sites)
    assert bag(open_table().read()) == bag(df)


def test_random_write_sequence_matches_in_memory_model(spark, open_table):
    rng = random.Random(5)

    def generate_rows(count):
        return [
            (rng.randrange(30), rng.choice([None, *"abcdefgh"])) for _ in range(count)
        ]

    expected = [*generate_rows(40), (99, "untouched"), (99, "untouched")]
    table = open_table()
    table.replace(spark.createDataFrame(expected, SCHEMA))
    for step in range(30):
        rows = generate_rows(3)
        df = spark.createDataFrame(rows, SCHEMA)
        if step % 3 == 0:
            table.upsert(df, ["id"])
            expected = [row for row in expected if row[0] not in dict(rows)]
        elif step % 3 == 1:
            site = None if step == 1 else rows[0][1]
            table.replace_keys(spark.createDataFrame([(site,)], "site string"), df)
            expected = [row for row in expected if row[1] != site]
        else:
            table.append(df)
        expected += rows
    assert bag(open_table().read()) == bag(expected)
    assert table.obsolete_folders()

    table.compact()
    assert "Join" not in get_query_plan(table.read())
    assert bag(spark.read.parquet(*table.data_folders())) == bag(expected)
    assert not set(table.data_folders()) & set(table.obsolete_folders())


def test_deleted_keys_of_wide_table_are_broadcast_only_when_delete_files_are_small(
    spark, open_table, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    table = open_table()
    table.replace(
        spark.range(3).select("id", *(lit("x").alias(f"text_{i}") for i in range(100)))
    )
    table.remove_keys(spark.range(1))
    assert "Broadcast" in get_query_plan(table.read())
    table.remove_keys(spark.range(2, 100_000))
    assert "Broadcast" not in get_query_plan(table.read())
    assert bag(table.read().select("id")) == bag([(1,)])


def test_partition_column_name_collision_is_rejected(spark, open_table):
    with pytest.raises(ValueError, match="twice"):
        open_table().replace(
            spark.sql("SELECT 1 AS id, 'a' AS key_folder"), folder_keys=["id"]
        )


def test_repeated_appends_are_auto_compacted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), fold_after=3)
    for i in range(29):
        table.append(spark.range(i, i + 1, numPartitions=1))
        assert len(table.data_folders()) <= 6
    assert len(table.data_folders()) == 3
    assert bag(table.read()) == bag(spark.range(29))


def test_purge_rewrites_only_directories_containing_deleted_keys(spark, open_table):
    table = open_table()
    table.append(spark.range(5))
    table.append(spark.range(5, 10))
    unaffected_dir, affected_dir = table.data_folders()
    table.purge_keys(spark.range(8, 20))
    assert unaffected_dir in table.data_folders()
    assert table.obsolete_folders() == [affected_dir]
    assert bag(spark.read.parquet(*table.data_folders())) == bag(spark.range(8))
