"""Check that the embedded database returns the same rows regardless of storage location and indexing."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import keyfan
from keyfan import DbApiSource, Scan
from tests.databases import ITEM_SCHEMA, ITEMS, write_parquet
from tests.results import bag


@pytest.fixture
def table_file(spark, tmp_path):
    path = tmp_path / "it's here" / "night=3" / "items.parquet"
    write_parquet(path, ITEM_SCHEMA, ITEMS)
    return path


def create_indexed_database(spark, path, sort_key):
    return keyfan.embedded_database(spark, {"items": str(path)}, {"items": [sort_key]})


def read_items(spark, database):
    return bag(
        keyfan.keyed_scan(DbApiSource(spark, database), Scan("items", ["label"]))
    )


def test_reuses_index_until_table_content_changes(spark, table_file):
    database = create_indexed_database(spark, table_file, "label")
    assert database == create_indexed_database(spark, table_file, "label")
    assert "index-" in database.tables["items"]
    assert read_items(spark, database) == bag(ITEMS)
    write_parquet(table_file, ITEM_SCHEMA, ITEMS[:5])
    assert read_items(
        spark, create_indexed_database(spark, table_file, "label")
    ) == bag(ITEMS[:5])


def test_index_of_multi_file_table_has_non_overlapping_key_ranges(spark, tmp_path):
    for part in range(20):
        write_parquet(tmp_path / f"{part}.parquet", ITEM_SCHEMA, ITEMS[part::20])
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 20)
    database = create_indexed_database(session, tmp_path, "id")
    ids_per_file = [
        pq.read_table(part)["id"].to_pylist()
        for part in sorted(Path(database.tables["items"]).glob("*.parquet"))
    ]
    assert len(ids_per_file) > 1
    assert all(
        previous_ids[-1] <= next_ids[0]
        for previous_ids, next_ids in pairwise(ids_per_file)
    )
    assert read_items(spark, database) == bag(ITEMS)


# The "local" scheme is Arrow's alias for the local file system. It uses the same code path as object storage.
@pytest.mark.parametrize("scheme", ["", "file:", "local://"])
@pytest.mark.parametrize("whole_folder", [True, False])
def test_reads_table_from_file_or_directory_across_uri_schemes(
    spark, table_file, scheme, whole_folder
):
    location = f"{scheme}{table_file.parent if whole_folder else table_file}"
    if "://" in scheme:
        location = location.replace(" ", "%20")
    assert read_items(
        spark, keyfan.embedded_database(spark, {"items": location})
    ) == bag(ITEMS)
