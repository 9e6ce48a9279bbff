"""Column expressions and joins shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from keyfan.functions.keys import column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column(col_name), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row. Inside a lambda Spark would re-evaluate it per element."""
    return transform(array(expr), lambda value: func(value))[0]


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that don't collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies documents and sorts them by id (nulls last), then by text hash.

    The key is never null, so it is safe to join on. Rows with the same id and text count as one document.
    """
    doc_id = column(id_column)
    content_hash = xxhash64(column(text_column))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        content_hash.alias("content"),
    )


def with_join_key(
    df: DataFrame, col_name: str, key: Column, other_df: DataFrame
) -> DataFrame:
    """Add ``key`` as ``col_name``, cast to the exact type of that column in ``other_df``.

    Parquet makes struct fields nullable, so a join would implicitly cast a newly built struct to match. Spark doesn't
    recognise that the cast preserves partitioning, and would shuffle again when grouping by that key.
    """
    return df.withColumn(col_name, key.cast(other_df.schema[col_name].dataType))


def row_hash(
    df: DataFrame, col_names: Sequence[str] | None = None, seed: int = 0
) -> Column:
    """Return a seeded 64-bit hash of the given columns (all by default). Types Spark can't hash are cast to string."""
    dtypes = dict(
        df.dtypes if col_names is None else df.select(*map(column, col_names)).dtypes
    )
    unhashable_cols = {
        name for name, dtype in dtypes.items() if "map<" in dtype or "variant" in dtype
    }
    values = [
        column(name).cast("string") if name in unhashable_cols else column(name)
        for name in dtypes
    ]
    return xxhash64(
        lit(seed).cast("bigint"),
        *(part for value in values for part in (value.isNull(), value)),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_column(df: DataFrame, value: Column) -> Column:
    """Hash ``value`` into a salt that splits a key's rows into as many buckets as there are shuffle partitions."""
    return pmod(xxhash64(value), lit(get_shuffle_partitions(df))).cast("int")


def salted_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join ``lookup_df``, which has one row per ``join_key``, salting ``df`` to spread skewed keys across tasks.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead. ``df`` is
    read twice and should be staged.
    """
    (salt_col,) = temp_column_names(df, "salt")
    salted_df = df.withColumn(salt_col, salt_column(df, row_hash(df)))
    salted_lookup_df = (
        salted_df.select(join_key, salt_col).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, salt_col], "left").drop(salt_col)
