"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' temporary columns or need quoting.
EDGE_CASE_COLUMN_NAMES = [
    "_key",
    "_salt",
    "_cell",
    "_draw",
    "_mix",
    "_site",
    "_blob",
    "__key",
    "doc",
    "count",
    "a.b",
    "c`d",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate a random word sequence that another seed is unlikely to reproduce."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "né", "su", "ta", "ri", "vo"], k=3))
        for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (7, generate_text(7, 40), "b")
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c \n", None),
        (4, "\n".join(generate_text(1000 + line, 30) for line in range(1500)), "b"),
        (5, "Ünï code 😀 \x00 ǅ x", "ä"),
        (6, "x" * 200_000, ""),
        duplicate_row,
        duplicate_row,
        (8, generate_text(8, 40), "a"),
        (8, generate_text(9, 40), "a"),
        (None, generate_text(10, 40), "b"),
        (None, None, None),
    ]


def create_documents_df(spark, rows):
    return spark.createDataFrame([(*row, "a")[:3] for row in rows], DOCUMENT_SCHEMA)


def add_extra_columns(docs, *output_columns):
    """Add columns that collide with an operator's temporary or output columns, plus an unhashable map column."""
    return docs.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in [*EDGE_CASE_COLUMN_NAMES, *output_columns]
        ),
    ).withColumn("tags", create_map(lit("k"), lit(1)))


def assert_extra_columns_preserved(rows):
    assert rows
    assert all(row[name] == "extra" for row in rows for name in EDGE_CASE_COLUMN_NAMES)
    assert all(row.tags == {"k": 1} for row in rows)
