"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output, and the input data directory. All stages except the
last preserve the input schema and column values. See each operator's docstring for how it handles null, empty, very
long and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfan import llm
from keyfan.cluster import stage_to_parquet
from keyfan.jobs.tables import read_parquet_table
from keyfan.llm import jobs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return llm.drop_low_quality(
        docs, jobs.quality_model(spark, sf_dir), jobs.MIN_QUALITY
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates. Texts without words are one group."""
    return llm.drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, radius=jobs.MAX_BIT_DISTANCE
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return llm.drop_contaminated(docs, jobs.benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop and repeat whole documents until the sources have their target weights. Texts without words go."""
    return llm.mix_documents(docs, jobs.training_mixture(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, preserving the source mix in each shard."""
    return llm.interleave_into_shards(docs, jobs.NUM_SHARDS, shuffle_by=["doc_id"])


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs
