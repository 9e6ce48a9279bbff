"""Sampling of labelled texts, with row and byte limits, for single-process model training."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    when,
    xxhash64,
)

from keyfan.arguments import require_positive_int
from keyfan.cluster import stage_to_parquet
from keyfan.functions.keys import column
from keyfan.llm.frames import text_or_empty

LABELS = (0, 1)


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated ``texts``, their ``labels``, and the row count per label before sampling (``population``)."""

    texts: pa.Array
    labels: np.ndarray
    population: np.ndarray

    def log_rates(self) -> np.ndarray:
        """Return each label's log sampling rate. Adding it to the logits during training corrects for sampling bias."""
        sample_counts = np.bincount(self.labels, minlength=len(LABELS))
        return np.log((sample_counts + 1) / (self.population + 1)).astype(np.float32)


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    rows_per_label: int = 1500,
    bytes_per_label: int = 4 << 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TrainingSample:
    """Sample up to ``rows_per_label`` documents and ``bytes_per_label`` of text for each of the labels 0 and 1.

    Sampling uses a seeded hash of the id, so it is independent of partitioning, and only sampled texts are shuffled.
    Other label values, null labels, null ids and ids with conflicting labels are excluded. Ids are deduplicated,
    keeping the text that sorts first. Null text is treated as empty. Texts are never truncated: one that exceeds the
    byte limit on its own is excluded.
    """
    require_positive_int("rows_per_label", rows_per_label)
    require_positive_int("bytes_per_label", bytes_per_label)
    texts_df = docs.select(
        column(id_column).alias("id"),
        make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    doc_labels_df = labels.select(
        column(id_column).alias("id"), column(label_column).cast("int").alias("label")
    )
    doc_labels_df = doc_labels_df.filter(col("label").isin(*LABELS)).groupBy("id")
    doc_labels_df = doc_labels_df.agg(
        when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    ).dropna()
    doc_labels_df = stage_to_parquet(
        doc_labels_df.join(texts_df, "id", "left_semi").withColumn(
            "draw", xxhash64(lit(seed), "id")
        )
    )
    population = doc_labels_df.agg(
        *(count_if(col("label") == label) for label in LABELS)
    ).first()

    per_label_dfs = (
        doc_labels_df.filter(col("label") == label)
        .orderBy("draw")
        .limit(rows_per_label)
        for label in LABELS
    )
    sampled_df = texts_df.join(broadcast(reduce(DataFrame.union, per_label_dfs)), "id")
    sampled_df = (
        sampled_df.groupBy("label", "draw")
        .agg(F.min("text").alias("text"))
        .withColumn("size", octet_length("text"))
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
    eligible_df = sampled_df.filter(col("size") <= bytes_per_label).withColumn(
        "size", cumulative_bytes
    )
    table = eligible_df.filter(col("size") <= bytes_per_label).toArrow().sort_by("draw")
    return TrainingSample(
        table["text"].combine_chunks(), table["label"].to_numpy(), np.array(population)
    )
