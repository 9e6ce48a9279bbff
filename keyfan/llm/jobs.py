"""Jobs for the corpus operators. Each takes a session and a directory with ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from keyfan.jobs.tables import open_target, read_parquet_table
from keyfan.llm.decontamination import Benchmark, flag_contamination
from keyfan.llm.frames import text_or_empty
from keyfan.llm.host_rules import apply_host_rules
from keyfan.llm.line_dedup import remove_shared_blocks
from keyfan.llm.mixing import MAX_QUOTAS, Mixture, sort_sources, select_blocks
from keyfan.llm.quality import QualityModel, fit_quality_model, score_quality
from keyfan.llm.secrets import BASE_RULES, scan_history
from keyfan.llm.sharding import interleave_into_shards
from keyfan.llm.simhash import near_duplicate_groups
from keyfan.llm.token_counts import Tokenizer, length_histogram
from keyfan.llm.toxicity import fit_toxicity_model, score_toxicity
from keyfan.llm.training import draw_sample

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, returning each document and its removed blocks."""
    return remove_shared_blocks(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words :func:`training_mixture` selects from each document and their shard assignments."""
    docs = _read_documents(spark, data_dir)
    selected_df = select_blocks(docs, training_mixture(docs))
    return selected_df.select(
        "doc_id", "size", "source_size", "target", "taken", "pieces"
    )


def host_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether it and its host pass. The host is read from ``source``."""
    results_df = apply_host_rules(
        _read_documents(spark, data_dir), "source", carry=["doc_id"]
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_docs", "host_failure_rate"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return a histogram of document lengths in tokens, using the byte-level BPE in TOKENIZER_DIR by default."""
    tokenizer = Tokenizer.load(
        spark, tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return length_histogram(_read_documents(spark, data_dir), tokenizer)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with :func:`quality_model` and flag those held out from training."""
    scored_df = score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        _predicted_label(MIN_QUALITY),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        radius=MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its record size and text checksum computed after sharding.

    A record is an 8-byte length prefix followed by the UTF-8 text. Shards are balanced by row count, as recorded in the
    ``law`` column. Documents with duplicate text get no special placement.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "source", "text")
    text_bytes = text_or_empty("text").cast("binary")
    return interleave_into_shards(docs, NUM_SHARDS, shuffle_by=["doc_id"]).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items and their positions."""
    flagged_df = flag_contamination(
        _read_documents(spark, data_dir), benchmark(spark, data_dir)
    )
    return flagged_df.select("doc_id", "contaminated", "matches")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four of the five label folds."""
    docs = _read_documents(spark, data_dir)
    is_holdout = _fold(5) == 0
    model = fit_toxicity_model(
        draw_sample(
            docs,
            read_parquet_table(spark, data_dir, "labels").filter(~is_holdout),
            "toxic",
        )
    )
    prediction_cols = [
        is_holdout.alias("held_out"),
        "score",
        _predicted_label(MIN_TOXICITY),
    ]
    return score_toxicity(docs, model).select(
        "doc_id", *prediction_cols, "worst_window_start", "n_windows"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule findings.

    If ``ledger_dir`` points to the ledger of an earlier run, only new content is scanned.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_history(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        open_target(spark, ledger_dir),
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        "blob",
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on a bounded sample from three of the four label folds."""
    labels = read_parquet_table(spark, data_dir, "labels").filter(
        ~_is_quality_holdout()
    )
    return fit_quality_model(
        draw_sample(_read_documents(spark, data_dir), labels, "quality")
    )


def benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    return Benchmark(read_parquet_table(spark, data_dir, "benchmark"))


def training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus size, capped at two epochs, with source weights cycling 5, 2, 1 in name order."""
    # Collecting one source more than the mixer supports is enough to trigger its limit check.
    sources = [
        row.source
        for row in docs.select("source")
        .distinct()
        .limit(MAX_QUOTAS // NUM_SHARDS + 1)
        .collect()
    ]
    return Mixture(
        dict(zip(sort_sources(sources), cycle(SOURCE_WEIGHTS))),
        budget=1.5,
        max_epochs=2,
        shards=NUM_SHARDS,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "documents")


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold(4) == 2


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
