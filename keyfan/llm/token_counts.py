"""Exact token length histograms, used to derive totals, quantiles and truncation loss at any context limit."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from pathlib import PurePath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from keyfan.cluster import stage_to_parquet
from keyfan.functions.numbers import integer_divide
from keyfan.llm.model_files import read_file_with_size_limit
from keyfan.llm.running import (
    group_bucket_key,
    compute_bucket_offsets,
    with_running_total,
)
from keyfan.llm.words import apply_text_udf

_MAX_TOKENIZER_BYTES = 64 << 20
_LENGTHS_PER_BUCKET = 1024

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
_BYTE_BPE_SPLIT_PATTERN = (
    r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s"""
)
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(
    f"(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}{{50000,}}"
)


class Tokenizer:
    """A tokenizer built from file contents: ``.tiktoken`` ranks, Hugging Face ``.json`` or SentencePiece ``.model``.

    No special tokens, padding or truncation are applied. Special token strings are encoded as ordinary text.
    """

    def __init__(self, kind: str, content: bytes):
        if kind not in _COUNTER_FACTORIES:
            raise ValueError(
                f"a tokenizer's file must end in one of {list(_COUNTER_FACTORIES)}, got {kind!r}"
            )
        self.kind, self.content = kind, content

    def __reduce__(self):
        return Tokenizer, (self.kind, self.content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Load a tokenizer from any storage Spark can read. The file size is limited because it will be broadcast."""
        return cls(
            PurePath(path).suffix,
            read_file_with_size_limit(spark, path, _MAX_TOKENIZER_BYTES),
        )

    @cached_property
    def count(self) -> Callable[[str], int]:
        """A function that counts the tokens in a text."""
        return _COUNTER_FACTORIES[self.kind](self.content)


def token_count(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> Column:
    """Return a column with the token count of each full text in ``docs``, or 0 for null."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return apply_text_udf(
        docs,
        text_column,
        lambda texts: list(map(broadcast_tokenizer.value.count, texts.to_pylist())),
        "bigint",
    )


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, *, text_column: str = "text"
) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its document count ``n_docs`` and cumulative statistics.

    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length
    - ``total_docs``, ``total_tokens``: corpus totals
    - ``quantile``: the fraction of documents of at most this length
    - ``truncated_tokens``: the corpus token count if every document is truncated to this length

    Each text is encoded once, in full; null and empty texts have length 0. Duplicate rows are counted separately and
    other columns are ignored. Empty input returns an empty result. :func:`length_quantiles` and
    :func:`truncation_report` need only this histogram.
    """
    lengths_df = docs.select(
        token_count(docs, tokenizer, text_column).alias("n_tokens")
    )
    bins_df = stage_to_parquet(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )
    length = col("n_tokens")
    n_docs = col("n_docs")
    bucket_key = group_bucket_key(lit(0), -integer_divide(length, _LENGTHS_PER_BUCKET))
    cumulative_df = bins_df
    for name, weight in {"docs": n_docs, "tokens": n_docs * length}.items():
        cumulative_df = with_running_total(
            cumulative_df,
            name,
            compute_bucket_offsets(bins_df, bucket_key, weight),
            bucket_key,
            [length.desc()],
            weight,
        )
    longer_docs = col("docs.before")
    longer_tokens = col("tokens.before")
    return cumulative_df.select(
        length,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + n_docs * length).alias("tokens_at_least"),
        col("docs.total").alias("total_docs"),
        col("tokens.total").alias("total_tokens"),
        ((col("docs.total") - longer_docs) / col("docs.total")).alias("quantile"),
        (col("tokens.total") - longer_tokens + longer_docs * length).alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(histogram_df: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` whose cumulative fraction of documents reaches it."""
    if not shares or not all(0 <= share <= 1 for share in shares):
        raise ValueError(f"give at least one share, each from 0 to 1, got {shares!r}")
    cumulative_docs = (col("total_docs") - col("docs_at_least") + col("n_docs")).cast(
        "decimal(18,0)"
    )

    def share_if_reached(share: float) -> Column:
        fraction = Fraction(str(share))
        threshold = col("total_docs").cast("decimal(18,0)") * fraction.numerator
        return when(cumulative_docs * fraction.denominator >= threshold, float(share))

    candidates_df = histogram_df.select(
        "n_tokens",
        explode(array_compact(array(*map(share_if_reached, shares)))).alias("share"),
    )
    return candidates_df.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncation_report(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Report ``docs_cut``, ``tokens_lost`` and the remaining ``truncated_tokens`` for each ``context_limit``."""
    if not limits or min(limits) < 0:
        raise ValueError(f"give at least one limit, none negative, got {limits!r}")
    limit = col("context_limit")

    def total_over_limit(suffix_sum_col: str) -> Column:
        return F.max(when(col("n_tokens") > limit, col(suffix_sum_col)).otherwise(0))

    tokens_lost = (
        total_over_limit("tokens_at_least") - total_over_limit("docs_at_least") * limit
    )
    exploded_df = histogram_df.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    return exploded_df.groupBy(limit).agg(
        total_over_limit("docs_at_least").alias("docs_cut"),
        tokens_lost.alias("tokens_lost"),
        (F.max("total_tokens") - tokens_lost).alias("truncated_tokens"),
    )


def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    lines = (line.rpartition(b" ") for line in content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_BYTE_BPE_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def count_tokens(text: str) -> int:
        # Very long whitespace runs overflow the regex stack. Split before a run's last character, where the
        # pre-tokenizer would split anyway.
        split_points = [
            match.end() - 1
            for match in _LONG_WHITESPACE_RUN.finditer(text)
            if match.end() < len(text)
        ]
        return sum(
            len(encoding.encode_ordinary(text[start:end]))
            for start, end in pairwise([0, *split_points, len(text)])
        )

    return count_tokens


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}
