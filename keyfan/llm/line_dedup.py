"""Remove blocks of lines that duplicate an earlier document, using pairwise alignment.

1. Reduce each document to a signature of line hashes. The search uses only these signatures.
2. Generate candidate pairs by matching each document that contains a rare line with the first document containing it.
   Passages (runs of lines just long enough to remove) are paired the same way, regardless of document frequency. Each
   line or passage yields one pair per document, which avoids an all-pairs comparison.
3. Align each pair with patience diff and remove the matching blocks from the later document. An alignment matches each
   line only once, so additional occurrences of shared passages are removed as well.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType
from xxhash import xxh3_64_intdigest

from keyfan.arguments import require_positive_int
from keyfan.cluster import stage_to_parquet
from keyfan.functions.keys import column
from keyfan.llm.alignment import IndexedLines, find_matching_blocks
from keyfan.llm.frames import (
    document_key,
    salted_join,
    evaluate_once,
    salt_column,
    temp_column_names,
)
from keyfan.llm.words import as_bytes, apply_text_udf

_LINE_SIGNATURE_SCHEMA = """struct<
    lines: struct<hashes: array<bigint>, numbers: array<int>, words_before: array<int>>,
    line_anchors: array<bigint>,
    passage_anchors: array<bigint>>"""

# Pairing and alignment use independent hashes, so both would have to collide for a line to be removed incorrectly.
_PAIRING_SEED, _ALIGNING_SEED = 1, 2


def remove_shared_blocks(
    docs: DataFrame,
    *,
    rare_holders: int = 32,
    min_block_words: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove blocks of lines from each text that match a document with a lower id.

    A line is removed if it belongs to a block of at least ``min_block_words`` words that also appears in such a
    document, regardless of document frequency. Shorter blocks may match by chance and are kept. Leading and trailing
    whitespace is ignored when comparing lines. Blank lines don't split a block and are only removed from inside one.
    A line is rare if it appears in at most ``rare_holders`` documents. Rare lines can identify additional sources of a
    block, but never affect which words are removed.

    Returns every row with its deduplicated text, ``n_removed_lines``, and ``removed_blocks``: the ``start`` and
    exclusive ``end`` line of each block and the id it is ``shared_with``. These two columns overwrite input columns of
    the same name; all others are preserved. The first document containing a line always keeps it, and duplicates within
    a single text are not searched for.

    Null, empty and blank texts are unchanged, and an exact duplicate becomes empty. Texts are never truncated for
    alignment. Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text are treated as
    one document and get the same result. Empty input produces empty output.
    """
    require_positive_int("rare_holders", rare_holders)
    require_positive_int("min_block_words", min_block_words)

    def build_signatures(texts: pa.Array) -> list[dict]:
        return [
            _build_line_signature(text, min_block_words) for text in as_bytes(texts)
        ]

    doc_key = document_key(id_column, text_column)
    signatures = docs.select(
        doc_key.alias("doc"),
        apply_text_udf(
            docs, text_column, build_signatures, _LINE_SIGNATURE_SCHEMA
        ).alias("outline"),
    )
    signatures = stage_to_parquet(
        signatures.dropDuplicates(["doc"]).select("doc", "outline.*")
    )
    blocks = _find_duplicate_blocks(
        stage_to_parquet(_find_candidate_pairs(signatures, rare_holders)),
        signatures,
        min_block_words,
    )

    key_col, blocks_col, retained_col = temp_column_names(docs, "key", "cuts", "kept")
    block = struct("start", "end", col("earlier.id").alias("shared_with"))
    blocks_by_doc = blocks.groupBy(col("later").alias(key_col)).agg(
        sort_array(collect_list(block)).alias(blocks_col)
    )
    lines = split(column(text_column), "\n")
    # The block table grows with the corpus, so force a sort-merge join to prevent a broadcast.
    joined = docs.withColumn(key_col, doc_key).join(
        stage_to_parquet(blocks_by_doc).hint("merge"), key_col, "left"
    )
    joined = joined.withColumn(
        retained_col,
        when(col(blocks_col).isNotNull(), _remove_line_blocks(lines, col(blocks_col))),
    )
    output_columns = {
        text_column: coalesce(array_join(retained_col, "\n"), column(text_column)),
        "n_removed_lines": when(col(blocks_col).isNull(), 0).otherwise(
            size(lines) - size(retained_col)
        ),
        "removed_blocks": coalesce(blocks_col, array()),
    }
    return joined.withColumns(output_columns).drop(key_col, blocks_col, retained_col)


def _build_line_signature(text: bytes, min_words: int) -> dict:
    nonblank_lines = {
        line_no: line
        for line_no, line in enumerate(map(bytes.strip, text.split(b"\n")))
        if line
    }
    lines = list(nonblank_lines.values())
    words_before = list(accumulate((len(line.split()) for line in lines), initial=0))
    passage_hashes = {
        _hash64(b"\n".join(lines[start:end]), _PAIRING_SEED)
        for start, end in _find_passage_spans(words_before, min_words)
    }
    hashes = [_hash64(line, _ALIGNING_SEED) for line in lines]
    return {
        "lines": {
            "hashes": hashes,
            "numbers": list(nonblank_lines),
            "words_before": words_before,
        },
        "line_anchors": list(
            {_hash64(line, _PAIRING_SEED) for line in lines} - passage_hashes
        ),
        "passage_anchors": list(passage_hashes),
    }


def _find_passage_spans(
    words_before: Sequence[int], min_words: int
) -> set[tuple[int, int]]:
    """Return the shortest spans of at least ``min_words`` words that start or end at each line.

    Together, these spans cover any longer block.
    """
    boundaries = list(enumerate(words_before))
    forward = {
        (start, bisect_left(words_before, offset + min_words))
        for start, offset in boundaries
    }
    backward = {
        (bisect_right(words_before, offset - min_words) - 1, end)
        for end, offset in boundaries
    }
    return {
        (start, end)
        for start, end in forward | backward
        if start >= 0 and end < len(boundaries)
    }


def _hash64(content: bytes, seed: int) -> int:
    return xxh3_64_intdigest(content, seed) - 2**63


def _find_candidate_pairs(signatures: DataFrame, rare_holders: int) -> DataFrame:
    """Return the document pairs to align, as ``short`` (the one with fewer lines) and ``long``."""
    doc_info = struct("doc", size("lines.numbers").alias("n_lines")).alias("holder")
    anchors = posexplode(concat("passage_anchors", "line_anchors")).alias(
        "place", "anchor"
    )
    postings = signatures.select(
        doc_info, size("passage_anchors").alias("n_passages"), anchors
    )
    postings = postings.withColumn("salt", salt_column(postings, col("holder")))
    anchor_stats = postings.groupBy("anchor").agg(
        count("*").alias("holders"),
        F.max(col("place") < col("n_passages")).alias("is_passage"),
        F.min("holder").alias("first"),
        collect_set("salt").alias("salts"),
    )
    eligible_anchors = anchor_stats.where(
        (col("holders") > 1) & (col("is_passage") | (col("holders") <= rare_holders))
    )
    pairs = postings.join(
        eligible_anchors.select("anchor", "first", explode("salts").alias("salt")),
        ["anchor", "salt"],
    )
    first_is_short = col("first.n_lines") <= col("holder.n_lines")
    short_doc = when(first_is_short, col("first.doc")).otherwise(col("holder.doc"))
    long_doc = when(first_is_short, col("holder.doc")).otherwise(col("first.doc"))
    return (
        pairs.where(col("holder") != col("first"))
        .select(short_doc.alias("short"), long_doc.alias("long"))
        .distinct()
    )


def _find_duplicate_blocks(
    pairs: DataFrame, signatures: DataFrame, min_block_words: int
) -> DataFrame:
    """Return the line ranges (``start``, ``end``) that a ``later`` document shares with an ``earlier`` one.

    Pairs are partitioned by the longer document and a salt, so the longer signature is shuffled and indexed once per
    salt. This avoids redundant work and straggler tasks when a document is very long or appears in many pairs.
    """
    pairs = pairs.withColumn("salt", salt_column(pairs, col("short")))
    short_df = salted_join(
        pairs, signatures.select(col("doc").alias("short"), "lines"), "short"
    )
    short_df = short_df.withColumn("short_is_earlier", col("short") < col("long"))
    long_df = (
        pairs.drop("short")
        .distinct()
        .join(signatures.select(col("doc").alias("long"), "lines"), "long")
    )
    alignment_input = short_df.unionByName(long_df, allowMissingColumns=True)
    alignment_input = alignment_input.repartition("long", "salt").sortWithinPartitions(
        "long", "salt", asc_nulls_first("short")
    )
    field_types = dict.fromkeys(["later", "earlier"], signatures.schema["doc"].dataType)
    field_types |= dict.fromkeys(["start", "end"], IntegerType())
    schema = StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )
    return alignment_input.mapInArrow(
        partial(
            _align_batches, schema=to_arrow_schema(schema), min_words=min_block_words
        ),
        schema,
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Align candidate pairs. Each long signature must immediately precede the short signatures paired with it."""
    for batch in batches:
        blocks = []
        for row in map(pa.StructScalar.as_py, batch.to_struct_array()):
            if row["short"] is None:
                long_sig = _LineSignature(**row["lines"], min_words=min_words)
                continue
            later_col, earlier_col = (
                ("long", "short") if row["short_is_earlier"] else ("short", "long")
            )
            short_sig = _LineSignature(**row["lines"], min_words=min_words)
            for start, end in _find_blocks_to_remove(
                short_sig, long_sig, long_sig if later_col == "long" else short_sig
            ):
                blocks.append(
                    {
                        "later": row[later_col],
                        "earlier": row[earlier_col],
                        "start": start,
                        "end": end,
                    }
                )
        yield pa.RecordBatch.from_pylist(blocks, schema)


class _LineSignature(IndexedLines):
    """Hashes, line numbers and cumulative word offsets of a text's non-blank lines."""

    def __init__(
        self,
        hashes: list[int],
        numbers: list[int],
        words_before: list[int],
        min_words: int,
    ):
        super().__init__(hashes)
        self.numbers = numbers
        self.words_before = words_before
        self.min_words = min_words
        self.has_repeats = len(self._places) < len(hashes)

    @cached_property
    def passages(self) -> dict[tuple[int, ...], list[tuple[int, int]]]:
        """Mapping from each passage to all spans where it occurs."""
        spans_by_passage: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for start, end in _find_passage_spans(self.words_before, self.min_words):
            spans_by_passage.setdefault(tuple(self.lines[start:end]), []).append(
                (start, end)
            )
        return spans_by_passage


def _find_blocks_to_remove(
    short_sig: _LineSignature, long_sig: _LineSignature, later_sig: _LineSignature
) -> list[tuple[int, int]]:
    """Return the line ranges to remove from ``later_sig``, which must be either ``short_sig`` or ``long_sig``."""
    spans = []
    for short_start, long_start, length in find_matching_blocks(short_sig, long_sig):
        start = long_start if later_sig is long_sig else short_start
        if (
            later_sig.words_before[start + length] - later_sig.words_before[start]
            >= later_sig.min_words
        ):
            spans.append((start, start + length))
    if short_sig.has_repeats or long_sig.has_repeats:
        covered = {index for span in spans for index in range(*span)}
        shared_passages = (
            passage for passage in short_sig.passages if passage in long_sig.passages
        )
        for span in sorted(
            span for passage in shared_passages for span in later_sig.passages[passage]
        ):
            if not covered.issuperset(range(*span)):
                covered.update(range(*span))
                spans.append(span)
    return [
        (later_sig.numbers[start], later_sig.numbers[end - 1] + 1)
        for start, end in spans
    ]


def _remove_line_blocks(lines: Column, blocks: Column) -> Column:
    removed_indices = flatten(
        transform(blocks, lambda block: sequence(block["start"], block["end"] - 1))
    )

    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), removed_indices),
            lambda i: lines[i],
        )

    return evaluate_once(lines, filter_lines)
