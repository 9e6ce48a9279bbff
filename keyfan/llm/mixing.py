"""Mix sources according to target weights by allocating fixed-size token blocks.

Each source's documents, in seeded random order, form a token stream that repeats every epoch and is split into blocks.
The Sainte-Laguë method allocates blocks to sources one shard at a time, so each shard gets a whole number of blocks
from each source. A source fills its quotas with every block of its full epochs, plus a contiguous range at a seeded
offset in the final epoch. As a result, no data repeats until all of it has been used, and selection boundaries split at
most three documents per source.
"""

from __future__ import annotations

import random
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_remove,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    try_mod,
)
from pyspark.sql.types import StructType

from keyfan.arguments import require_positive_int
from keyfan.cluster import stage_to_parquet
from keyfan.functions.keys import column
from keyfan.functions.numbers import integer_divide
from keyfan.llm.apportionment import allocate_capped_shares, sainte_lague
from keyfan.llm.frames import (
    WORD_PATTERN,
    row_hash,
    temp_column_names,
    text_or_empty,
    word_count,
)
from keyfan.llm.running import (
    group_bucket_key,
    compute_bucket_offsets,
    hash_bucket,
    with_running_total,
)

# Upper limit on sources * shards, because the plan is computed on the driver and broadcast.
MAX_QUOTAS = 2_400_000

_SOURCE_PLAN_SCHEMA = "source_size bigint, target double, runs array<struct<shard: int, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Mixture:
    """Data mixture configuration. Sources missing from ``weights`` are excluded; ``None`` is the null source's key.

    The mixture contains ``budget`` times the corpus token count, capped at ``max_epochs`` passes over each source.
    The block size is ``block_tokens``, reduced if the smallest target would span fewer than ``min_blocks`` blocks.
    """

    weights: Mapping[Hashable, float]
    budget: float = 1.0
    max_epochs: int = 2
    shards: int = 24
    block_tokens: int = 2048
    min_blocks: int = 200
    seed: int = 0

    def __post_init__(self):
        for name in ("max_epochs", "shards", "block_tokens", "min_blocks"):
            require_positive_int(name, getattr(self, name))
        if self.budget <= 0 or any(weight < 0 for weight in self.weights.values()):
            raise ValueError(
                "the budget must be positive, and no weight may be negative"
            )


@dataclass(frozen=True)
class Quotas:
    """Target token count and per-shard block counts for each source."""

    block_tokens: int
    targets: Mapping[Hashable, float]
    blocks: Mapping[Hashable, Sequence[int]]


def apportion(sizes: Mapping[Hashable, int], mixture: Mixture) -> Quotas:
    """Compute quotas from per-source token counts. Shard sizes differ by at most one block."""
    sources = sort_sources(sizes)
    token_limits = [mixture.max_epochs * sizes[source] for source in sources]
    budget = Fraction(mixture.budget) * sum(sizes.values())
    targets = list(
        map(
            float,
            allocate_capped_shares(
                budget,
                [mixture.weights.get(source, 0) for source in sources],
                token_limits,
            ),
        )
    )
    block_size = max(
        1,
        min(
            [
                mixture.block_tokens,
                *(int(target) // mixture.min_blocks for target in targets if target),
            ]
        ),
    )
    block_caps = [limit // block_size for limit in token_limits]
    total_blocks = round(
        sum(min(cap, target / block_size) for cap, target in zip(block_caps, targets))
    )
    allocations = sainte_lague(
        targets,
        block_caps,
        (total_blocks * shard // mixture.shards for shard in range(mixture.shards + 1)),
    )
    block_counts = [
        [curr - prev for prev, curr in pairwise(cumulative)]
        for cumulative in zip(*allocations)
    ]
    return Quotas(
        block_size, dict(zip(sources, targets)), dict(zip(sources, block_counts))
    )


def select_blocks(
    docs: DataFrame,
    mixture: Mixture,
    *,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Annotate each row with the token spans selected for the mixture. ``size`` defaults to the word count.

    Adds ``size``, ``source_size``, the source's ``target``, ``taken`` (selected tokens, including repeats) and
    ``pieces``: the ``shard``, ``epoch``, ``start`` and exclusive ``end`` token of each selected span. These overwrite
    input columns of the same name. The result is independent of input order and partitioning.

    Null is treated as a separate source. Null and empty texts have size 0 and contribute nothing, and a long text can
    span many blocks. Null ids are ordinary values, and duplicate rows are counted separately. Ties for a block are
    broken by source name, nulls last. Empty input produces empty output.
    """
    (mix_col,) = temp_column_names(docs, "mix")
    df = _Selection(
        docs, mixture, size, id_column, text_column, source_column
    ).describe(docs, mix_col)
    return df.withColumns(
        {name: col(mix_col)[name] for name in df.schema[mix_col].dataType.names}
    ).drop(mix_col)


def mix_documents(
    docs: DataFrame,
    mixture: Mixture,
    *,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the :func:`select_blocks` mixture as whole, unchanged rows, repeated as often as they are selected.

    A document that crosses a selection boundary is included if at least half of it is selected. Only the hash buckets
    containing a boundary (at most three per source) are shuffled. All other rows are resolved map-side.
    """
    selection = _Selection(docs, mixture, size, id_column, text_column, source_column)
    source_key_col, boundaries_col, mix_col, copies_col = temp_column_names(
        docs, "owner", "edges", "mix", "copies"
    )
    df = docs.join(
        broadcast(selection.edges().toDF(source_key_col, boundaries_col)),
        selection.source.eqNullSafe(col(source_key_col)),
    )
    in_boundary_bucket = array_contains(col(boundaries_col)["bucket"], selection.bucket)

    def accumulate_copies(acc: Column, boundary: Column) -> Column:
        return acc + boundary["sign"] * (
            boundary["epoch"] + (selection.bucket < boundary["bucket"]).cast("int")
        )

    has_tokens = (
        text_or_empty(text_column).rlike(WORD_PATTERN)
        if size is None
        else selection.size > 0
    )
    non_boundary_df = df.filter(~in_boundary_bucket & has_tokens).withColumn(
        copies_col, aggregate(boundaries_col, lit(0), accumulate_copies)
    )

    boundary_df = selection.describe(
        df.filter(in_boundary_bucket).drop(source_key_col, boundaries_col), mix_col
    )
    n_tokens = greatest(col(mix_col)["size"], lit(1))
    boundary_df = boundary_df.withColumn(
        copies_col,
        integer_divide(2 * col(mix_col)["taken"] + n_tokens, 2 * n_tokens).cast("int"),
    )

    combined_df = non_boundary_df.drop(source_key_col, boundaries_col).union(
        boundary_df.drop(mix_col)
    )
    return combined_df.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(copies_col)


def sort_sources(
    sources: Mapping[Hashable, object] | Sequence[Hashable],
) -> list[Hashable]:
    """Sort sources by code point, nulls last."""
    return sorted(sources, key=lambda source: (source is None, source))


class _Selection:
    """Bucket offsets within each source's token stream, and the token ranges selected for the mixture."""

    def __init__(
        self,
        docs: DataFrame,
        mixture: Mixture,
        size: Column | None,
        id_column: str,
        text_column: str,
        source: str,
    ):
        self.size = (
            word_count(text_or_empty(text_column))
            if size is None
            else greatest(size.cast("bigint"), lit(0))
        )
        self._draw = row_hash(docs, [id_column, text_column], mixture.seed)
        self._epochs = range(mixture.max_epochs)
        self.source, self.bucket = column(source), hash_bucket(docs, self._draw)
        self._offsets = compute_bucket_offsets(
            docs, group_bucket_key(self.source, self.bucket), self.size
        )
        self._plans = _build_source_plans(self._offsets, mixture)

    def describe(self, docs: DataFrame, output_column: str) -> DataFrame:
        """Add a struct column describing each row's selected tokens. ``docs`` must contain only complete buckets."""
        tokens_col, hash_col, tiebreak_col, offset_col, source_key_col, plan_col = (
            temp_column_names(docs, "tokens", "draw", "tie", "place", "owner", "plan")
        )
        df = docs.withColumns(
            {tokens_col: self.size, hash_col: self._draw, tiebreak_col: row_hash(docs)}
        )
        bucket_key = group_bucket_key(self.source, hash_bucket(docs, col(hash_col)))
        size = col(tokens_col)
        df = with_running_total(
            df,
            offset_col,
            self._offsets,
            bucket_key,
            [col(hash_col), col(tiebreak_col)],
            size,
        )
        df = df.join(
            broadcast(self._plans.toDF(source_key_col, plan_col)),
            self.source.eqNullSafe(col(source_key_col)),
            "left",
        )

        offset = col(offset_col)["before"]
        epoch_length = col(plan_col)["source_size"]
        token_ranges = col(plan_col)["runs"]
        spans = concat(
            *(
                _document_spans(
                    token_ranges, epoch, offset + epoch * epoch_length, size
                )
                for epoch in self._epochs
            )
        )
        n_selected = aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        fields = {
            "size": size,
            "source_size": epoch_length,
            "target": col(plan_col)["target"],
            "taken": n_selected,
        }
        selection = struct(
            *(value.alias(field) for field, value in fields.items()),
            spans.alias("pieces"),
        )
        return df.withColumn(output_column, selection).drop(
            tokens_col, hash_col, tiebreak_col, offset_col, source_key_col, plan_col
        )

    def edges(self) -> DataFrame:
        """Return the ``epoch`` and ``bucket`` of every selection boundary, for each source that contributes tokens.

        ``sign`` is 1 where the selection ends and -1 where it resumes. Summing the signed number of passes over a
        bucket at each boundary gives the number of times that bucket is selected. The result has no more rows than the
        plan table, whose size is already validated.
        """

        def with_sign(offsets: Column, sign: int) -> Column:
            return transform(
                offsets,
                lambda offset: struct(offset.alias("at"), lit(sign).alias("sign")),
            )

        starts = array_remove(col("plan.runs.start"), 0)
        ends = col("plan.runs.end")
        signed_offsets = concat(
            with_sign(array_except(ends, starts), 1),
            with_sign(array_except(starts, ends), -1),
        )
        boundaries = self._plans.select("group", inline(signed_offsets))
        offset_in_bucket = try_mod("at", "total") - col("before")
        contains_boundary = col("cell.group").eqNullSafe(
            col("group")
        ) & offset_in_bucket.between(0, col("size") - 1)
        boundary = struct(
            "sign",
            integer_divide(col("at"), col("total")).cast("int").alias("epoch"),
            "cell.bucket",
        )
        boundary_buckets = self._offsets.join(broadcast(boundaries), contains_boundary)
        return stage_to_parquet(
            boundary_buckets.groupBy("group").agg(collect_list(boundary).alias("edges"))
        )


def _build_source_plans(offsets: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per source with its size, its target and the token ranges assigned to each shard."""
    max_sources = MAX_QUOTAS // mixture.shards
    totals = offsets.select("cell.group", "total").distinct()
    sizes = dict(totals.limit(max_sources + 1).collect())
    if len(sizes) > max_sources:
        raise ValueError(
            f"{mixture.shards} shards allow {max_sources} sources; group the sources more coarsely"
        )
    quotas = apportion(sizes, mixture)
    plans = [
        (
            source,
            (
                size,
                quotas.targets[source],
                _assign_token_ranges(size, quotas, source, mixture.seed),
            ),
        )
        for source, size in sizes.items()
    ]
    schema = StructType([totals.schema["group"]]).add(
        "plan", StructType.fromDDL(_SOURCE_PLAN_SCHEMA)
    )
    return offsets.sparkSession.createDataFrame(plans, schema)


def _assign_token_ranges(
    size: int, quotas: Quotas, source: Hashable, seed: int
) -> list[tuple[int, int, int]]:
    """Select a source's blocks and assign them to shards as ranges of its repeating token stream."""
    block_size = quotas.block_tokens
    n_blocks = sum(quotas.blocks[source])
    if not n_blocks:
        return []
    full_epochs = n_blocks * block_size // size
    full_epoch_blocks = -(-full_epochs * size // block_size)
    skipped_blocks = random.Random(repr((seed, source))).randint(
        0, (full_epochs + 1) * size // block_size - n_blocks
    )
    token_ranges = []
    for shard, (start, end) in enumerate(
        pairwise(accumulate(quotas.blocks[source], initial=0))
    ):
        block_ranges = [
            (start, min(end, full_epoch_blocks)),
            (max(start, full_epoch_blocks) + skipped_blocks, end + skipped_blocks),
        ]
        token_ranges += [
            (shard, low * block_size, high * block_size)
            for low, high in block_ranges
            if low < high
        ]
    return token_ranges


def _document_spans(
    token_ranges: Column, epoch: int, offset: Column, size: Column
) -> Column:
    """Intersect the token ranges with the document at stream ``offset`` and return document-relative spans."""

    def clip(span: Column) -> Column:
        start = greatest(span["start"] - offset, lit(0)).alias("start")
        end = least(span["end"] - offset, size).alias("end")
        return struct(
            span["shard"].alias("shard"), lit(epoch).alias("epoch"), start, end
        )

    overlapping = F.filter(
        token_ranges,
        lambda span: greatest(span["start"], offset)
        < least(span["end"], offset + size),
    )
    return transform(overlapping, clip)
