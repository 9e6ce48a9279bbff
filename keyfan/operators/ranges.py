"""Split a column into balanced ranges using quantiles sampled in the database, which works for any type it can sort.

Only the range boundaries are fetched. Their number depends on the task count rather than the data size, so they are
collected to the driver, as in any range partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise
from operator import itemgetter

from pyspark.sql.types import DataType, StructType

from keyfan.arrow import create_local_dataframe, table_to_rows
from keyfan.plans.batches import BATCH_ID_COL, Batches
from keyfan.plans.forms import QueryForms, render_sql_template
from keyfan.plans.statement import Statement
from keyfan.sources.base import Source

Range = tuple[object, object]
"""An inclusive lower bound and an exclusive upper bound. ``None`` means unbounded."""

# With this many samples per range, range sizes vary by less than 2%.
_SAMPLE_PER_RANGE = 3000


def plan_ranges(
    source: Source, values: Statement, data_type: DataType, n_ranges: int
) -> Batches:
    """Split the ``cut`` column into up to ``n_ranges`` ranges with roughly equal row counts, one batch per range."""
    quantiles_df = source.query(
        build_quantile_query(source.forms, values, n_ranges), tile_schema(data_type)
    )
    return _ranges_to_batches(
        source, quantiles_to_ranges(table_to_rows(quantiles_df.toArrow())), data_type
    )


def plan_equal_widths(
    source: Source, values: Statement, data_type: DataType, n_ranges: int
) -> Batches:
    """Split an integer column into up to ``n_ranges`` equal-width ranges, one batch per range.

    Unlike :func:`plan_ranges`, this needs only the minimum and maximum, which are cheap to read from an index.
    """
    bounds_df = source.query(
        values.wrapped("MIN(cut) AS low, MAX(cut) AS high"), range_schema(data_type)
    )
    low, high = (bound or 0 for bound in bounds_df.first())
    boundaries = {
        low + (high - low + 1) * index // n_ranges for index in range(n_ranges)
    } - {low}
    return _ranges_to_batches(
        source, list(pairwise([None, *sorted(boundaries), None])), data_type
    )


def build_quantile_query(
    templates: QueryForms, values: Statement, n_tiles: int
) -> Statement:
    """Build a query for the distinct lower bounds of the quantile buckets of a sample of ``values``, with their ranks.

    Ranking and grouping run in the database, because its string collation may differ from Spark's.
    """
    bucket_query = render_sql_template(
        templates.tiles,
        render_sql_template(templates.sample, values, n=n_tiles * _SAMPLE_PER_RANGE),
        n=n_tiles,
    )
    return bucket_query.wrapped("tile, MIN(cut) AS cut", "GROUP BY tile").wrapped(
        "MIN(tile) AS tile, cut", "GROUP BY cut"
    )


def tile_schema(data_type: DataType) -> StructType:
    return StructType().add("tile", "long").add("cut", data_type)


def range_schema(data_type: DataType) -> StructType:
    return StructType().add("_lower", data_type).add("_upper", data_type)


def quantiles_to_ranges(quantiles: Iterable[Sequence]) -> list[Range]:
    """Convert the result rows of a :func:`build_quantile_query` query into ranges.

    The first has no lower bound and the last has no upper bound, so unsampled and newly inserted values are covered.
    """
    lower_bounds = [bound for _, bound in sorted(quantiles, key=itemgetter(0))]
    return list(pairwise([None, *lower_bounds[1:], None]))


def _ranges_to_batches(
    source: Source, ranges: Sequence[Range], data_type: DataType
) -> Batches:
    rows = [(*bounds, batch_id) for batch_id, bounds in enumerate(ranges)]
    return Batches(
        create_local_dataframe(
            source.spark, rows, range_schema(data_type).add(BATCH_ID_COL, "long")
        ),
        len(rows),
        len(rows),
    )
