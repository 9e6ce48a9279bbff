"""Poll an append-only database table with Structured Streaming."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from keyfan.arguments import require_non_blank_string
from keyfan.arrow import arrow_schema, iter_python_rows
from keyfan.cluster import ship_package
from keyfan.operators.discovery import mark_schema, resolve_type
from keyfan.operators.ranges import (
    quantiles_to_ranges,
    build_quantile_query,
    tile_schema,
)
from keyfan.operators.sync import append_new_rows
from keyfan.plans.forms import QueryForms
from keyfan.plans.marks import (
    scan_between_watermarks,
    watermark_from_json,
    watermark_to_json,
)
from keyfan.plans.scan import Scan
from keyfan.plans.statement import Statement, range_conditions
from keyfan.sinks.stored_table import StoredTable
from keyfan.sources.base import Source
from keyfan.sources.cursors import Session
from keyfan.sources.dbapi import DbApiSource
from keyfan.streaming.runner import Trigger, start


def mirror_table(
    source: Source,
    scan: Scan,
    mark_by: str,
    target: StoredTable,
    *,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Replicate an append-only table to ``target`` by running :func:`append_new_rows` in every micro-batch.

    Each row is written exactly once, including late rows whose watermark is null or equal to the latest one. Detecting
    those requires the stored rows, so this function manages its own sink and :func:`stream_scan` can't do the same.
    """
    rate_df = (
        source.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = rate_df.writeStream.foreachBatch(
        lambda *_: append_new_rows(source, scan, target, mark_by)
    )
    return start(source.spark, writer, target.path, trigger)


def stream_scan(
    source: DbApiSource, scan: Scan, mark_by: str, *, until: str | None = None
) -> DataFrame:
    """Read a table as a stream: an initial snapshot followed by newly inserted rows.

    Each micro-batch is read in parallel, in balanced ranges of the scan's single key. The watermark is the stream's
    offset, so a checkpointed query resumes where it stopped and a file sink receives each row exactly once.

    :param mark_by: the watermark column, such as a sequence number. Every new value must exceed all previous ones.
        If new values can tie or be null, as with an insertion time, use :func:`mirror_table`.
    :param until: the aggregate that computes each micro-batch's high watermark, ``MAX(mark_by)`` by default. If
        transactions can commit out of order, use one that lags by the duration of the longest transaction. If it
        ever drops below rows that were already read, those rows are read again.
    """
    if not isinstance(source, DbApiSource) or source.max_connections is not None:
        raise ValueError(
            "a stream needs a DbApiSource without max_connections; mirror_table takes any source"
        )
    if not scan.is_row_wise:
        raise ValueError(
            "a stream divides rows between fetches, so the select list must be row-wise"
        )
    require_non_blank_string("mark_by", mark_by)
    spark, key = source.spark, scan.single_key
    schema = source.row_schema(scan)
    reader = _WatermarkStreamReader(
        open_session=source.open_session,
        forms=source.forms,
        scan=scan.without_null_keys(),
        mark_by=mark_by,
        until=(
            f"MAX({mark_by})"
            if until is None
            else require_non_blank_string("until", until)
        ),
        n_ranges=source.parallelism,
        row_schema=arrow_schema(spark, schema),
        mark_schema=arrow_schema(spark, mark_schema(source, scan, mark_by)),
        tile_schema=arrow_schema(spark, tile_schema(resolve_type(source, scan, key))),
    )
    return (
        spark.readStream.format(_register_data_source(spark, reader))
        .schema(schema)
        .load()
    )


def _register_data_source(spark: SparkSession, reader: DataSourceStreamReader) -> str:
    """Register ``reader`` under a unique format name, because string options can't hold a connection factory."""
    format_name = f"keyfan_{uuid.uuid4().hex}"
    pickled_reader = cloudpickle.dumps(reader)
    driver_paths = list(sys.path)

    class PollingDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def streamReader(self, schema: object) -> DataSourceStreamReader:
            # Spark calls this in a separate process on the same machine, without the shipped package on its path.
            sys.path.extend(entry for entry in driver_paths if entry not in sys.path)
            return cloudpickle.loads(pickled_reader)

    ship_package(spark)
    spark.dataSource.register(PollingDataSource)
    return format_name


@dataclass(frozen=True, kw_only=True)
class _WatermarkStreamReader(DataSourceStreamReader):
    """Stream reader whose offset starts empty and then holds the watermark, or null if the table has none."""

    open_session: Callable[[], Session]
    forms: QueryForms
    scan: Scan
    mark_by: str
    until: str
    n_ranges: int
    row_schema: pa.Schema
    mark_schema: pa.Schema
    tile_schema: pa.Schema

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        ((watermark,),) = self._ask(
            self.scan.query(f"{self.until} AS mark"), self.mark_schema
        )
        return {"mark": watermark_to_json(watermark)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        since, until = (
            watermark_from_json(offset.get("mark")) for offset in (start, end)
        )
        batch_scan = scan_between_watermarks(
            self.scan, self.mark_by, since, until, first_read=not start
        )
        quantiles = self._ask(
            build_quantile_query(
                self.forms,
                batch_scan.values_query(batch_scan.single_key),
                self.n_ranges,
            ),
            self.tile_schema,
        )
        queries = (
            batch_scan.query(
                batch_scan.select, *range_conditions(batch_scan.single_key, *bounds)
            )
            for bounds in quantiles_to_ranges(quantiles)
        )
        return [*map(InputPartition, queries)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with self.open_session() as session:
            yield from session.read(partition.value, self.row_schema)

    def _ask(self, statement: Statement, schema: pa.Schema) -> list[tuple]:
        with self.open_session() as session:
            return [
                row
                for batch in session.read(statement, schema)
                for row in iter_python_rows(batch.columns)
            ]
