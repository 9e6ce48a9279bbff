"""Executor-side ``mapInArrow`` tasks that query a DB-API connection.

Each task holds at most one connection, releases it on success or failure, and streams its results, so memory usage
doesn't grow with the number of rows per key or partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from keyfan.arrow import iter_python_rows
from keyfan.plans.lookup import AnyLookup
from keyfan.sources.base import StatementRenderer
from keyfan.sources.cursors import Session

_OUTPUT_ROWS = 8192
_OUTPUT_BYTES = 16 << 20


@dataclass(frozen=True)
class BatchTask:
    """Runs one statement per batch. Input rows contain the batch id, the tag and the values, sorted by batch id."""

    open_session: Callable[[], Session]
    render: StatementRenderer
    schema: pa.Schema
    tag: str | None

    def __call__(self, inputs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with self.open_session() as session:
            yield from _coalesce_small_batches(self._results(session, inputs))

    def _results(
        self, session: Session, inputs: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in inputs for row in iter_python_rows(batch.columns))
        for (_, tag), batch_rows in groupby(rows, itemgetter(0, 1)):
            for result in session.read(
                self.render([row[2:] for row in batch_rows]), self.schema
            ):
                yield (
                    result.append_column(self.tag, pa.repeat(tag, result.num_rows))
                    if self.tag
                    else result
                )


@dataclass(frozen=True)
class LookupTask:
    """Joins input rows with their lookup results. Input rows contain the bind values, then the passthrough columns.

    Requests are deduplicated within each Arrow batch and the results are joined back locally, so a hot key adds
    little database load and results are never shuffled.
    """

    open_session: Callable[[], Session]
    lookup: AnyLookup
    answer_schema: pa.Schema
    output_schema: pa.Schema
    outer: bool

    def __call__(self, inputs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with self.open_session() as session:
            yield from _coalesce_small_batches(
                joined for batch in inputs for joined in self._join(session, batch)
            )

    def _join(
        self, session: Session, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        bind_cols = batch.columns[: len(self.lookup.bind)]
        passthrough_cols = batch.columns[len(self.lookup.bind) :]
        requests = _DistinctRequests(iter_python_rows(bind_cols))
        matched = np.zeros(len(requests.values), dtype=bool)
        for request_ids, result_cols in self._answers(session, requests.values):
            matched[request_ids] = True
            for input_indices, result_indices in requests.pair_with(request_ids):
                yield self._output(
                    passthrough_cols,
                    input_indices,
                    [col.take(result_indices) for col in result_cols],
                    found=True,
                )
        if self.outer:
            unmatched_indices = np.flatnonzero(~matched[requests.number_of_row])
            null_cols = [
                pa.nulls(len(unmatched_indices), data_type)
                for data_type in self.answer_schema.types
            ]
            yield self._output(
                passthrough_cols, unmatched_indices, null_cols, found=False
            )

    def _answers(
        self, session: Session, requests: list[tuple]
    ) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
        """Yield lookup results in chunks: the request id of each row, and the result columns."""
        batch_size = self.lookup.batch_size
        numbered_schema = self.answer_schema.insert(
            0, pa.field("request_no", pa.int64())
        )
        for start in range(0, len(requests), batch_size):
            # Numbering every batch from 0 keeps the SQL text the same, so the database can reuse its query plan.
            query = self.lookup.query(
                list(enumerate(requests[start : start + batch_size]))
            )
            for result in session.read(query, numbered_schema):
                yield start + result.column(0).to_numpy(), result.columns[1:]

    def _output(
        self,
        passthrough_cols: list[pa.Array],
        rows: np.ndarray,
        result_cols: list[pa.Array],
        found: bool,
    ) -> pa.RecordBatch:
        flag = [pa.repeat(found, len(rows))] if self.outer else []
        return pa.record_batch(
            [*(col.take(rows) for col in passthrough_cols), *result_cols, *flag],
            schema=self.output_schema,
        )


class _DistinctRequests:
    """Deduplicates requests and maps each one back to its input rows."""

    def __init__(self, rows: Iterable[tuple]):
        request_ids: dict[tuple, int] = {}
        self.number_of_row = np.array(
            [request_ids.setdefault(row, len(request_ids)) for row in rows],
            dtype=np.int64,
        )
        self.values = list(request_ids)
        self._rows_by_number = np.argsort(self.number_of_row, kind="stable")
        self._counts = np.bincount(self.number_of_row)
        self._starts = np.cumsum(self._counts) - self._counts

    def pair_with(
        self, request_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Given the request id of each result row, yield matching input and result row indices in chunks."""
        counts = self._counts[request_ids]
        end_offsets = np.cumsum(counts)
        n_pairs = int(counts.sum())
        for start in range(0, n_pairs, _OUTPUT_ROWS):
            pair_indices = np.arange(start, min(start + _OUTPUT_ROWS, n_pairs))
            result_indices = np.searchsorted(end_offsets, pair_indices, side="right")
            offsets_in_group = pair_indices - (
                end_offsets[result_indices] - counts[result_indices]
            )
            yield self._rows_by_number[
                self._starts[request_ids[result_indices]] + offsets_in_group
            ], result_indices


def _coalesce_small_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate small record batches, since every batch sent to the JVM has a fixed overhead."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        n_bytes += batch.get_total_buffer_size()
        if n_rows >= _OUTPUT_ROWS or n_bytes >= _OUTPUT_BYTES:
            yield batch if len(buffer) == 1 else pa.concat_batches(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield pa.concat_batches(buffer)
