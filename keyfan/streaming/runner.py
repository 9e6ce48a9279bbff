"""Start streaming queries with settings that suit long-lived state."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

Trigger = Mapping[str, Any]
"""Keyword arguments for ``DataStreamWriter.trigger``. By default a query processes all available data and stops."""

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    target_path: str,
    trigger: Trigger | None,
) -> StreamingQuery:
    """Start a query with its checkpoint under ``target_path``, so that both are moved or dropped together.

    State never expires in these jobs, so unless the session sets a state store provider, RocksDB is used to keep it
    off the heap. A query copies the session config when it starts, so the config can be restored afterwards.
    """
    trigger = trigger or {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{target_path}/_stream").trigger(
        **trigger
    )
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        return writer.start()
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
