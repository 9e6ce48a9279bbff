"""Save and load trained models as single files on any Spark-supported storage.

Each file is a NumPy archive of plain arrays. Pickle is not used, so loading a model cannot execute code.
"""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from keyfan import files

_MAX_MODEL_BYTES = 128 << 20


def save_arrays(
    spark: SparkSession, path: str, model_type: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Atomically write a model tagged with ``model_type``. Raises ``FileExistsError`` if the file already exists."""
    buffer = io.BytesIO()
    np.savez(buffer, kind=model_type, **arrays)
    files.publish(spark, path, buffer.getvalue())


def load_arrays(
    spark: SparkSession, path: str, model_type: str
) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`, validating that the file matches ``model_type``."""
    arrays = dict(
        np.load(io.BytesIO(read_file_with_size_limit(spark, path, _MAX_MODEL_BYTES)))
    )
    if arrays.pop("kind", None) != model_type:
        raise ValueError(f"{path} holds no {model_type} model")
    return arrays


def read_file_with_size_limit(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file that will be broadcast, checking its size before loading the content."""
    within_limit_df = (
        spark.read.format("binaryFile").load(path).filter(col("length") <= max_bytes)
    )
    if (row := within_limit_df.select("content").first()) is None:
        raise ValueError(f"{path} is empty or larger than {max_bytes} bytes")
    return bytes(row.content)
