"""Save and load a fitted model's arrays on any file system that Spark supports.

The arrays are serialised as a single NumPy archive, split into blocks and stored as Parquet rows.
Nothing is pickled, so loading a model never executes code from its files.
"""

from __future__ import annotations

from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

_BLOCK_BYTES = 512 << 10


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write numeric or string arrays to a new directory at ``path``."""
    archive = BytesIO()
    np.savez_compressed(archive, **arrays)
    data = archive.getvalue()
    offsets = range(0, len(data), _BLOCK_BYTES)
    blocks = pa.table(
        {
            "start": offsets,
            "block": [data[offset : offset + _BLOCK_BYTES] for offset in offsets],
        }
    )
    spark.createDataFrame(blocks).write.parquet(str(path))


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, keyed by name."""
    blocks = spark.read.parquet(str(path)).toArrow().sort_by("start")["block"]
    with np.load(BytesIO(b"".join(blocks.to_pylist())), allow_pickle=False) as archive:
        return dict(archive)
