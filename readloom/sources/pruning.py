"""Filter a large table by a set of keys before any shuffle.

A small key set is pushed down to the Parquet reader as an IN list, which skips partitions, row
groups and pages using their statistics and Bloom filters. That list is the only row data collected
from the executors into Python.

A larger key set is materialized and semi-joined, with its min/max range still pushed down to the
reader. If its measured size is small enough, it is broadcast and Spark applies dynamic partition
pruning. Otherwise Spark filters the scan with a runtime Bloom filter of the keys, within the limits
configured in ``session``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.sources.scratch import materialize_with_metrics

MAX_IN_LIST_KEYS = 1000
MAX_BROADCAST_BYTES = 32 << 20

# Hash table overhead per key, in addition to the key's own bytes.
_ENTRY_BYTES = 48


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the keys in the first column of ``keys``.

    Null keys never match. Any other columns, such as a partition column, must be functionally
    dependent on the first, and are used to prune the tables that contain them.
    """
    keys, key_col = keys.dropna().distinct(), F.col(keys.columns[0])
    collected_keys = keys.limit(MAX_IN_LIST_KEYS + 1).toArrow()

    def get_common_columns(df: DataFrame) -> list[str]:
        return [name for name in keys.columns if name in df.columns]

    def apply_in_filter(df: DataFrame) -> DataFrame:
        for name in get_common_columns(df):
            df = df.filter(
                F.col(name).isin(sorted(set(collected_keys[name].to_pylist())))
            )
        return df

    if len(collected_keys) <= MAX_IN_LIST_KEYS:
        return apply_in_filter
    size_expr = F.sum(F.octet_length(key_col.cast("string")) + _ENTRY_BYTES)
    materialized_keys, total_bytes, min_key, max_key = materialize_with_metrics(
        keys, size_expr, F.min(key_col), F.max(key_col)
    )
    # Spark propagates this predicate to the table, and runtime pruning requires a filtered side.
    join_keys = materialized_keys.filter(key_col.between(min_key, max_key))
    if total_bytes <= MAX_BROADCAST_BYTES:
        join_keys = F.broadcast(join_keys)
    return lambda df: df.join(join_keys, get_common_columns(df), "left_semi").select(
        *df.columns
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return the rows of ``df`` whose ``column`` value is non-null and appears in ``keys``."""
    return make_key_filter(keys.select(column))(df)
