"""Distributed row numbering for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

_NUMBERS_PER_BLOCK = 4096


def add_row_numbers(
    df: DataFrame, group_col: str, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based BIGINT row number within each non-null group as ``output_col``.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned
    evenly and numbered within each partition, with an offset for groups that span partitions.
    Each task outputs one sorted range partition.
    """
    partitioned = df.repartitionByRange(group_col, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized, max_partition_id = materialize_with_metrics(
        partitioned, F.max("_slice")
    )
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        materialized.groupBy(group_col, "_slice")
        .count()
        .select(
            group_col, "_slice", F.sum("count").over(offset_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    partition_window = Window.partitionBy("_slice", group_col).orderBy(*order)
    return (
        materialized.repartitionById((max_partition_id or 0) + 1, "_slice")
        .withColumn(output_col, F.row_number().over(partition_window))
        .join(F.broadcast(offsets), [group_col, "_slice"], "left")
        .select(
            *df.columns,
            (F.col(output_col) + F.coalesce("_carried", F.lit(0))).alias(output_col),
        )
    )


def pin_with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Materialize ``df`` with 1-based row numbers in ``output_col`` (INT, or BIGINT if needed)."""
    materialized, row_count = materialize_with_count(df.withColumn("_all", F.lit(0)))
    numbered = add_row_numbers(materialized, "_all", order, output_col).drop("_all")
    numbered = materialize(
        numbered.withColumn(
            output_col, F.col(output_col).cast("int" if row_count < 2**31 else "long")
        )
    )
    release(materialized)
    return numbered


def explode_range(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Explode each row in blocks for ``output_col`` = 1 to ``end_col``, which must be positive."""
    block_starts = F.sequence(
        F.lit(1).cast("long"), F.col(end_col), F.lit(_NUMBERS_PER_BLOCK)
    )
    block_end = F.least(F.col("_start") + (_NUMBERS_PER_BLOCK - 1), F.col(end_col))
    return (
        df.withColumn("_start", F.explode(block_starts))
        .repartition(*df.columns, "_start")
        .withColumn(output_col, F.explode(F.sequence("_start", block_end)))
        .drop("_start")
    )
