"""Join and ranking helpers for skewed data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_PARTITIONS = 2**31 - 1


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def attach(
    rows: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``summary`` aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for
    the join, and a side that was just grouped by the join key skips that shuffle. A no-op coalesce
    discards the summary's known partitioning, which enables the skew join optimization.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(summary.coalesce(_MAX_PARTITIONS), join_keys, how)


def repartition_for_fan_out(df: DataFrame, *keys: str, tasks: int = 0) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    AQE sizes tasks by their input and would coalesce these small partitions, but it respects an
    explicit partition count. Callers that know the size of the fan-out can set ``tasks`` to
    request more partitions than the session default.
    """
    conf = df.sparkSession.conf
    num_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(num_partitions or conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(num_partitions, tasks), *keys)


def salted_join(
    rows: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    rows_per_salt: int,
    tasks: int = 0,
) -> DataFrame:
    """Run an inner join, salting each key's ``rows`` into buckets of about ``rows_per_salt``.

    AQE detects skew from input size, so it misses keys with a large join output. Here
    ``other_df`` is replicated for each salt value, and the salt is added to the join key.
    """
    salt_counts_df = rows.groupBy(*on).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_lots")
    )
    salted_df = attach(rows, salt_counts_df, on).withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), "_lots")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lots") - 1))
    replicated_df = attach(other_df, salt_counts_df, on).withColumn("_salt", all_salts)
    join_keys = [*on, "_salt"]
    salted_df, replicated_df = (
        repartition_for_fan_out(df, *join_keys, tasks=tasks)
        for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, join_keys).drop("_lots", "_salt")


def top_k(
    df: DataFrame, group_col: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows
    of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a lazily evaluated scalar subquery."""
    return df.agg(F.count("*")).scalar()


def row_counts(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, with its name in ``label_col`` and its ``row_count``."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in dfs_by_name.items()
    )
