"""Graph contraction helpers for merging nodes and resolving their final representatives.

A *merge table* maps each ``node`` to its representative, ``leader``. Nodes missing from the table
map to themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.frames import attach
from readloom.sources.scratch import materialize


def apply_merges(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in ``columns`` with their representatives."""
    for column in columns:
        representatives = merges.select(
            F.col("node").alias(column), F.col("leader").alias("_leader")
        )
        df = (
            attach(df, representatives, column, "left")
            .withColumn(column, F.coalesce("_leader", column))
            .select(*df.columns)
        )
    return df


def resolve_representatives(nodes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Add a ``leader`` column with the representative of each ``node`` after all ``levels``.

    Each level's nodes must be representatives in the previous level. Levels are composed in
    reverse order, since the last is the smallest.
    """
    assignments = nodes.withColumn("leader", F.col("node"))
    if not levels:
        return assignments
    combined_merges = levels[-1]
    for merges in reversed(levels[:-1]):
        combined_merges = apply_merges(merges, combined_merges, "leader")
    return materialize(apply_merges(assignments, combined_merges, "leader"))


def resolve_groups(nodes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Return each ``node`` with its group's ``smallest`` node and ``size`` after all ``levels``."""
    assignments = resolve_representatives(nodes.select("node"), levels)
    groups = assignments.groupBy("leader").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return attach(assignments, groups, "leader").select("node", "smallest", "size")
