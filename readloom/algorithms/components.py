"""Connected components by randomised contraction.

Each iteration orders the nodes randomly and merges each node into the first in its neighbourhood.
This removes a roughly constant fraction of nodes regardless of topology, so even a long chain needs
only a logarithmic number of shrinking iterations (Bögeholz, Brand and Todor, ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.contraction import resolve_groups, apply_merges
from readloom.sources.scratch import materialize, materialize_with_count, release


def connected_components(
    nodes: DataFrame, edges: DataFrame, ordered_passes: int = 0
) -> DataFrame:
    """Return each ``node`` with its component's ``smallest`` node and ``size``.

    ``edges`` contains undirected edges between the BIGINT node ids ``a`` and ``b``.
    """
    return resolve_groups(nodes, merge_components(edges, ordered_passes))


def merge_components(edges: DataFrame, ordered_passes: int = 0) -> list[DataFrame]:
    """Return the merge tables, one per level, that contract each component to a single node.

    The first ``ordered_passes`` iterations order nodes by id. This contracts a star centred on its
    smallest node in one iteration, whereas a random order would only halve it.
    """
    levels = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        seed = len(levels) if len(levels) >= ordered_passes else None
        levels.append(_choose_representatives(edges, seed))
        previous_edges = edges
        edges, edge_count = _deduplicate_edges(
            apply_merges(previous_edges, levels[-1], "a", "b")
        )
        release(previous_edges)
    return levels


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return materialize_with_count(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int | None) -> DataFrame:
    """Build a merge table mapping each endpoint to the first node in its closed neighbourhood."""
    sort_key_a, sort_key_b = (
        F.col(endpoint) if seed is None else F.xxhash64(F.lit(seed), endpoint)
        for endpoint in "ab"
    )
    return materialize(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(sort_key_a < sort_key_b, F.col("a"))
            .otherwise(F.col("b"))
            .alias("first"),
            F.least(sort_key_a, sort_key_b).alias("draw"),
        )
        .groupBy("node")
        .agg(F.min_by("first", "draw").alias("leader"))
    )
