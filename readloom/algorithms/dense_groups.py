"""Dense subgraph detection in linear work.

Nodes in a dense subgraph have similar degrees, so an edge whose endpoints differ widely in degree
leads outside it, to a hub or a peripheral node. These edges are pruned, and each remaining
connected component is tested for density as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.components import connected_components
from readloom.functions.frames import attach
from readloom.sources.scratch import materialize

MIN_DENSITY = 0.3
MAX_DEGREE_RATIO = 2


def find_dense_groups(edges: DataFrame, min_density: float = MIN_DENSITY) -> DataFrame:
    """Return each ``node`` in a dense group with the group's ``smallest`` node.

    A group is dense if it contains a cycle and its edge density is at least ``min_density``.
    ``edges`` must contain each undirected edge between the BIGINT node ids ``a`` and ``b`` once.
    """
    edges = materialize(edges)
    degrees = _degrees(edges)
    for endpoint in "ab":
        edges = attach(edges, degrees.toDF(endpoint, f"degree_{endpoint}"), endpoint)
    min_degree = F.least("degree_a", "degree_b")
    max_degree = F.greatest("degree_a", "degree_b")
    internal_edges = materialize(
        edges.filter(
            (min_degree > 1) & (max_degree <= MAX_DEGREE_RATIO * min_degree)
        ).select("a", "b")
    )
    nodes = materialize(_degrees(internal_edges))
    members = materialize(
        connected_components(nodes, internal_edges, ordered_passes=2).join(
            nodes, "node"
        )
    )
    min_avg_degree = F.greatest(F.lit(2), min_density * (F.count("*") - 1))
    groups = members.groupBy("smallest").agg(
        (F.avg("count") >= min_avg_degree).alias("is_dense")
    )
    return attach(members, groups.filter("is_dense"), "smallest").select(
        "node", "smallest"
    )


def _degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
