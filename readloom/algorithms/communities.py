"""Community detection by greedy agglomerative modularity maximisation.

In each iteration, every community selects the neighbour with the highest modularity gain. Mutual
pairs merge, along with any communities that selected either member. The graph is then contracted,
so each iteration processes less data. Edges to hubs have low gain, which prevents accounts with
many followers from collapsing the graph into one community.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.contraction import resolve_groups, apply_merges
from readloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def modularity_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its community's ``smallest`` node and ``size``.

    ``edges`` must contain each undirected edge (``a``, ``b``) once, with no self-loops. Merging
    continues while modularity increases by any amount, because early iterations gain very little
    in a dense cluster. The first iteration without a gain is discarded.
    """
    edges, edge_count = materialize_with_count(
        edges.select("a", "b", F.lit(1).cast("long").alias("weight"))
    )
    if not edge_count:
        return resolve_groups(nodes, [])
    total_degree = 2 * edge_count
    volumes, best_modularity = _compute_modularity(edges, total_degree)
    levels = []
    while True:
        merges = _choose_merges(edges, volumes, total_degree)
        previous_tables = edges, volumes
        edges = _contract_edges(edges, merges)
        volumes, modularity = _compute_modularity(edges, total_degree)
        release(*previous_tables)
        if modularity <= best_modularity:
            release(edges, volumes, merges)
            return resolve_groups(nodes, levels)
        levels.append(merges)
        best_modularity = modularity


def _compute_modularity(
    edges: DataFrame, total_degree: int
) -> tuple[DataFrame, Decimal]:
    """Return each community's ``volume`` (degree sum) and the graph's scaled modularity.

    Scaling by ``total_degree`` squared gives an integer, so comparisons have no rounding error.
    """
    internal_weight = F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)
    volumes = (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.sum("weight").alias("volume"), F.sum(internal_weight).alias("inside"))
    )
    internal_degree, volume = (
        F.col(name).cast("decimal(18)") for name in ("inside", "volume")
    )
    return materialize_with_metrics(
        volumes, F.sum(internal_degree * total_degree - volume * volume)
    )


def _choose_merges(
    edges: DataFrame, volumes: DataFrame, total_degree: int
) -> DataFrame:
    """Build a merge table with one row per community."""
    cross_edges = edges.filter(F.col("a") != F.col("b"))
    for endpoint in ("a", "b"):
        cross_edges = cross_edges.join(
            volumes.select("node", "volume").toDF(endpoint, f"volume_{endpoint}"),
            endpoint,
        )
    gain = F.col("weight") - F.col("volume_a") / total_degree * F.col("volume_b")
    # Hash-based jitter breaks ties consistently, so both endpoints select the globally best edge.
    score = gain * (1 + F.hash("a", "b") * 1e-19)
    neighbour = F.when(F.col("node") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    best_neighbours = materialize(
        cross_edges.filter(gain > 0)
        .withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.max_by(neighbour, score).alias("pick"))
    )
    mutual_pairs = best_neighbours.join(
        best_neighbours.toDF("pick", "node"), ["node", "pick"], "left_semi"
    )
    mutual_pairs = mutual_pairs.select("pick", F.least("node", "pick").alias("leader"))
    assignments = best_neighbours.join(mutual_pairs, "pick")
    return materialize(
        volumes.join(assignments, "node", "left").select(
            "node", F.coalesce("leader", "node").alias("leader")
        )
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return materialize(
        apply_merges(edges, merges, "a", "b")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.sum("weight").alias("weight"))
    )
