"""Multi-target shortest paths.

A node with one successor has only one next hop, so chains of such nodes are first contracted by
pointer doubling in a logarithmic number of iterations. The search then runs on the remaining nodes
with weighted edges, taking several steps per materialized table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.columns import or_zero
from readloom.functions.frames import attach, union_all
from readloom.sources.scratch import materialize, materialize_with_metrics, release

_STEPS_PER_PASS = 4


def find_nearest_targets(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach a target, with the ``hops`` to its nearest ``target``.

    ``targets`` contains distinct ``node`` values, and ``edges`` are directed from ``src`` to
    ``dst``. Ties are broken by the smallest target.
    """
    edges = materialize(
        edges.select(F.col("src").alias("node"), "dst").join(
            targets, "node", "left_anti"
        )
    )
    chains = _contract_chains(edges)
    branch_edges = edges.join(chains, "node", "left_anti").withColumn(
        "length", F.lit(1)
    )
    branch_edges = materialize(_shortcut_chains(branch_edges, chains))
    routes = targets.select(
        "node",
        F.struct(F.lit(0).alias("hops"), F.col("node").alias("target")).alias("route"),
        F.lit(True).alias("is_new"),
    )
    improved = True
    while improved:
        previous_routes = routes
        routes, improved = materialize_with_metrics(
            _expand_frontier(previous_routes, branch_edges), F.count_if("is_new")
        )
        release(previous_routes)
    release(edges, branch_edges)
    return union_all([routes, _relax_edges(routes, chains)]).select("node", "route.*")


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Return each single-successor node's chain end (``dst``) and distance to it (``length``).

    A chain that enters a cycle has no end, so its ``dst`` is an arbitrary node in that cycle.
    """
    chains = (
        edges.groupBy("node")
        .agg(
            F.min("dst").alias("dst"),
            F.max("dst").alias("last"),
            F.lit(1).alias("length"),
        )
        .filter(F.col("dst") == F.col("last"))
    )
    updated_count = None
    while True:
        previous_chains = chains
        previous_updated_count = updated_count
        chains, updated_count = materialize_with_metrics(
            _shortcut_chains(previous_chains, previous_chains), F.count_if("moved")
        )
        release(previous_chains)
        if updated_count in (0, previous_updated_count):
            return chains


def _shortcut_chains(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Redirect each edge that enters a chain to the furthest known node along that chain."""
    shortcuts = chains.select("node", "dst", "length").toDF("dst", "end", "further")
    return attach(edges, shortcuts, "dst", "left").select(
        "node",
        F.coalesce("end", "dst").alias("dst"),
        (F.col("length") + or_zero("further")).alias("length"),
        F.col("end").isNotNull().alias("moved"),
    )


def _relax_edges(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend ``routes`` backwards by one edge and return the shortest route per predecessor."""
    extended_route = F.col("route").withField(
        "hops", F.col("route.hops") + F.col("length")
    )
    candidates = attach(
        edges, routes.select(F.col("node").alias("dst"), "route"), "dst"
    )
    return candidates.groupBy("node").agg(F.min(extended_route).alias("route"))


def _expand_frontier(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand the frontier by several steps, flagging routes improved in the last as ``is_new``."""
    frontiers = [routes.filter("is_new")]
    for _ in range(_STEPS_PER_PASS):
        frontiers.append(_relax_edges(frontiers[-1], edges))
    candidates = union_all(
        df.select("node", "route", F.lit(df is frontiers[-1]).alias("is_new"))
        for df in (routes, *frontiers[1:])
    )
    best_route = F.min(F.struct("route", "is_new")).alias("best")
    return candidates.groupBy("node").agg(best_route).select("node", "best.*")
