"""PageRank with a proven bound on each node's relative error.

Dangling nodes distribute their rank uniformly across all nodes, exactly as teleportation does.
Dropping that mass instead only changes the solution by a constant factor, so the iteration needs
no global sum and the result is normalised once at the end.

A node's ``rank`` is always the teleport probability plus its contributions from the mass that other
nodes have propagated (``passed``). Only the residual, ``rank - passed``, is propagated, and only
while it exceeds a threshold, so converged regions cost nothing while the rest converge.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions.columns import ceil_div
from readloom.functions.frames import attach
from readloom.sources.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

DAMPING = 0.85

_TELEPORT_PROBABILITY = 1 - DAMPING
_STEPS_PER_PASS = 4
_TARGETS_PER_ROW = 1024

# After these initial iterations, most of the remaining error is a scale factor common to all nodes.
_RESCALED_PASSES = 2


def pagerank(nodes: DataFrame, edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each ``node`` with its ``rank``, scaled to mean 1 and accurate to ``tolerance``.

    ``edges`` must contain distinct (``src``, ``dst``) pairs from ``nodes``, with no self-loops.
    """
    if not 1e-9 <= tolerance < 1:
        raise ValueError(
            f"tolerance must be at least 1e-9 and below 1, not {tolerance}"
        )
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("degree")
    )
    nodes = nodes.select("node").dropna().distinct().join(degrees, "node", "left")
    materialized, node_count = materialize_with_count(nodes)
    ranks = materialized.withColumns(
        {"rank": F.lit(_TELEPORT_PROBABILITY), "passed": F.lit(0.0)}
    )
    if not node_count:
        return ranks.select("node", "rank")
    bucket = F.pmod(F.xxhash64("dst"), ceil_div(F.col("degree"), _TARGETS_PER_ROW))
    adjacency = materialize(
        edges.select(F.col("src").alias("node"), "dst")
        .join(materialized, "node")
        .groupBy("node", "degree", bucket.alias("row"))
        .agg(F.collect_list("dst").alias("targets"))
        .drop("row")
    )
    # The bound in ``_pin_with_error_bound`` is still met if every node retains this much residual.
    residual_threshold = _TELEPORT_PROBABILITY * min(tolerance, 0.1) / 10
    with freeing_shuffles(edges.sparkSession):
        for iteration in count(1):
            ranks, mean_rank, mean_residual, error_bound = _pin_with_error_bound(
                _propagate_residuals(adjacency, ranks, residual_threshold), node_count
            )
            release(materialized)
            materialized = ranks
            if error_bound <= tolerance:
                break
            if iteration <= _RESCALED_PASSES:
                ranks = _rescale_ranks(ranks, mean_residual)
    release(adjacency)
    return ranks.select("node", (F.col("rank") / mean_rank).alias("rank"))


def _propagate_residuals(
    adjacency: DataFrame, ranks: DataFrame, threshold: float
) -> DataFrame:
    """Propagate residuals above ``threshold`` for several steps; update ``rank`` and ``passed``."""

    def propagated_mass(amount: Column) -> Column:
        sent = F.coalesce(
            _rounded_contribution(amount) * F.col("degree") / DAMPING, amount
        )
        return F.when(F.abs(amount) > threshold, sent).otherwise(0.0)

    amount = F.col("amount")
    rank = F.col("rank")
    propagated = F.col("passed")
    residual = rank - propagated
    messages = ranks.select("node", residual.alias("amount"))
    for step in range(_STEPS_PER_PASS):
        messages = (
            attach(adjacency, messages.filter(F.abs(amount) > threshold), "node")
            .select(
                F.explode("targets").alias("node"),
                _rounded_contribution(amount).alias("amount"),
            )
            # Spark infers this filter for only some uses of a step. Adding it lets all reuse one shuffle.
            .filter(F.col("node").isNotNull())
            .groupBy("node")
            .agg(F.sum(amount).alias("amount"))
        )
        received_col = f"received_{step}"
        ranks = ranks.join(messages.toDF("node", received_col), "node", "left")
        propagated += propagated_mass(residual)
        residual = F.coalesce(received_col, F.lit(0.0))
        rank += residual
    return ranks.select(
        "node", "degree", rank.alias("rank"), propagated.alias("passed")
    )


def _rounded_contribution(amount: Column) -> Column:
    """Return the contribution per outgoing edge, rounded to 12 bits by Veltkamp splitting.

    Rounded values compress well and sum exactly. The remainder stays in the residual to be
    propagated later.
    """
    exact = amount * DAMPING / F.col("degree")
    scaled = exact * float(2**41 + 1)
    return scaled - (scaled - exact)


def _rescale_ranks(ranks: DataFrame, mean_residual: float) -> DataFrame:
    """Scale all propagated mass by a common factor so that the mean residual becomes zero."""
    factor = _TELEPORT_PROBABILITY / (_TELEPORT_PROBABILITY - mean_residual)
    rank = _TELEPORT_PROBABILITY + factor * (F.col("rank") - _TELEPORT_PROBABILITY)
    return ranks.withColumns({"rank": rank, "passed": factor * F.col("passed")})


def _pin_with_error_bound(
    ranks: DataFrame, node_count: int
) -> tuple[DataFrame, float, float, float]:
    """Return the materialized ranks, mean rank, mean residual and error bound on any scaled rank.

    The remaining error is the residual propagated along paths of every length. A residual of
    ``e * _TELEPORT_PROBABILITY`` at every node sums to ``e`` times each true rank. A residual of
    ``e * rank`` sums to at most ``e * horizon`` times the true rank, since paths longer than
    ``horizon`` contribute negligibly. Allowing both terms per node keeps the largest hubs from
    delaying termination.
    """
    horizon = (
        math.log(node_count / _TELEPORT_PROBABILITY) / -math.log(DAMPING)
        + 1 / _TELEPORT_PROBABILITY
        + 1
    )
    residual = F.col("rank") - F.col("passed")
    abs_residual = F.abs(residual)
    ranks, mean_rank, mean_residual, max_relative_residual, mean_abs_residual = (
        materialize_with_metrics(
            ranks,
            F.avg("rank"),
            F.avg(residual),
            F.max(abs_residual / (_TELEPORT_PROBABILITY + F.abs("rank") / horizon)),
            F.avg(abs_residual),
        )
    )
    mean_error = mean_abs_residual / _TELEPORT_PROBABILITY
    if max_relative_residual >= 1 or mean_rank <= mean_error:
        return ranks, mean_rank, mean_residual, math.inf
    rank_error = 2 * max_relative_residual / (1 - max_relative_residual)
    return (
        ranks,
        mean_rank,
        mean_residual,
        (1 + rank_error) * (1 + mean_error / mean_rank) - 1,
    )
