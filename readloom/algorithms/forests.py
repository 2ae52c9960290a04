"""Find the root of every node in a forest in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.frames import union_all
from readloom.sources.scratch import materialize, materialize_with_metrics


def find_roots(edges: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node`` in a ``forest`` and the number of ``hops`` to it.

    ``edges`` must be acyclic, with one row per node that has a ``parent``. Each iteration applies
    pointer doubling to the unresolved nodes and materializes only those rows.
    """
    initial_columns = {
        "root": F.col("parent"),
        "hops": F.lit(1),
        "has_arrived": F.lit(False),
    }
    unresolved = materialize(edges).withColumns(initial_columns)
    resolved = []
    unresolved_count = 1
    while unresolved_count:
        ancestors = union_all([unresolved, *resolved]).select(
            "forest",
            F.col("node").alias("root"),
            F.struct(*initial_columns).alias("above"),
        )
        column_updates = {
            "root": F.coalesce("above.root", "root"),
            "hops": F.col("hops") + F.coalesce("above.hops", F.lit(0)),
            "has_arrived": F.coalesce("above.has_arrived", F.lit(True)),
        }
        updated = (
            unresolved.join(ancestors, ["forest", "root"], "left")
            .withColumns(column_updates)
            .drop("above")
        )
        updated, unresolved_count = materialize_with_metrics(
            updated, F.count_if(~F.col("has_arrived"))
        )
        resolved.append(updated.filter("has_arrived"))
        unresolved = updated.filter(~F.col("has_arrived"))
    return union_all(resolved).drop("has_arrived")
