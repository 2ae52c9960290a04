"""Select conversations from reply trees using only DataFrame operations.

Each message has a ``tree_id``, a ``message_id`` within that tree, the ``parent_id`` it replies to,
a ``role``, a ``text`` and a ``score``. Ancestors are found by pointer doubling with self-joins, so
a tree of depth d takes log2(d) iterations, and no row ever holds a whole path or tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.numbering import add_row_numbers
from readloom.functions.arguments import require_positive
from readloom.functions.frames import attach, top_k
from readloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def build_linear_paths(turns: DataFrame) -> DataFrame:
    """Apply ``select_best_paths`` to linear conversations.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Every row, including
    duplicates, is treated as a reply to the previous one. Null turns sort last, and ties on turn
    are broken by role and text. Rows with a null ``conv_id`` form one conversation.

    Rows are numbered in evenly sized slices and traversed with only a lookup key for their text,
    which is joined back once at the end. Only tied rows carry their text, as it is a sort key.
    """
    turn_key = ["tree", "slot"]
    keyed = turns.select(
        F.struct("conv_id").alias("tree"),
        F.struct("turn").alias("slot"),
        "role",
        "text",
    )
    duplicate_keys, n_duplicate_keys = materialize_with_count(
        keyed.groupBy(*turn_key).count().filter(F.col("count") > 1)
    )
    rows = keyed.withColumns(
        {"text": F.lit(None).cast("string"), "copy": F.lit(None).cast("long")}
    )
    if n_duplicate_keys:
        tied = keyed.join(duplicate_keys, turn_key, "left_semi")
        tied = materialize(tied.withColumn("copy", F.monotonically_increasing_id()))
        rows = rows.join(duplicate_keys, turn_key, "left_anti").unionByName(tied)
    order = [F.asc_nulls_last(name) for name in ("slot.turn", "role", "text", "copy")]
    messages = add_row_numbers(rows, "tree", order, "message_id").select(
        F.col("tree.conv_id").alias("tree_id"),
        "message_id",
        F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id"),
        "role",
        F.struct(*turn_key, "copy", "text").alias("text"),
        F.lit(0.0).alias("score"),
    )
    paths = select_best_paths(materialize(messages))
    keyed_paths = paths.select(*paths.columns[:-1], "text.*")
    with_text = (
        keyed_paths.filter(F.col("copy").isNull())
        .drop("text")
        .join(keyed.drop("role"), turn_key)
    )
    if n_duplicate_keys:
        with_text = with_text.unionByName(keyed_paths.filter(F.col("copy").isNotNull()))
    return with_text.select(*paths.columns)


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` root-to-leaf paths, or on all if None.

    The output columns are tree_id, branch (1-based, best first), branch_score, position (0 at the
    root), message_id, role and text. A branch's score is the mean of its message scores, with null
    counted as 0. Ties go to the longer branch, then to the smaller leaf id.

    A message whose parent is null or missing is a root. Messages in or below a cycle have no root
    and are dropped, as are those with a null id. Duplicate ids keep the highest-scoring row.
    Rows with a null ``tree_id`` form one tree. Empty input returns an empty DataFrame.
    """
    keyed = messages.filter(F.col("message_id").isNotNull()).select(
        F.struct("tree_id", "message_id").alias("node"),
        F.struct("tree_id", F.col("parent_id").alias("message_id")).alias("up"),
        F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        "role",
        "text",
    )
    dedup_order = [F.desc("score"), "up"]
    nodes = materialize(
        top_k(keyed.drop("role", "text"), "node", dedup_order, 1).drop("place")
    )
    ancestor_tables = _build_ancestor_tables(nodes)
    parents = nodes.select(F.col("up").alias("node")).distinct()
    leaves = (
        ancestor_tables[-1]
        .filter(F.col("up").isNull())
        .join(parents, "node", "left_anti")
        .select(
            "node.tree_id",
            "node",
            "depth",
            (F.col("score") / F.col("depth")).alias("mean"),
        )
    )
    order = [F.desc("mean"), F.desc("depth"), "node"]
    if branches is None:
        ranked = add_row_numbers(
            leaves.withColumn("tree", F.struct("tree_id")), "tree", order, "place"
        )
    else:
        require_positive(branches=branches)
        ranked = top_k(leaves, "tree_id", order, branches)
    branch_cols = [
        F.col("place").cast("long").alias("branch"),
        F.col("mean").alias("branch_score"),
    ]
    path_nodes = _expand_paths(
        ranked.select(*branch_cols, "node", (F.col("depth") - 1).alias("position")),
        ancestor_tables,
    )
    # Read the texts only at this point. The join reuses their shuffle by node.
    contents = top_k(keyed, "node", [*dedup_order, "role", "text"], 1)
    return path_nodes.join(contents, "node").select(
        "node.tree_id",
        "branch",
        "branch_score",
        "position",
        "node.message_id",
        "role",
        "text",
    )


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables: table k maps each ``node`` to its 2 ** k-th ancestor, ``up``.

    ``up`` is null beyond the root. ``depth`` and ``score`` are the message count and score sum
    from the node up to, but excluding, that ancestor.
    """
    parent = F.when(F.col("up.message_id").isNotNull(), F.col("up")).alias("up")
    ancestors = nodes.select(
        "node", parent, F.lit(1).cast("long").alias("depth"), "score"
    )
    tables = [ancestors]
    prev_n_pending = None
    n_pending = ancestors.filter(F.col("up").isNotNull()).count()
    # Each iteration resolves at least one message, unless all pending ones are in or below a cycle.
    while n_pending not in (0, prev_n_pending):
        lookup = ancestors.select(
            F.col("node").alias("up"), F.struct("*").alias("above")
        )
        next_ancestors = attach(
            ancestors.filter(F.col("up").isNotNull()), lookup, "up", "left"
        ).select(
            "node",
            "above.up",
            (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
            (F.col("score") + F.coalesce("above.score", F.lit(0))).alias("score"),
        )
        prev_n_pending = n_pending
        ancestors, n_pending = materialize_with_metrics(
            next_ancestors.union(ancestors.filter("up IS NULL")), F.count("up")
        )
        tables.append(ancestors)
    return tables


def _expand_paths(path_nodes: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into all nodes on its path. Long jumps run first, while there are few rows."""
    for power, ancestors in reversed(list(enumerate(ancestor_tables[:-1]))):
        current = F.struct("node", "position")
        ancestor_position = F.col("position") - 2**power
        ancestor = F.struct(
            F.col("up").alias("node"), ancestor_position.alias("position")
        )
        expanded = F.when(
            F.col("position") >= 2**power, F.array(current, ancestor)
        ).otherwise(F.array(current))
        jumps = ancestors.filter(F.col("up").isNotNull()).select("node", "up")
        path_nodes = path_nodes.join(jumps, "node", "left").select(
            "branch", "branch_score", F.inline(expanded)
        )
    return path_nodes
