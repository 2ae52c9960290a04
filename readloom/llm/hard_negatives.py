"""Hard negative mining for contrastive training: find high-scoring rows with a different label.

The search is exact. Rows are hash-partitioned into shards and anchors into blocks, both of bounded
size, and each task searches one shard for one block; see ``length_buckets``. Only each task's top-k
rows reach the global ranking. Positives are searched within per-label shards. Skewed labels or
vectors, even those covering a third of the rows, are distributed evenly. No vector is broadcast.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.functions.frames import repartition_for_fan_out, top_k
from readloom.llm.frames import pin_for_join
from readloom.llm.length_buckets import (
    HIGHEST,
    LOWEST,
    Vectors,
    top_k_in_windows,
    build_length_buckets,
)
from readloom.sources.scratch import materialize

VALUES_PER_TASK = 1 << 21

_QUERY_BATCH_SIZE = 256

# Approximate size of a row excluding its vector, measured in vector components.
_ROW_OVERHEAD = 8
_TILE_KEYS = ["pool", "shard", "block"]
_MATCH_COLUMNS = ["anchor_id", "window", "vec_id", "score"]


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``; return ``vec_id``, ``label``, ``vector``.

    Other columns are ignored. Rows are dropped if the id, label or embedding is null, or if any
    component is null, NaN or infinite. Rows are deduplicated by id, keeping the first when ordered
    by label and vector.
    """
    require_positive(scale=scale)
    values = F.col("embedding").cast("array<double>")
    valid_rows = embeddings.filter(
        F.forall(values, lambda x: F.abs(x) < float("inf"))
    ).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("vector"),
    )
    return top_k(valid_rows.dropna(), "vec_id", ["label", "vector"], 1).drop("place")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    min_ratio: Decimal = Decimal("0.3"),
    max_ratio: Decimal = Decimal("0.9"),
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triples with ``rank`` and scores.

    ``vectors`` is the output of ``quantise``, and ``is_anchor`` selects the anchors. Rows are
    ranked by descending inner product with the anchor, with ties broken by ascending id. An
    anchor's positives are the top ``positives`` other rows with the same label. For each positive,
    the negatives are the top ``negatives`` rows with a different label that score between
    ``min_ratio`` and ``max_ratio`` times the positive's score, inclusive. If fewer rows qualify,
    all are returned. Empty input produces empty output.

    Shorter vectors, including empty ones, are zero-padded. A positive that scores below 0 has an
    empty score range and produces no triples. Scores that could overflow a BIGINT are rejected.
    """
    require_positive(
        positives=positives, negatives=negatives, values_per_task=values_per_task
    )
    if not 0 <= min_ratio <= max_ratio <= 1:
        raise ValueError(
            f"the ratios must ascend from 0 to 1, not {min_ratio} and {max_ratio}"
        )
    extra_cols = {"is_anchor": is_anchor, "pool": F.lit(0)}
    vectors = materialize(
        vectors.withColumns(extra_cols).select("vec_id", "label", "vector", *extra_cols)
    )
    search = partial(_search_top_k, values_per_task=values_per_task)

    same_label = vectors.withColumns({"pool": F.col("label"), "tag": F.col("vec_id")})
    full_range = {"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))}
    matches = search(
        same_label, same_label.filter("is_anchor").withColumns(full_range), positives
    )
    positive_pairs = materialize(
        matches.select(
            "anchor_id",
            (F.col("place") - 1).alias("window"),
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
    )

    low, high = (
        F.col("positive_score") * F.lit(Decimal(str(r))) for r in (min_ratio, max_ratio)
    )
    bounds = F.struct("window", F.ceil(low).alias("low"), F.floor(high).alias("high"))
    windows = (
        positive_pairs.groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.sort_array(F.collect_list(bounds)).alias("windows"))
        .select("vec_id", "windows.low", "windows.high")
        .withColumns(
            {bound: F.col(bound).cast("array<long>") for bound in ("low", "high")}
        )
    )
    other_label = vectors.withColumn("tag", F.col("label"))
    matches = search(
        other_label, other_label.filter("is_anchor").join(windows, "vec_id"), negatives
    )
    return positive_pairs.join(matches, ["anchor_id", "window"]).select(
        "anchor_id",
        "positive_id",
        F.col("place").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _search_top_k(
    rows: DataFrame, anchors: DataFrame, k: int, values_per_task: int
) -> DataFrame:
    """Return the top ``k`` rows per anchor and score window, with their rank in ``place``.

    Candidates must share the anchor's ``pool`` and have a different ``tag``.
    """
    n_partitions = F.ceil(F.sum(F.size("vector") + _ROW_OVERHEAD) / values_per_task)
    sides = rows.select("pool", "vector", F.lit("shard").alias("side")).union(
        anchors.select("pool", "vector", F.lit("block"))
    )
    grid = pin_for_join(
        sides.groupBy("pool")
        .pivot("side", ["shard", "block"])
        .agg(n_partitions)
        .dropna()
    )

    def group_by_tile(
        df: DataFrame, partition_col: str, replica_col: str, *extra_cols: str
    ) -> DataFrame:
        tiled = (
            df.select("pool", "vec_id", "tag", "vector", *extra_cols)
            .join(grid, "pool")
            .withColumn(partition_col, F.pmod(F.xxhash64("vec_id"), partition_col))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(replica_col) - 1)),
            )
        )
        # Both sides share lineage, so re-alias the columns to keep the cogroup unambiguous.
        return repartition_for_fan_out(tiled.toDF(*tiled.columns), *_TILE_KEYS).groupBy(
            *_TILE_KEYS
        )

    tiles = group_by_tile(rows, "shard", "block").cogroup(
        group_by_tile(anchors, "block", "shard", "low", "high")
    )
    matches = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k),
        ", ".join(f"{name} BIGINT" for name in _MATCH_COLUMNS),
    )
    keyed_matches = matches.withColumn("list", F.struct("anchor_id", "window"))
    return top_k(keyed_matches, "list", [F.desc("score"), "vec_id"], k).drop("list")


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
    if shard.num_rows and block.num_rows:
        width = max(
            _max_list_length(shard["vector"]), _max_list_length(block["vector"]), 1
        )
        buckets = build_length_buckets(_to_vectors(shard, width))
        queries = _to_vectors(block, width)
        n_windows = _max_list_length(block["low"])
        low = _to_padded_matrix(block["low"], n_windows, HIGHEST)
        high = _to_padded_matrix(block["high"], n_windows, LOWEST)
        for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            matches.append(
                top_k_in_windows(
                    buckets, queries.take(batch), low[batch], high[batch], k
                )
            )
    return pa.table(dict(zip(_MATCH_COLUMNS, np.concatenate(matches, axis=1))))


def _to_vectors(rows: pa.Table, width: int) -> Vectors:
    ids, tags = (rows[name].to_numpy() for name in ("vec_id", "tag"))
    return Vectors(ids, tags, _to_padded_matrix(rows["vector"], width, 0))


def _max_list_length(lists: pa.ChunkedArray) -> int:
    return int(lists.combine_chunks().value_lengths().to_numpy().max())


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int
) -> np.ndarray:
    """Return a matrix with one row per list, right-padded to ``width`` with ``fill_value``."""
    lists = lists.combine_chunks()
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix
