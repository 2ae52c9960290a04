"""Link sets within families by exact Jaccard similarity, without materializing all pairs.

Sets x and y are similar if ``(100 + percent) * |x ^ y| <= (100 - percent) * (|x| + |y|)``. Each task
compares the sets of a *tile* pairwise and returns only a spanning forest. A small family is one
tile. A larger one is split into blocks, and each pair of blocks becomes a tile. If that would
replicate every set many times, the candidates are pruned first, which preserves connectivity:

- Each set is replaced by its symmetric difference from the family's consensus set. This preserves
  all distances and removes any boilerplate the family shares.
- A set's *excess* is its own term of the inequality, using the size of its difference as the
  distance. Two sets whose excesses sum to at most 0 are similar, and both are then similar to the
  set with the minimum excess. A single star graph links this whole *core*.
- Any other similar pair shares one of the rarest tokens of both differences (prefix filtering).
  Those tokens split the family into subfamilies, which are processed recursively as long as they
  keep halving in size. A token that cannot be shared with a set outside the core is dropped and
  only counted, in ``private``.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.components import merge_components
from readloom.algorithms.contraction import resolve_representatives
from readloom.functions.arguments import require_positive
from readloom.functions.columns import int_div
from readloom.functions.frames import attach, repartition_for_fan_out, top_k, union_all
from readloom.llm.arrays import owners, label_components
from readloom.llm.frames import let, pin_for_join
from readloom.sources.scratch import materialize, materialize_with_metrics

ROWS_PER_BLOCK = 1024

# When sizing blocks, each multiple of this many tokens in a set counts as one extra row.
_TOKENS_PER_ROW_WEIGHT = 1024

# Pruning shuffles one row per token, which costs about as much as this many copies of each set.
_MAX_REPLICATION = 8

# Results are exact for any consensus set, so a small sample of members is enough to compute it.
_CONSENSUS_SAMPLE_SIZE = 15

# Links form stars around their smallest nodes, and after this many passes only chains are left.
_ORDERED_PASSES = 3

# Tokens that occur in more than this many sets of a tile are counted by matrix multiplication.
_RARE_TOKEN_THRESHOLD = 8
_COLUMN_BATCH_SIZE = 2048

_SET_COLUMNS = ["node", "member", "size", "private", "tokens"]
_GROUP_KEY = ["family", "token"]


def merge_star_components(links: DataFrame) -> list[DataFrame]:
    """Run ``merge_components`` on links that mostly point to the smallest node of a dense group."""
    return merge_components(links, _ORDERED_PASSES)


def assign_families(memberships: DataFrame) -> DataFrame:
    """Return the ``families`` of each ``node`` that shares a ``bucket`` with another node.

    Each bucket belongs to one family, identified by the smallest node that shares any bucket with
    this bucket's smallest node. The many buckets of a group of near duplicates therefore mostly
    merge into one family, while random collisions cannot chain a whole corpus together. No node
    has more families than buckets.
    """
    pivots = (
        _build_bucket_links(memberships)
        .groupBy("b")
        .agg(F.collect_set("a").alias("pivots"))
    )
    pivots = materialize(pivots.withColumnRenamed("b", "node"))
    pivot_families = pivots.select(
        F.col("node").alias("pivot"), F.array_min("pivots").alias("family")
    )
    joined = pivots.select("node", F.explode("pivots").alias("pivot")).join(
        pivot_families, "pivot"
    )
    return joined.groupBy("node").agg(F.collect_set("family").alias("families"))


def build_similarity_links(
    members: DataFrame, percent: int, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return links (``a``, ``b``) with the same connectivity as all similar pairs in each family.

    ``members`` has one row per ``node`` of a ``family``, with its distinct BIGINT ``tokens``.
    """
    require_positive(rows_per_block=rows_per_block)
    count_cols = {
        "size": F.size("tokens").cast("long"),
        "private": F.lit(0).cast("long"),
    }
    members = members.withColumns(
        {**count_cols, "member": F.monotonically_increasing_id()}
    )
    star_links, tiles = [], []
    single_group_cols = {"token": F.lit(0).cast("long"), "is_core": F.lit(False)}
    pruning_threshold = _MAX_REPLICATION * rows_per_block
    for level in map(F.lit, count()):
        members = materialize(members.select("family", *_SET_COLUMNS))
        loads = members.groupBy("family").agg(F.sum(_row_weight()).alias("load"))
        large_families, max_load = materialize_with_metrics(
            loads.filter(F.col("load") > rows_per_block), F.max("load")
        )
        tiles.append(
            members.join(large_families, "family", "left_anti").withColumn(
                "level", level
            )
        )
        if not max_load:
            break
        members = members.join(large_families, "family")
        needs_pruning = F.col("load") > pruning_threshold
        unpruned = members.filter(~needs_pruning).withColumns(single_group_cols)
        tiles.append(_assign_tiles(unpruned, rows_per_block).withColumn("level", level))
        if max_load <= pruning_threshold:
            break
        differences = _diff_from_consensus(members.filter(needs_pruning), percent)
        star_links.append(
            differences.filter("is_core").select("hub", "node").toDF("a", "b")
        )
        if differences.filter("is_open").isEmpty():
            break
        members, comparison_groups = _split_families(
            _rank_tokens(differences.filter("is_open"), percent), rows_per_block
        )
        tiles.append(
            _assign_tiles(comparison_groups, rows_per_block).withColumn(
                "level", level + 1
            )
        )
    tiled = union_all(tiles)
    tile_key = [name for name in tiled.columns if name not in _SET_COLUMNS]
    grouped = repartition_for_fan_out(tiled, *tile_key).groupBy(*tile_key)
    forests = grouped.applyInArrow(
        lambda tile: _build_spanning_forest(tile, percent), "a BIGINT, b BIGINT"
    )
    return union_all([forests, *star_links])


def count_pairwise_overlaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes, above the diagonal, of sets concatenated in ``tokens``."""
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    set_ids = owners(sizes)[order]
    token_ids = np.cumsum(np.diff(tokens, prepend=tokens[:1]) != 0)
    frequencies = np.bincount(token_ids)[token_ids]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)

    is_rare = (frequencies > 1) & (frequencies <= _RARE_TOKEN_THRESHOLD)
    row_ids = set_ids[is_rare]
    rare_ids = token_ids[is_rare]
    for lag in range(1, min(_RARE_TOKEN_THRESHOLD, len(sizes))):
        same_token = rare_ids[lag:] == rare_ids[:-lag]
        np.add.at(
            overlaps.ravel(),
            row_ids[:-lag][same_token] * len(sizes) + row_ids[lag:][same_token],
            np.int32(1),
        )

    row_ids = set_ids[frequencies > _RARE_TOKEN_THRESHOLD]
    common_ids = token_ids[frequencies > _RARE_TOKEN_THRESHOLD]
    common_ids = np.cumsum(np.diff(common_ids, prepend=common_ids[:1]) != 0)
    for start in range(0, common_ids.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*common_ids.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sizes), common_ids[batch][-1] - start + 1), np.float32
        )
        incidence[row_ids[batch], common_ids[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return np.triu(overlaps, 1)


def _build_bucket_links(memberships: DataFrame) -> DataFrame:
    """Link the smallest node ``a`` of each shared bucket to every node ``b`` in that bucket."""
    min_node = F.min("node").alias("a")
    buckets = memberships.groupBy("bucket").agg(
        min_node, (F.max("node") > min_node).alias("is_shared")
    )
    linked = memberships.join(materialize(buckets.filter("is_shared")), "bucket")
    return linked.select("a", F.col("node").alias("b"))


def _row_weight() -> Column:
    return 1 + int_div(F.size("tokens"), _TOKENS_PER_ROW_WEIGHT)


def _diff_from_consensus(members: DataFrame, percent: int) -> DataFrame:
    """Replace each member's tokens with their symmetric difference from the family's consensus.

    The consensus is a majority vote over a sample of members. ``shortfall`` is a member's excess
    plus that of its family's ``hub``. ``kin`` is the family size, and ``is_open`` marks families
    with at least one member outside the core.
    """

    def majority_tokens(votes: Column) -> Column:
        half = int_div(F.col("voters"), 2).cast("int")
        return F.array_distinct(
            F.filter(votes, lambda token, i: token == F.get(votes, i + half))
        )

    consensus = (
        top_k(members, "family", [F.xxhash64("node")], _CONSENSUS_SAMPLE_SIZE)
        .groupBy("family")
        .agg(
            F.flatten(F.collect_list("tokens")).alias("votes"),
            F.count("*").alias("voters"),
        )
        .select("family", let(F.sort_array("votes"), majority_tokens).alias("usual"))
    )
    symmetric_diff = F.concat(
        F.array_except("tokens", "usual"), F.array_except("usual", "tokens")
    )
    with_consensus = members.join(
        pin_for_join(consensus, 1 + F.size("usual")), "family"
    )
    differences = materialize(
        with_consensus.withColumn("tokens", symmetric_diff).drop("usual")
    )
    differences = differences.withColumn(
        "distance", F.col("private") + F.size("tokens")
    )
    excess = (100 + percent) * F.col("distance") - (100 - percent) * F.col("size")
    hubs = differences.groupBy("family").agg(
        F.min_by("node", excess).alias("hub"),
        F.min(excess).alias("least_excess"),
        (F.min(excess) + F.max(excess) > 0).alias("is_open"),
        F.count("*").alias("kin"),
    )
    shortfall = excess + F.col("least_excess")
    with_hubs = differences.join(pin_for_join(hubs), "family")
    return with_hubs.withColumns({"shortfall": shortfall, "is_core": shortfall <= 0})


def _rank_tokens(differences: DataFrame, percent: int) -> DataFrame:
    """Drop private tokens from each difference and sort the rest by ascending frequency.

    Unless excess alone makes two members similar, a member must share one of its first ``prefix``
    tokens with any member it is similar to.
    """
    member_tokens = differences.select(
        "family", "member", "is_core", F.explode("tokens").alias("token")
    )
    counts = member_tokens.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("n"), F.min("is_core").alias("only_core")
    )
    shared_tokens = counts.filter((F.col("n") > 1) & ~F.col("only_core"))
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "token")))["token"]
    ranked = (
        attach(member_tokens, shared_tokens, _GROUP_KEY)
        .groupBy("member")
        .agg(rarest_first.alias("ranked"))
    )
    tokens = F.coalesce("ranked", F.array())
    distance = F.col("distance")
    min_overlap = F.greatest(
        F.lit(1),
        int_div(F.col("shortfall"), 2 * (100 + percent)),
        distance - int_div((100 - percent) * F.col("size"), percent),
    )
    prefix_length = F.greatest(F.size(tokens) - min_overlap + 1, F.lit(0)).cast("int")
    pruned_cols = {
        "tokens": tokens,
        "private": distance - F.size(tokens),
        "prefix": prefix_length,
    }
    members = (
        differences.drop("tokens")
        .join(ranked, "member", "left")
        .withColumns(pruned_cols)
    )
    return materialize(
        members.select("family", *_SET_COLUMNS, "kin", "is_core", "prefix")
    )


def _split_families(
    ranked: DataFrame, rows_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return subfamilies of at most half their parent's size, and comparison groups for the rest.

    A comparison group is either a whole subfamily or its members that share a prefix token,
    whichever replicates fewer sets.
    """
    n_non_core = F.count_if(~F.col("is_core"))
    replication = 1 + n_non_core / rows_per_block
    probes = ranked.withColumn(
        "token", F.explode(F.slice("tokens", 1, F.col("prefix")))
    )
    probes = probes.select("member", "is_core", F.struct(*_GROUP_KEY)).toDF(
        "node", "is_core", "bucket"
    )
    buckets = probes.groupBy("bucket").agg(
        replication.alias("copies"),
        ((n_non_core > 0) & (F.count("*") > 1)).alias("is_open"),
    )
    probes = materialize(attach(probes, buckets.filter("is_open"), "bucket"))
    member_probes = probes.groupBy("node").agg(
        F.collect_list("bucket.token").alias("probed"), F.sum("copies").alias("copies")
    )
    member_probes = resolve_representatives(
        member_probes, merge_star_components(_build_bucket_links(probes))
    )
    member_probes = member_probes.withColumnsRenamed(
        {"node": "member", "leader": "family"}
    )
    members = materialize(ranked.drop("family").join(member_probes, "member"))
    strategies = members.groupBy("family").agg(
        (2 * F.count("*") <= F.max("kin")).alias("has_halved"),
        (F.avg("copies") < replication).alias("by_token"),
    )
    members = members.join(materialize(strategies), "family")
    token = F.explode_outer(F.when(F.col("by_token"), F.col("probed")))
    comparison_groups = members.filter(~F.col("has_halved")).withColumn("token", token)
    return members.filter("has_halved"), comparison_groups.fillna({"token": 0})


def _assign_tiles(members: DataFrame, rows_per_block: int) -> DataFrame:
    """Replicate each set into one tile per other block of its group, skipping core-core pairs."""
    is_core, n_outer_blocks, n_core_blocks = map(
        F.col, ("is_core", "outer_blocks", "core_blocks")
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, _row_weight()).otherwise(0)) / rows_per_block
        )

    block_counts = members.groupBy(*_GROUP_KEY).agg(
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
    )
    node_hash = F.xxhash64("node")
    other_block = F.col("other")
    block = F.when(
        is_core, n_outer_blocks + F.pmod(node_hash, n_core_blocks)
    ).otherwise(F.pmod(node_hash, n_outer_blocks))
    n_candidate_blocks = F.when(is_core, n_outer_blocks).otherwise(
        n_outer_blocks + n_core_blocks
    )
    return (
        members.join(materialize(block_counts), _GROUP_KEY)
        .withColumn(
            "other",
            F.explode(F.sequence(F.lit(0).cast("long"), n_candidate_blocks - 1)),
        )
        .filter((block != other_block) | (n_outer_blocks + n_core_blocks == 1))
        .select(
            *_GROUP_KEY,
            F.sort_array(F.array(block, other_block)).alias("blocks"),
            *_SET_COLUMNS,
        )
    )


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Return at most one link per set, to the smallest node of its component within the tile."""
    tile = tile.sort_by("node")
    nodes, sizes, private_counts = (
        tile[name].to_numpy() for name in ("node", "size", "private")
    )
    tokens = tile["tokens"].combine_chunks()
    token_counts = tokens.value_lengths().to_numpy()
    overlaps = count_pairwise_overlaps(tokens.flatten().to_numpy(), token_counts)
    excess = (100 + percent) * (private_counts + token_counts) - (100 - percent) * sizes
    is_similar = np.zeros(overlaps.shape, bool)
    for row, row_excess in enumerate(excess):
        is_similar[row] = row_excess + excess <= 2 * (100 + percent) * overlaps[
            row
        ].astype(np.int64)
    roots = label_components(len(nodes), *np.nonzero(np.triu(is_similar, 1)))
    is_child = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[roots[is_child]], "b": nodes[is_child]})
