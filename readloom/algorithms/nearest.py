"""Top-k nearest neighbours per item, without generating all item pairs in large baskets.

Two exact optimisations are applied before counting co-occurrences in ``overlap``.

1. Items with identical basket sets are deduplicated, and only one representative is paired.
2. Items with the same large baskets form a *group* (the ``crowd`` column). For an item that shares
   no small basket with them, the members with the fewest baskets are the most similar, so this
   *head* fills its top k ahead of any member of the *tail*. Tail items are therefore paired only
   within their small baskets and with head items. Large-basket overlap is counted once per pair
   of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.overlap import TILE_SIZE, both_directions, shared_baskets
from readloom.functions.arguments import require_positive
from readloom.functions.columns import set_fingerprint
from readloom.functions.frames import (
    attach,
    salted_join,
    repartition_for_fan_out,
    top_k,
)
from readloom.sources.scratch import materialize, materialize_with_count

_ITEM_COLUMNS = ["item", "baskets", "crowd"]


def find_nearest_items(
    memberships: DataFrame, min_shared: int, places: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each item's nearest neighbours by the Jaccard similarity of their basket sets.

    The output columns are ``item``, ``place``, ``other``, ``shared`` and ``similarity``. Ties are
    broken by the smaller ``other``, so only the first few items with identical basket sets can
    rank. A basket is large if it has more than ``tile_size`` items.
    """
    require_positive(places=places)
    memberships = materialize(memberships)
    items = materialize(
        memberships.groupBy("item")
        .agg(set_fingerprint("basket").alias("kind"), F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_shared)
    )
    # Key each basket set by its smallest item id, which is more compact than its fingerprint.
    representative_ids = items.groupBy("kind").agg(F.min("item").alias("item_a"))
    items = materialize(attach(items, representative_ids, "kind").drop("kind"))
    representatives = items.filter(F.col("item") == F.col("item_a"))
    deduped_memberships = materialize(
        memberships.join(representatives.select("item", "baskets"), "item")
    )
    self_pairs = representatives.select("item", "item", "baskets", "baskets", "baskets")
    scored_pairs = _generate_candidate_pairs(
        deduped_memberships, min_shared, places, tile_size
    ).union(self_pairs)
    scored_pairs = scored_pairs.withColumn("similarity", _jaccard_similarity("shared"))
    # Keep one extra candidate, since self-matches are filtered out below.
    top_pairs = top_k(
        scored_pairs, "item_a", [F.desc("similarity"), "item_b"], places + 1
    )
    first_items = top_k(items, "item_a", ["item"], places + 1).select("item", "item_a")
    candidates = top_pairs.join(first_items.toDF("other", "item_b"), "item_b")
    order = [F.desc("similarity"), "other"]
    top_candidates = top_k(candidates, "item_a", order, places + 1)
    nearest = top_k(
        attach(items, top_candidates, "item_a").filter("item != other"),
        "item",
        order,
        places,
    )
    return nearest.select("item", "place", "other", "shared", "similarity")


def _jaccard_similarity(overlap_col: str) -> Column:
    return F.col(overlap_col) / (
        F.col("baskets_a") + F.col("baskets_b") - F.col(overlap_col)
    )


def _suffix_item_columns(items: DataFrame, suffix: str) -> DataFrame:
    return items.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in _ITEM_COLUMNS}
    )


def _generate_candidate_pairs(
    memberships: DataFrame, min_shared: int, places: int, tile_size: int
) -> DataFrame:
    """Return a superset of each item's top-k pairs, in the ``both_directions`` format.

    Each row of ``memberships`` must include its item's basket count as ``baskets``.
    """
    large_baskets, large_basket_count = materialize_with_count(
        memberships.groupBy("basket").count().filter(F.col("count") > tile_size)
    )
    if not large_basket_count:
        return both_directions(shared_baskets(memberships, min_shared, tile_size))
    large_basket_items = materialize(
        memberships.join(large_baskets, "basket", "left_semi")
    )
    group_aggs = [
        set_fingerprint("basket").alias("crowd"),
        F.count("*").alias("big_baskets"),
    ]
    item_groups = materialize(
        large_basket_items.groupBy("item", "baskets").agg(*group_aggs)
    )
    head_items = materialize(
        top_k(item_groups, "crowd", ["baskets", "item"], places + 1)
    )
    # Items in fewer than min_shared large baskets already skip them all during pair generation.
    tail_items = item_groups.filter(F.col("big_baskets") >= min_shared).join(
        head_items, "item", "left_anti"
    )
    tail_items, tail_count = materialize_with_count(tail_items.select(*_ITEM_COLUMNS))
    non_tail_memberships = memberships.join(tail_items, "item", "left_anti")
    pairs = both_directions(shared_baskets(non_tail_memberships, min_shared, tile_size))
    if not tail_count:
        return pairs

    overlaps = materialize(
        _count_group_overlaps(large_basket_items, head_items, tail_items, tile_size)
    )
    large_basket_pairs = _large_basket_candidates(
        tail_items, head_items, overlaps.filter(F.col("in_big") >= min_shared), places
    )
    small_basket_pairs = _small_basket_candidates(
        memberships.join(large_baskets, "basket", "left_anti"), item_groups, tail_items
    )
    pair_columns = [f"{name}_{suffix}" for suffix in "ab" for name in _ITEM_COLUMNS]
    shared_count = F.col("in_small") + F.coalesce("in_big", F.lit(0))
    tail_pairs = (
        small_basket_pairs.select(*pair_columns, F.lit(1).alias("in_small"))
        .union(large_basket_pairs.select(*pair_columns, F.lit(0)))
        .groupBy(*pair_columns)
        .agg(F.sum("in_small").alias("in_small"))
        .join(overlaps, ["crowd_a", "crowd_b"], "left")
        .select(
            "item_a", "item_b", shared_count.alias("shared"), "baskets_a", "baskets_b"
        )
        .filter(F.col("shared") >= min_shared)
    )
    return pairs.union(both_directions(tail_pairs).distinct())


def _count_group_overlaps(
    large_basket_items: DataFrame,
    head_items: DataFrame,
    tail_items: DataFrame,
    tile_size: int,
) -> DataFrame:
    """Count the large baskets (``in_big``) that each group with a tail shares with any group."""
    representatives = head_items.filter(F.col("place") == 1).select("item", "crowd")
    group_baskets = large_basket_items.join(representatives, "item").select(
        "basket", "crowd"
    )
    tail_group_baskets = group_baskets.join(
        tail_items.select("crowd").distinct(), "crowd", "left_semi"
    )
    group_pairs = salted_join(
        _suffix_item_columns(group_baskets, "b"),
        _suffix_item_columns(tail_group_baskets, "a"),
        ["basket"],
        tile_size,
    )
    return group_pairs.groupBy("crowd_a", "crowd_b").agg(F.count("*").alias("in_big"))


def _large_basket_candidates(
    tail_items: DataFrame, head_items: DataFrame, overlaps: DataFrame, places: int
) -> DataFrame:
    """Pair each tail item with the nearest head items of any group, by large-basket overlap only.

    Items with the same group and basket count share the same candidates.
    """
    tail_items = _suffix_item_columns(tail_items, "a")
    profile_keys = ["crowd_a", "baskets_a"]
    candidates = (
        overlaps.join(
            _suffix_item_columns(head_items.select(*_ITEM_COLUMNS), "b"), "crowd_b"
        )
        .join(tail_items.select(*profile_keys).distinct(), "crowd_a")
        .withColumn("profile", F.struct(*profile_keys))
    )
    top_candidates = top_k(
        candidates, "profile", [_jaccard_similarity("in_big").desc(), "item_b"], places
    )
    return attach(tail_items, top_candidates, profile_keys)


def _small_basket_candidates(
    small_basket_items: DataFrame, item_groups: DataFrame, tail_items: DataFrame
) -> DataFrame:
    """Pair each tail item with every co-occurring item, with one row per shared small basket."""
    left = small_basket_items.join(tail_items.select("item", "crowd"), "item")
    right = small_basket_items.join(item_groups.select("item", "crowd"), "item", "left")
    pairs = repartition_for_fan_out(_suffix_item_columns(left, "a"), "basket").join(
        repartition_for_fan_out(_suffix_item_columns(right, "b"), "basket"), "basket"
    )
    return pairs.filter(F.col("item_a") != F.col("item_b"))
