"""Exact top-k recommendations from two-hop paths: user (``seeker``) to source, source to item.

Expanding a source costs its user count times its item count. This is linear in its row count unless
both counts are large, which makes the source a *hub*. Hubs are not expanded. An item reached through
just one hub can make a user's top k only if it is near the top of that hub's sorted list. Any other
item comes from a non-hub source or is shared by two of the user's hubs. Hub intersections are
computed once for all users, and users with the same hub set (``mix``) share one ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.numbering import explode_range, add_row_numbers
from readloom.functions.arguments import require_positive
from readloom.functions.columns import or_zero, set_fingerprint
from readloom.functions.frames import attach, salted_join, top_k, union_all
from readloom.sources.scratch import materialize, materialize_with_count

HUB_SIZE = 256

# For larger hub sets, counting all their items is cheaper than intersecting every pair of hubs.
MAX_PAIRED_HUBS = 8


def top_recommendations(
    user_sources: DataFrame,
    source_items: DataFrame,
    excluded_items: DataFrame,
    places: int,
    hub_size: int = HUB_SIZE,
) -> DataFrame:
    """Return each user's top items by number of linked sources, breaking ties by smallest item.

    ``user_sources`` contains distinct (``seeker``, ``source``) pairs and ``source_items`` distinct
    (``source``, ``item``) pairs; both are scanned several times. ``excluded_items`` contains the
    (``seeker``, ``item``) pairs to omit. The output columns are ``seeker``, ``place``, ``item`` and
    ``sources``.
    """
    require_positive(places=places, hub_size=hub_size)

    def find_high_degree_sources(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("source")
            .count()
            .filter(F.col("count") > hub_size)
            .select("source")
        )

    hubs, hub_count = materialize_with_count(
        find_high_degree_sources(user_sources).join(
            find_high_degree_sources(source_items), "source"
        )
    )
    if hub_count:
        non_hub_counts = _count_paths(
            user_sources.join(hubs, "source", "left_anti"), source_items, "seeker"
        )
        user_hubs, hub_items = (
            materialize(df.join(hubs, "source")) for df in (user_sources, source_items)
        )
        path_counts = _add_hub_counts(
            non_hub_counts, user_hubs, hub_items, excluded_items, places
        )
    else:
        path_counts = _count_paths(user_sources, source_items, "seeker")
    candidates = path_counts.join(excluded_items, ["seeker", "item"], "left_anti")
    top_items = top_k(candidates, "seeker", [F.desc("sources"), "item"], places)
    return top_items.select("seeker", "place", "item", "sources")


def _count_paths(
    edges: DataFrame, source_items: DataFrame, start_col: str
) -> DataFrame:
    paths = salted_join(
        edges.select(start_col, "source"), source_items, ["source"], HUB_SIZE
    )
    return paths.groupBy(start_col, "item").agg(F.count("*").alias("sources"))


def _add_hub_counts(
    non_hub_counts: DataFrame,
    user_hubs: DataFrame,
    hub_items: DataFrame,
    excluded_items: DataFrame,
    places: int,
) -> DataFrame:
    """Return total path counts for items in ``non_hub_counts`` and for top-k hub candidates."""
    # Any item ranked beyond ``depth`` is outranked by at least ``places`` non-excluded items.
    users = materialize(
        user_hubs.groupBy("seeker")
        .agg(set_fingerprint("source").alias("mix"), F.count("*").alias("width"))
        .join(excluded_items.groupBy("seeker").count(), "seeker", "left")
        .select("seeker", "mix", "width", (or_zero("count") + places).alias("depth"))
    )
    representatives = users.groupBy("mix", "width").agg(F.min("seeker").alias("seeker"))
    hub_sets = representatives.join(user_hubs, "seeker")
    shared_items = _find_shared_hub_items(materialize(hub_sets), hub_items)
    per_hub_items = hub_items.withColumn("hubs", F.lit(1))
    hub_counts = (
        non_hub_counts.join(user_hubs, "seeker")
        .join(hub_items, ["source", "item"], "left_semi")
        .groupBy("seeker", "item")
        .agg(F.count("*").alias("hubs"))
    )
    top_hub_items = [
        _take_top_items(users, shared_items, "mix"),
        _take_top_items(users.join(user_hubs, "seeker"), per_hub_items, "source"),
    ]
    return (
        union_all([non_hub_counts, hub_counts, *top_hub_items])
        .groupBy("seeker", "item")
        .agg(F.max("sources").alias("direct"), F.max("hubs").alias("hubs"))
        .select(
            "seeker", "item", (or_zero("direct") + or_zero("hubs")).alias("sources")
        )
    )


def _find_shared_hub_items(hub_sets: DataFrame, hub_items: DataFrame) -> DataFrame:
    """Return each ``item`` shared by two or more ``hubs`` within each hub set (``mix``)."""
    is_small_set = F.col("width") <= MAX_PAIRED_HUBS
    small_sets = hub_sets.filter(is_small_set).select("mix", "source")
    hub_pairs = small_sets.join(small_sets.toDF("mix", "partner"), "mix").filter(
        "source < partner"
    )
    common_items = salted_join(
        hub_pairs.select("source", "partner").distinct(),
        hub_items,
        ["source"],
        HUB_SIZE,
    )
    partner_items = hub_items.withColumnRenamed("source", "partner")
    common_items = common_items.join(partner_items, ["partner", "item"], "left_semi")
    # An item shared by h hubs appears in h (h - 1) / 2 pairs; solve for h.
    hub_count = F.ceil(F.sqrt(2 * F.count("*"))).alias("hubs")
    pair_items = salted_join(hub_pairs, common_items, ["source", "partner"], HUB_SIZE)
    small_set_counts = pair_items.groupBy("mix", "item").agg(hub_count)
    return small_set_counts.union(
        _count_paths(hub_sets.filter(~is_small_set), hub_items, "mix").filter(
            "sources > 1"
        )
    )


def _take_top_items(users: DataFrame, items: DataFrame, join_key: str) -> DataFrame:
    """Return the top ``depth`` items for each user from the ranking identified by ``join_key``."""
    ranked = materialize(
        add_row_numbers(items, join_key, [F.desc("hubs"), "item"], "rank")
    )
    user_limits = attach(users, ranked.groupBy(join_key).count(), join_key)
    user_limits = user_limits.select(
        "seeker", join_key, F.least("depth", "count").alias("depth")
    )
    top_items = salted_join(
        explode_range(user_limits, "depth", "rank"),
        ranked,
        [join_key, "rank"],
        HUB_SIZE**2,
    )
    return top_items.select("seeker", "item", "hubs")
