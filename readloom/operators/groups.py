"""Reading group activity, group similarity and poll results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.nearest import find_nearest_items
from readloom.functions.columns import or_zero
from readloom.functions.frames import attach, union_all
from readloom.operators import facts


def group_activity(
    reader_groups: DataFrame, users: DataFrame, posts: DataFrame, challenges: DataFrame
) -> DataFrame:
    """Count each group's members, posts, posters, members who never posted in it and challenges."""
    memberships = facts.explode_groups(users).select(
        "group_id", "user_id", F.lit(True).alias("member")
    )
    group_posts = facts.explode_groups(posts).select(
        "group_id", "user_id", F.lit(1).alias("posts")
    )
    has_posted = F.col("posts").isNotNull()
    activity_counts = (
        union_all([memberships, group_posts])
        .groupBy("group_id", "user_id")
        .agg(F.max("member").alias("member"), F.sum("posts").alias("posts"))
        .groupBy("group_id")
        .agg(
            F.count("member").alias("members"),
            F.sum("posts").alias("total_posts"),
            F.count_if(has_posted & F.col("user_id").isNotNull()).alias("posters"),
            F.count_if(F.col("member") & ~has_posted).alias("silent_members"),
        )
    )
    challenge_counts = challenges.groupBy("group_id").agg(
        F.count("*").alias("total_challenges")
    )
    count_columns = [
        "members",
        "total_posts",
        "posters",
        "silent_members",
        "total_challenges",
    ]
    return (
        reader_groups.join(activity_counts, "group_id", "left")
        .join(challenge_counts, "group_id", "left")
        .select("group_id", "group_name", *map(or_zero, count_columns))
    )


def related_groups(
    reader_groups: DataFrame, users: DataFrame, min_shared: int = 3, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` most similar groups for each group, based on shared members."""
    memberships = facts.explode_groups(users).join(
        reader_groups, "group_id", "left_semi"
    )
    basket_items = memberships.select("user_id", "group_id").toDF("basket", "item")
    nearest = find_nearest_items(basket_items, min_shared, top_n)
    return nearest.toDF(
        "group_id", "place", "other_group_id", "shared_members", "similarity"
    )


def poll_results(posts: DataFrame, poll_votes: DataFrame) -> DataFrame:
    """Return each option's voter count, share of the poll's voters and winner flag.

    A user may choose several options, so a poll's shares can sum to more than 1.
    """
    option_counts = poll_votes.groupBy("post_id", "option_id").agg(
        F.count_distinct("user_id").alias("voters")
    )
    poll_stats = (
        poll_votes.groupBy("post_id")
        .agg(F.count_distinct("user_id").alias("turnout"))
        .join(
            option_counts.groupBy("post_id").agg(F.max("voters").alias("most")),
            "post_id",
        )
        .join(facts.get_polls(posts), "post_id", "left_semi")
    )
    return attach(option_counts, poll_stats, "post_id").select(
        "post_id",
        "option_id",
        "voters",
        F.try_divide("voters", "turnout").alias("share"),
        ((F.col("voters") > 0) & (F.col("voters") == F.col("most"))).alias("is_winner"),
    )
