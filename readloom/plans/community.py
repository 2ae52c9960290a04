"""Analytics jobs for groups, polls and the follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import cascades, facts, groups, rings, social
from readloom.sources.platform import DataDir, Platform


def group_activity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each group's members, posts, posters, non-posting members and challenges."""
    platform = Platform(spark, data_dir)
    return groups.group_activity(
        platform.reader_groups, platform.users, platform.posts, platform.challenges
    )


def related_groups(
    spark: SparkSession, data_dir: DataDir, min_shared: int = 3, places: int = 5
) -> DataFrame:
    """For each group, find the groups with the highest membership overlap."""
    platform = Platform(spark, data_dir)
    return groups.related_groups(
        platform.reader_groups, platform.users, min_shared, places
    )


def poll_results(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute vote counts and shares per poll option, and identify the winners."""
    platform = Platform(spark, data_dir)
    return groups.poll_results(platform.posts, platform.poll_votes)


def follow_suggestions(
    spark: SparkSession, data_dir: DataDir, places: int = 5
) -> DataFrame:
    """Recommend accounts to each user based on second-degree follows."""
    platform = Platform(spark, data_dir)
    return social.follow_suggestions(platform.follows, platform.users, places)


def favorites_of_followed(
    spark: SparkSession, data_dir: DataDir, places: int = 5
) -> DataFrame:
    """Recommend books to each user from the favorites of the accounts they follow."""
    platform = Platform(spark, data_dir)
    return social.favorites_of_followed(
        platform.follows, platform.shelf_entries, platform.bookcases, places
    )


def follower_influence(
    spark: SparkSession, data_dir: DataDir, tolerance: float = 0.01
) -> DataFrame:
    """Score each user's influence by PageRank over the follower graph."""
    platform = Platform(spark, data_dir)
    return social.follower_influence(platform.follows, platform.users, tolerance)


def mutual_follow_circles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the connected components of the mutual-follow graph."""
    platform = Platform(spark, data_dir)
    return social.mutual_follow_circles(platform.follows, platform.users)


def author_follow_distance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each user's nearest author by shortest path over outgoing follow edges."""
    platform = Platform(spark, data_dir)
    return social.author_follow_distance(platform.follows, platform.users)


def reader_communities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect communities in the follower graph that could become reading groups."""
    platform = Platform(spark, data_dir)
    return social.reader_communities(platform.follows, platform.users)


def reading_cascades(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Link each reading to its parent (a followed user who read it earlier) and cascade root."""
    platform = Platform(spark, data_dir)
    readings = facts.get_readings(platform.shelf_entries, platform.bookcases)
    return cascades.build_reading_cascades(readings, platform.follows)


def review_ring_detection(
    spark: SparkSession,
    data_dir: DataDir,
    min_members: int = 3,
    min_inflation: float = 0.75,
) -> DataFrame:
    """Detect groups of connected users who inflate the ratings of one author's books."""
    platform = Platform(spark, data_dir)
    return rings.detect_review_rings(
        platform.posts, platform.follows, platform.users, min_members, min_inflation
    )
