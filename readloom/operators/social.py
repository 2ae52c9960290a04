"""User analytics and recommendations based on the follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.communities import modularity_communities
from readloom.algorithms.components import connected_components
from readloom.algorithms.distances import find_nearest_targets
from readloom.algorithms.pagerank import pagerank
from readloom.algorithms.two_hop import top_recommendations
from readloom.functions.columns import or_zero
from readloom.labels import FAVORITES_SHELF
from readloom.operators import facts
from readloom.sources.scratch import materialize


def _user_nodes(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("node"))


def _undirected_edges(follows: DataFrame, users: DataFrame) -> DataFrame:
    """Return undirected follow edges with ``a`` < ``b`` and a ``mutual`` flag."""
    return (
        facts.get_follow_edges(follows, users)
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg((F.min("src") != F.max("src")).alias("mutual"))
    )


def follow_suggestions(
    follows: DataFrame, users: DataFrame, places: int = 5
) -> DataFrame:
    """Recommend new accounts to each user, ranked by how many of their followees follow them."""
    edges = materialize(facts.get_follow_edges(follows, users).distinct())
    excluded = edges.union(users.select("user_id", "user_id")).toDF("seeker", "item")
    recommendations = top_recommendations(
        edges.toDF("seeker", "source"), edges.toDF("source", "item"), excluded, places
    )
    return recommendations.toDF("user_id", "place", "suggested_id", "connections")


def favorites_of_followed(
    follows: DataFrame, shelf_entries: DataFrame, bookcases: DataFrame, places: int = 5
) -> DataFrame:
    """Recommend books each user has not shelved, ranked by how many followees favourited them."""
    edges = materialize(follows.select("follower_id", "followed_id").distinct())
    favorites = materialize(
        facts.get_user_books(
            facts.filter_by_shelf(shelf_entries, FAVORITES_SHELF), bookcases
        )
    )
    shelved_books = facts.get_user_books(shelf_entries, bookcases)
    recommendations = top_recommendations(
        edges.toDF("seeker", "source"),
        favorites.toDF("source", "item"),
        shelved_books.toDF("seeker", "item"),
        places,
    )
    return recommendations.toDF("user_id", "place", "isbn", "fans")


def follower_influence(
    follows: DataFrame, users: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return each user's PageRank, normalized to a mean of 1, and follower count."""
    edges = materialize(facts.get_follow_edges(follows, users).distinct())
    follower_counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("followers")
    )
    return (
        pagerank(_user_nodes(users), edges, tolerance)
        .join(follower_counts, "node", "left")
        .select("node", "rank", or_zero("followers"))
        .toDF("user_id", "influence", "followers")
    )


def mutual_follow_circles(follows: DataFrame, users: DataFrame) -> DataFrame:
    """Assign each user to a circle, their connected component in the mutual-follow graph."""
    circles = connected_components(
        _user_nodes(users), _undirected_edges(follows, users).filter("mutual")
    )
    return circles.toDF("user_id", "circle_id", "circle_size")


def reader_communities(follows: DataFrame, users: DataFrame) -> DataFrame:
    """Assign each user to a community by optimizing modularity on the undirected follower graph."""
    communities = modularity_communities(
        _user_nodes(users), _undirected_edges(follows, users)
    )
    return communities.toDF("user_id", "community_id", "community_size")


def author_follow_distance(follows: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's nearest author and hop count via follows, or nulls if none is reachable."""
    nearest_authors = find_nearest_targets(
        _user_nodes(users.filter("is_author")), facts.get_follow_edges(follows, users)
    )
    return (
        _user_nodes(users)
        .join(nearest_authors, "node", "left")
        .toDF("user_id", "hops", "author_id")
    )
