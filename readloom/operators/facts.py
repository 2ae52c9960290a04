"""Base views of the source tables, shared by most operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.columns import distinct_elements
from readloom.labels import HIGHEST_RATING, LOWEST_RATING, POLL, READ_SHELF, REVIEW


def with_owner(df: DataFrame, bookcases: DataFrame) -> DataFrame:
    """Add the ``user_id`` that owns each row's bookcase. Rows without an owner are dropped."""
    return df.join(bookcases.filter(F.col("user_id").isNotNull()), "bookcase_id")


def filter_by_shelf(shelf_entries: DataFrame, shelf: str = READ_SHELF) -> DataFrame:
    """Return the entries on the given shelf."""
    return shelf_entries.filter(F.col("shelf") == shelf)


def get_readings(shelf_entries: DataFrame, bookcases: DataFrame) -> DataFrame:
    """Return the dated entries on the read shelf, each with its owner."""
    return with_owner(
        filter_by_shelf(shelf_entries).filter(F.col("added_on").isNotNull()), bookcases
    )


def get_user_books(shelf_entries: DataFrame, bookcases: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``isbn``) pairs across each user's bookcases."""
    return with_owner(shelf_entries, bookcases).select("user_id", "isbn").distinct()


def explode_genres(books: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per distinct ``genre``."""
    return books.withColumn("genre", F.explode(distinct_elements("genres"))).drop(
        "genres"
    )


def explode_groups(df: DataFrame) -> DataFrame:
    """Explode the ``group_ids`` of each user or post into one row per distinct ``group_id``."""
    return df.withColumn("group_id", F.explode(distinct_elements("group_ids"))).drop(
        "group_ids"
    )


def get_author_books(users: DataFrame) -> DataFrame:
    """Return the distinct (``author_id``, ``isbn``) pairs."""
    return users.filter("is_author").select(
        F.col("user_id").alias("author_id"),
        F.explode(distinct_elements("authored_isbns")).alias("isbn"),
    )


def get_reviews(posts: DataFrame) -> DataFrame:
    """Return the posts that are book reviews."""
    return posts.filter(F.col("kind") == REVIEW)


def get_valid_ratings(posts: DataFrame) -> DataFrame:
    """Return reviews with a non-null user and ISBN and a rating within the valid range."""
    in_range = F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    has_keys = F.col("user_id").isNotNull() & F.col("isbn").isNotNull()
    return (
        get_reviews(posts)
        .filter(in_range & has_keys)
        .select("post_id", "user_id", "isbn", "rating")
    )


def get_polls(posts: DataFrame) -> DataFrame:
    """Return the posts that are polls."""
    return posts.filter(F.col("kind") == POLL)


def get_cast_votes(poll_votes: DataFrame) -> DataFrame:
    """Return the cast votes, excluding placeholder rows for options with no votes."""
    return poll_votes.filter(F.col("user_id").isNotNull())


def explode_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Return one row per line item, with a zero-based ``line_no``, ``isbn`` and ``quantity``."""
    lines = F.posexplode("line_items").alias("line_no", "line")
    return purchases.select("purchase_id", "user_id", lines).select(
        "purchase_id", "user_id", "line_no", "line.isbn", "line.quantity"
    )


def get_follow_edges(follows: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``src`` to ``dst`` edges between known users. Drops self-loops, keeps duplicates."""
    edges = follows.select(
        F.col("follower_id").alias("src"), F.col("followed_id").alias("dst")
    )
    edges = edges.filter(F.col("src") != F.col("dst"))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            users.select(F.col("user_id").alias(endpoint)), endpoint, "left_semi"
        )
    return edges.select("src", "dst")
