"""Analytics jobs for books, authors and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import catalog
from readloom.sources.platform import DataDir, Platform


def book_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate reader, fan, review and sales metrics into one row per book."""
    platform = Platform(spark, data_dir)
    return catalog.book_scorecard(
        platform.books,
        platform.shelf_entries,
        platform.bookcases,
        platform.posts,
        platform.purchases,
    )


def top_rated_books_by_genre(
    spark: SparkSession, data_dir: DataDir, min_ratings: int = 5, places: int = 10
) -> DataFrame:
    """Rank the top-rated books in each genre."""
    platform = Platform(spark, data_dir)
    return catalog.top_rated_books_by_genre(
        platform.books, platform.posts, min_ratings, places
    )


def author_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each author's readers and followers, and the overlap between them."""
    platform = Platform(spark, data_dir)
    return catalog.author_reach(
        platform.users, platform.shelf_entries, platform.bookcases, platform.follows
    )


def bought_not_read(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the books that users have bought but not marked as read."""
    platform = Platform(spark, data_dir)
    return catalog.bought_not_read(
        platform.purchases, platform.shelf_entries, platform.bookcases
    )


def books_bought_together(
    spark: SparkSession, data_dir: DataDir, min_together: int = 3
) -> DataFrame:
    """Find pairs of books that frequently appear in the same purchase."""
    return catalog.books_bought_together(
        Platform(spark, data_dir).purchases, min_together
    )


def readers_also_read(
    spark: SparkSession, data_dir: DataDir, min_shared: int = 3, places: int = 10
) -> DataFrame:
    """For each book, find the books with the most similar readership."""
    platform = Platform(spark, data_dir)
    return catalog.readers_also_read(
        platform.shelf_entries, platform.bookcases, min_shared, places
    )
