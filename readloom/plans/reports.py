"""Standard report jobs, which can be run individually or published together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from readloom.functions.frames import row_counts
from readloom.labels import FANTASY_CATEGORY
from readloom.operators import reports
from readloom.sources.platform import DataDir, Platform
from readloom.sources.publishing import publish
from readloom.sources.scratch import new_scratch_path


def user_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each user's reviews, discussions, posts and groups."""
    platform = Platform(spark, data_dir)
    return reports.user_stats(platform.users, platform.posts)


def users_in_all_groups(
    spark: SparkSession, data_dir: DataDir, category: str = FANTASY_CATEGORY
) -> DataFrame:
    """Find the users who belong to every group in a category."""
    platform = Platform(spark, data_dir)
    return reports.users_in_all_groups(platform.users, platform.reader_groups, category)


def multi_genre_authors(
    spark: SparkSession, data_dir: DataDir, more_than: int = 1
) -> DataFrame:
    """Find the authors who write in multiple genres."""
    platform = Platform(spark, data_dir)
    return reports.multi_genre_authors(platform.users, platform.books, more_than)


def prolific_posters(
    spark: SparkSession, data_dir: DataDir, more_than: int = 2
) -> DataFrame:
    """Find the users with the most posts, and count the groups they post in."""
    platform = Platform(spark, data_dir)
    return reports.prolific_posters(platform.users, platform.posts, more_than)


def book_popularity_by_genre(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank the books in each genre by review count, and include their mean rating."""
    platform = Platform(spark, data_dir)
    return reports.book_popularity_by_genre(platform.books, platform.posts)


def high_attainment_challenges(
    spark: SparkSession, data_dir: DataDir, ratio: Decimal = Decimal("0.7")
) -> DataFrame:
    """Find the challenges whose recorded completions average more than ``ratio`` of the goal."""
    platform = Platform(spark, data_dir)
    return reports.high_attainment_challenges(
        platform.challenges, platform.enrollments, platform.reader_groups, ratio
    )


def active_users_by_followers(
    spark: SparkSession, data_dir: DataDir, more_than: int = 1
) -> DataFrame:
    """Rank active posters by follower count."""
    follows = Platform(spark, data_dir).follows
    return reports.active_users_by_followers(
        user_stats(spark, data_dir), follows, more_than
    )


def popular_polls(
    spark: SparkSession, data_dir: DataDir, more_than: int = 5
) -> DataFrame:
    """List the polls whose voter count exceeds ``more_than``, with the groups they ran in."""
    platform = Platform(spark, data_dir)
    return reports.popular_polls(
        platform.posts, platform.poll_votes, platform.reader_groups, more_than
    )


def top_buyers(spark: SparkSession, data_dir: DataDir, more_than: int = 2) -> DataFrame:
    """Rank users by the number of books purchased."""
    platform = Platform(spark, data_dir)
    return reports.top_buyers(platform.users, platform.purchases, more_than)


def most_favorited_books(
    spark: SparkSession, data_dir: DataDir, more_than: int = 1
) -> DataFrame:
    """Rank books by the number of bookcases that have them as favorites, and list the owners."""
    platform = Platform(spark, data_dir)
    return reports.most_favorited_books(
        platform.books,
        platform.shelf_entries,
        platform.bookcases,
        platform.users,
        more_than,
    )


def silent_group_members(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the group members who have never posted."""
    platform = Platform(spark, data_dir)
    return reports.silent_group_members(platform.users, platform.posts)


REPORTS = {
    report.__name__: report
    for report in (
        users_in_all_groups,
        multi_genre_authors,
        prolific_posters,
        book_popularity_by_genre,
        high_attainment_challenges,
        active_users_by_followers,
        popular_polls,
        top_buyers,
        most_favorited_books,
        silent_group_members,
    )
}


def publish_reports(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    names: Sequence[str] = tuple(REPORTS),
    parameters: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Write each named report to its own directory, and return the row count per report.

    ``parameters`` maps report names to arguments. All names and arguments are validated before
    anything is written. Each report is saved as plain Parquet in ``out/NAME``; reruns overwrite it.
    """
    parameters = parameters or {}
    unknown = sorted({*names, *parameters} - set(REPORTS))
    if unknown or not names:
        raise ValueError(
            f"choose reports from {', '.join(REPORTS)}; got {unknown or 'none'}"
        )
    results = {
        name: REPORTS[name](spark, data_dir, **parameters.get(name, {}))
        for name in names
    }
    return row_counts(
        publish(spark, str(out or new_scratch_path(spark)), results), "report"
    )
