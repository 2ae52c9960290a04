"""Jobs that compute exact and approximate reading metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import estimates, facts, reading
from readloom.sources.platform import DataDir, Platform
from readloom.sources.scratch import scratch_scope
from readloom.sources.store import Replace, TableStore

HISTORIES = "reading_histories"


def _readings(platform: Platform) -> DataFrame:
    return facts.get_readings(platform.shelf_entries, platform.bookcases)


def reading_histories(
    spark: SparkSession, data_dir: DataDir, out: str | None = None
) -> DataFrame:
    """Store each user's chronological reading history, in files sorted for lookup by user."""
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    with scratch_scope(spark):
        histories = reading.reading_histories(
            platform.shelf_entries, platform.bookcases, platform.books
        )
        store.commit({HISTORIES: Replace(histories)})
    return store.read(HISTORIES)


def reading_year_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize books read, active months and top genre per user and year."""
    platform = Platform(spark, data_dir)
    return reading.reading_year_summary(_readings(platform), platform.books)


def reading_streaks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each user's longest streak of consecutive months with at least one book read."""
    return reading.reading_streaks(_readings(Platform(spark, data_dir)))


def reader_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute retention for monthly cohorts of new readers."""
    return reading.reader_retention(_readings(Platform(spark, data_dir)))


def genre_monthly_trends(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Track each genre's reading volume and share from month to month."""
    platform = Platform(spark, data_dir)
    return reading.genre_monthly_trends(platform.shelf_entries, platform.books)


def similar_readers(
    spark: SparkSession,
    data_dir: DataDir,
    min_books: int = 10,
    min_similarity: Decimal = Decimal("0.6"),
) -> DataFrame:
    """Find users who have read mostly the same books."""
    platform = Platform(spark, data_dir)
    return reading.similar_readers(
        platform.shelf_entries, platform.bookcases, min_books, min_similarity
    )


def approx_genre_readers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate yearly and cumulative distinct reader counts for each genre."""
    platform = Platform(spark, data_dir)
    return estimates.approx_genre_readers(_readings(platform), platform.books)


def approx_reading_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate quantiles of books read per reader per year, to help set reading goals."""
    return estimates.approx_reading_quantiles(_readings(Platform(spark, data_dir)))


def approx_most_shelved_books(
    spark: SparkSession, data_dir: DataDir, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequently shelved books (heavy hitters), and estimate their entry counts."""
    return estimates.approx_most_shelved_books(
        Platform(spark, data_dir).shelf_entries, min_share
    )
