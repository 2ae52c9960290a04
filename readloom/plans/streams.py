"""Streaming jobs that process all available input and then stop.

Each returns its stored output table. Rerunning with the same ``out`` processes only the files that
arrived since the previous run. ``files_per_batch`` limits the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readloom.operators.ledger import CHANGE_LOG, COMPLETIONS, NOTICES
from readloom.sources.platform import DataDir, Platform
from readloom.sources.store import TableStore
from readloom.streaming import posts, shelves
from readloom.streaming.batches import GAP_TOLERANCE, batch_status
from readloom.streaming.runner import WAITING


def completions_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    files_per_batch: int | None = None,
    end_of_feed: bool = False,
    gap_patience: int = GAP_TOLERANCE,
    refuse_late: bool = False,
) -> DataFrame:
    """Incrementally update shelf entries and challenge completions as shelf changes arrive.

    The latest daily batch is buffered in case more of its files arrive, unless ``end_of_feed``
    marks it complete. Up to ``gap_patience`` batches are buffered while an earlier one is missing.
    Changes that arrive after that are backfilled at their correct position in the history, or only
    logged if ``refuse_late`` is set.
    """
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    feed = platform.stream("shelf_changes", files_per_batch)
    shelves.maintain_completions(
        feed,
        platform,
        store,
        end_of_feed,
        gap_patience=gap_patience,
        refuse_late=refuse_late,
    )
    return store.read(COMPLETIONS)


def completion_notices_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    files_per_batch: int | None = None,
    end_of_feed: bool = False,
    gap_patience: int = GAP_TOLERANCE,
    refuse_late: bool = False,
) -> DataFrame:
    """Run ``completions_stream``, emitting one notice when a user first completes a challenge."""
    root = TableStore(spark, out).root
    stream_options = end_of_feed, gap_patience, refuse_late
    completions_stream(spark, data_dir, root, files_per_batch, *stream_options)
    return TableStore(spark, root).read(NOTICES)


def feed_batch_status(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    files_per_batch: int | None = None,
    end_of_feed: bool = False,
    gap_patience: int = GAP_TOLERANCE,
    refuse_late: bool = False,
) -> DataFrame:
    """Run ``completions_stream``, and report the applied, pending and late changes per batch."""
    root = TableStore(spark, out).root
    stream_options = end_of_feed, gap_patience, refuse_late
    completions_stream(spark, data_dir, root, files_per_batch, *stream_options)
    store = TableStore(spark, root)
    return batch_status(store.read(CHANGE_LOG), store.read(WAITING))


def shelf_activity_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly insert and update counts per shelf."""
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    feed = platform.stream("shelf_changes", files_per_batch)
    shelves.maintain_shelf_activity(feed, store)
    return store.read(shelves.SHELF_ACTIVITY)


def trending_books_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain rankings of the most shelved books over a one-day sliding window."""
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    feed = platform.stream("shelf_changes", files_per_batch)
    shelves.maintain_trending_books(feed, platform, store)
    return store.read(shelves.TRENDING_BOOKS)


def shelving_sessions_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each user's shelf changes as they arrive."""
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    feed = platform.stream("shelf_changes", files_per_batch)
    shelves.maintain_shelving_sessions(feed, platform, store)
    return store.read(shelves.SESSIONS)


def poll_turnout_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each poll's turnout and leading option as votes arrive."""
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    feed = platform.stream("poll_votes", files_per_batch)
    posts.maintain_poll_turnout(feed, platform, store)
    return store.read(posts.POLL_TURNOUT)


def user_stats_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each user's post counts as posts arrive."""
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    feed = platform.stream("posts", files_per_batch)
    posts.maintain_posting_totals(feed, platform, store)
    return store.read(posts.POSTING_TOTALS)


def book_ratings_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each book's review count and mean rating as reviews arrive."""
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    feed = platform.stream("posts", files_per_batch)
    posts.maintain_book_ratings(feed, platform, store)
    return store.read(posts.BOOK_RATINGS)
