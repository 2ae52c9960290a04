"""Batch jobs that update the stored shelf entries and challenge completions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.operators import challenges, changes, facts, ledger
from readloom.operators.ledger import CHANGE_LOG, COMPLETIONS, SHELF_ENTRIES
from readloom.sources.platform import DataDir, Platform
from readloom.sources.pruning import make_key_filter
from readloom.sources.scratch import materialize, scratch_scope
from readloom.sources.store import Replace, TableStore

ENTRY_HISTORY = "shelf_entry_history"


def _apply_to_ledger(
    platform: Platform, feed: DataFrame, out: str | None
) -> TableStore:
    store = TableStore(platform.spark, out)
    with scratch_scope(platform.spark):
        replay = ledger.replay_on_current_shelves(
            platform, store, ledger.unseen(store, feed)
        )
        store.commit(ledger.build_completion_writes(platform, store, replay))
    return store


def _replay_feed(platform: Platform) -> changes.ReplayResult:
    return changes.replay_changes(
        platform.shelf_entries,
        platform.shelf_changes,
        platform.bookcases,
        platform.books,
    )


def affected_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the users whose challenge progress may need recomputing due to the change feed."""
    platform = Platform(spark, data_dir)
    return changes.affected_users(platform.shelf_changes, platform.bookcases)


def add_read_books(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    today: date | None = None,
    books: DataFrame | Sequence[tuple[int, str]] | None = None,
) -> DataFrame:
    """Mark books as read on ``today``, refresh completions, and return each request's outcome.

    ``books`` contains rows of ``bookcase_id`` and ``isbn``. If it is omitted, the change feed's
    inserts into the read shelf are used as the requests. ``today`` defaults to the current date.
    """
    platform = Platform(spark, data_dir)
    today = today or date.today()
    if books is None:
        requests = changes.get_read_shelf_inserts(platform.shelf_changes, today)
        change_log = _apply_to_ledger(platform, requests, out).read(CHANGE_LOG)
        results = change_log.join(requests, "change_id", "left_semi")
    else:
        if not isinstance(books, DataFrame):
            books = spark.createDataFrame(
                books, "bookcase_id BIGINT, isbn STRING"
            ).coalesce(1)
        results = ledger.shelve_as_read(platform, TableStore(spark, out), books, today)
    added_on = F.when(F.col("outcome") == changes.ADDED, F.col("added_on"))
    return results.select(
        "change_id", "bookcase_id", "isbn", "outcome", added_on.alias("added_on")
    )


def mark_book_read(
    spark: SparkSession,
    data_dir: DataDir,
    bookcase_id: int,
    isbn: str,
    out: str | None = None,
    added_on: date | None = None,
) -> DataFrame:
    """Mark one book as read, and return the owner's completions before and after the change.

    ``added_on`` defaults to the current date. A rejected request raises ``ValueError`` with the
    reason and changes nothing.
    """
    require_positive(bookcase_id=bookcase_id)
    platform = Platform(spark, data_dir)
    store_before = TableStore(spark, out)
    added_on = added_on or date.today()
    results = add_read_books(
        spark, platform, store_before.root, added_on, [(bookcase_id, isbn)]
    )
    if (outcome := results.select("outcome").first()[0]) != changes.ADDED:
        raise ValueError(f"cannot shelve {isbn!r} in bookcase {bookcase_id}: {outcome}")
    bookcase = platform.bookcases.filter(F.col("bookcase_id") == bookcase_id)
    filter_by_owner = make_key_filter(bookcase.select("user_id"))
    before_df, after_df = (
        filter_by_owner(ledger.get_current_platform(platform, store).enrollments)
        for store in (store_before, TableStore(spark, store_before.root))
    )
    after_df = after_df.select(
        "challenge_id", F.col("recorded_books").alias("books_read")
    )
    return before_df.join(after_df, "challenge_id").select(
        F.lit(bookcase_id).cast("long").alias("bookcase_id"),
        F.lit(isbn).alias("isbn"),
        F.lit(added_on).alias("added_on"),
        "challenge_id",
        "recorded_books",
        "books_read",
    )


def completions_after_insert(
    spark: SparkSession, data_dir: DataDir, out: str | None = None
) -> DataFrame:
    """Apply all inserts in the change feed as one batch, and return the resulting completions."""
    platform = Platform(spark, data_dir)
    inserts = changes.as_single_batch(
        platform.shelf_changes.filter(changes.is_insert())
    )
    return _apply_to_ledger(platform, inserts, out).read(COMPLETIONS)


def completions_after_update(
    spark: SparkSession, data_dir: DataDir, out: str | None = None
) -> DataFrame:
    """Apply all updates in the change feed as one batch, and return the resulting completions."""
    platform = Platform(spark, data_dir)
    updates = changes.as_single_batch(
        platform.shelf_changes.filter(~changes.is_insert())
    )
    return _apply_to_ledger(platform, updates, out).read(COMPLETIONS)


def shelves_after_changes(
    spark: SparkSession, data_dir: DataDir, out: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored shelf table in batch order, logging each outcome."""
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    if COMPLETIONS in store:
        raise ValueError(
            f"{store.root} holds completions, which this job would leave behind"
        )
    with scratch_scope(spark):
        replay = ledger.replay_on_current_shelves(
            platform, store, ledger.unseen(store, platform.shelf_changes)
        )
        store.commit(ledger.build_shelf_writes(platform, store, replay))
    return store.read(SHELF_ENTRIES)


def ignored_shelf_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Dry-run the merge, and list the changes whose new row would be skipped, with the reason."""
    outcomes = _replay_feed(Platform(spark, data_dir)).outcomes()
    return outcomes.filter(F.col("outcome") != changes.ADDED).select(
        "change_id", "batch_no", F.col("outcome").alias("reason")
    )


def shelf_entry_history(
    spark: SparkSession, data_dir: DataDir, out: str | None = None
) -> DataFrame:
    """Store every version of every shelf entry, with the batches that added and removed it."""
    store = TableStore(spark, out)
    with scratch_scope(spark):
        store.commit(
            {ENTRY_HISTORY: Replace(_replay_feed(Platform(spark, data_dir)).history())}
        )
    return store.read(ENTRY_HISTORY)


def completion_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Dry-run the change feed, and list each completion count it writes with the previous value."""
    platform = Platform(spark, data_dir)
    windows = challenges.build_enrollment_windows(
        platform.enrollments, platform.challenges
    )
    recounts = ledger.get_qualifying_recounts(
        _replay_feed(platform), platform.bookcases, windows
    )
    return ledger.with_replaced_counts(recounts, platform.enrollments)


def upsert_completions(
    spark: SparkSession, data_dir: DataDir, out: str | None = None
) -> DataFrame:
    """Recompute progress for all enrollments, and upsert the completed ones into the store.

    Shelf entries and completions already in the store take precedence over the platform's.
    """
    platform = Platform(spark, data_dir)
    store = TableStore(spark, out)
    backfill = challenges.completed_challenges(
        challenges.build_enrollment_windows(platform.enrollments, platform.challenges),
        facts.get_readings(
            ledger.get_current_shelves(platform, store), platform.bookcases
        ),
    )
    existing = ledger.get_current_completions(platform, store)
    merged = materialize(challenges.merge_completions(existing, backfill))
    store.commit({COMPLETIONS: Replace(merged.drop("action"), ledger.COMPLETION_KEY)})
    return merged
