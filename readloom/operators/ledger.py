"""The ledger: a ``TableStore`` in which shelves and challenge completions are committed together.

It also stores the outcome of every change and one notice for each first-time completion.

Whenever a batch adds a row to the read shelf, all enrollments of that bookcase's owner are
recounted; other users are unaffected. A recount that reaches the goal overwrites the stored count,
even with a lower value; any other recount is a no-op. Completions therefore depend on event order
and cannot be derived from the shelves alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readloom.functions.frames import attach
from readloom.functions.sieves import prefilter_matches
from readloom.labels import READ_SHELF
from readloom.operators import facts
from readloom.operators.challenges import (
    count_books,
    build_enrollment_windows,
    reaches_goal,
    get_stored_completions,
)
from readloom.operators.changes import (
    CHANGE_COLUMNS,
    ReplayResult,
    get_read_shelf_inserts,
    replay_changes,
)
from readloom.sources.platform import Platform
from readloom.sources.pruning import filter_by_keys
from readloom.sources.schemas import ENROLLMENT_KEY, ENTRY_KEY, TABLES
from readloom.sources.scratch import materialize, scratch_scope
from readloom.sources.store import Append, TableStore, Upsert, Write

SHELF_ENTRIES = "shelf_entries"
COMPLETIONS = "completions"
NOTICES = "completion_notices"
CHANGE_LOG = "change_log"

# Completions are looked up by user, and challenge_id is skewed: one can hold a third of the rows.
COMPLETION_KEY = ["user_id", "challenge_id"]


def get_current_shelves(platform: Platform, store: TableStore) -> DataFrame:
    """Read shelf entries from the store, falling back to the platform if the table is missing."""
    return (
        store.read(SHELF_ENTRIES) if SHELF_ENTRIES in store else platform.shelf_entries
    )


def get_current_completions(platform: Platform, store: TableStore) -> DataFrame:
    """Read completions from the store, falling back to the platform if the table is missing."""
    if COMPLETIONS in store:
        return store.read(COMPLETIONS)
    return get_stored_completions(platform.enrollments)


def get_current_platform(platform: Platform, store: TableStore) -> Platform:
    """Overlay the ledger's shelves and completions on the platform, for lookups and reports."""
    recorded = get_current_completions(platform, store).toDF(
        *ENROLLMENT_KEY, "recorded_books"
    )
    enrollments = platform.enrollments.drop("recorded_books").join(
        recorded, ENROLLMENT_KEY, "left"
    )
    shelves = get_current_shelves(platform, store)
    return Platform(
        platform.spark, platform, shelf_entries=shelves, enrollments=enrollments
    )


def unseen(store: TableStore, changes: DataFrame) -> DataFrame:
    """Return the changes whose IDs are not in the change log."""
    if CHANGE_LOG not in store:
        return changes
    # Literal bounds let Spark use Parquet statistics to skip log files from other days.
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    logged = store.read(CHANGE_LOG).filter(F.col("change_id").between(min_id, max_id))
    return changes.join(logged, "change_id", "left_anti")


def replay_on_current_shelves(
    platform: Platform, store: TableStore, changes: DataFrame
) -> ReplayResult:
    """Replay changes onto the current shelves.

    The first commit copies all shelves anyway. Later calls first prune each table to the books
    and bookcases that the changes reference, plus the other bookcases of the same owners.
    Pruning is done once for both the replay and the recount.
    """
    entries = platform.shelf_entries
    bookcases = platform.bookcases
    books = platform.books
    if SHELF_ENTRIES in store:
        changes = materialize(changes.select(*CHANGE_COLUMNS))
        books = filter_by_keys(books.select("isbn"), changes, "isbn")
        targets = materialize(filter_by_keys(bookcases, changes, "bookcase_id"))
        ownerless = targets.filter(F.col("user_id").isNull())
        bookcases = materialize(
            filter_by_keys(bookcases, targets, "user_id").union(ownerless)
        )
        bookcase_ids = bookcases.select("bookcase_id").union(
            changes.select("old_bookcase_id")
        )
        entries = materialize(store.read_matching(SHELF_ENTRIES, bookcase_ids))
    return replay_changes(entries, changes, bookcases, books)


def build_log_write(
    store: TableStore, table: str, df: DataFrame, key: list[str]
) -> Write:
    """Build a log write: append to a new table, otherwise upsert so revisions can replace rows."""
    return Upsert(df, key) if table in store else Append(df)


def build_change_log_write(store: TableStore, outcomes: DataFrame) -> Write:
    """Build the write that adds the outcomes of new changes to the change log."""
    return build_log_write(store, CHANGE_LOG, outcomes, ["change_id"])


def build_shelf_writes(
    platform: Platform, store: TableStore, replay: ReplayResult
) -> dict[str, Write]:
    """Build the writes that apply a replay result to the stored shelves and the change log."""
    return {
        SHELF_ENTRIES: Upsert(replay.net_effect(), ENTRY_KEY, platform.shelf_entries),
        CHANGE_LOG: build_change_log_write(store, replay.outcomes()),
    }


def shelve_as_read(
    platform: Platform, store: TableStore, books: DataFrame, added_on: date
) -> DataFrame:
    """Add (``bookcase_id``, ``isbn``) rows to the read shelf and recount their owners' enrollments.

    Returns each row with its ``outcome`` (see ``ReplayResult.outcomes``). The rows are not part of
    a change feed, so they are not logged. If all are rejected, nothing is committed.
    """
    row_id = F.monotonically_increasing_id()
    books_with_ids = books.select(row_id.alias("change_id"), "bookcase_id", "isbn")
    inserts = books_with_ids.withColumn("shelf", F.lit(READ_SHELF))
    changes = materialize(
        get_read_shelf_inserts(
            inserts.to(StructType.fromDDL(TABLES["shelf_changes"])), added_on
        )
    )
    replay = replay_on_current_shelves(platform, store, changes)
    if not replay.added_versions().isEmpty():
        with scratch_scope(platform.spark):
            writes = build_completion_writes(platform, store, replay)
            store.commit(
                {table: write for table, write in writes.items() if table != CHANGE_LOG}
            )
    return replay.outcomes()


def build_completion_writes(
    platform: Platform, store: TableStore, replay: ReplayResult
) -> dict[str, Write]:
    """Build the writes that apply a replay to all ledger tables, to be committed together."""
    enrollments = platform.enrollments
    challenges = platform.challenges
    if SHELF_ENTRIES in store:
        enrollments = materialize(
            filter_by_keys(enrollments, replay.bookcases, "user_id")
        )
        challenges = materialize(
            filter_by_keys(challenges, enrollments, "challenge_id")
        )
    windows = build_enrollment_windows(enrollments, challenges)
    recounts = summarize_recounts(replay, replay.bookcases, windows)
    latest = recounts.select(*ENROLLMENT_KEY, F.col("last_count").alias("books_read"))
    completions = get_stored_completions(enrollments)
    if COMPLETIONS in store:
        completions = store.read_matching(COMPLETIONS, recounts.select("user_id"))
    notices = build_completion_notices(recounts, completions)
    return {
        **build_shelf_writes(platform, store, replay),
        COMPLETIONS: Upsert(
            latest, COMPLETION_KEY, get_stored_completions(platform.enrollments)
        ),
        NOTICES: build_log_write(store, NOTICES, notices, COMPLETION_KEY),
    }


def summarize_recounts(
    replay: ReplayResult, bookcases: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return each qualifying enrollment's first ``batch_no``, ``first_count`` and ``last_count``."""
    return materialize(
        get_qualifying_recounts(replay, bookcases, windows)
        .groupBy(*ENROLLMENT_KEY)
        .agg(
            F.min("batch_no").alias("batch_no"),
            F.min_by("books_read", "batch_no").alias("first_count"),
            F.max_by("books_read", "batch_no").alias("last_count"),
        )
    )


def build_completion_notices(recounts: DataFrame, completions: DataFrame) -> DataFrame:
    """Build a notice for each row from ``summarize_recounts`` with no existing completion."""
    return recounts.join(completions, ENROLLMENT_KEY, "left_anti").select(
        *ENROLLMENT_KEY, "batch_no", F.col("first_count").alias("books_read")
    )


def get_qualifying_recounts(
    replay: ReplayResult, bookcases: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the enrollment key, ``batch_no`` and ``books_read`` of recounts that reach the goal.

    Each recount uses the owner's shelves as of the end of its batch.
    """
    date_bounds = [
        F.min("start_date").alias("first_day"),
        F.max("end_date").alias("last_day"),
    ]
    # A user is recounted at most once per batch, which bounds the array size.
    user_batches = (
        facts.with_owner(facts.filter_by_shelf(replay.added_versions()), bookcases)
        .groupBy("user_id")
        .agg(F.collect_set("from_batch").alias("batches"))
    )
    windows = materialize(
        attach(windows.drop("recorded_books"), user_batches, "user_id")
    )
    affected_bookcases = materialize(
        bookcases.join(
            windows.groupBy("user_id", "batches").agg(*date_bounds), "user_id"
        )
    )
    versions = prefilter_matches(replay.history(), affected_bookcases, ["bookcase_id"])
    versions = materialize(
        facts.get_readings(versions, affected_bookcases)
        .filter(F.col("added_on").between(F.col("first_day"), F.col("last_day")))
        .select("user_id", "isbn", "added_on", "from_batch", "to_batch", "batches")
    )
    batch_no = F.col("batch_no")
    already_added = F.col("from_batch").isNull() | (F.col("from_batch") <= batch_no)
    not_yet_removed = F.col("to_batch").isNull() | (F.col("to_batch") > batch_no)
    readings = versions.withColumn("batch_no", F.explode("batches"))
    readings = readings.filter(already_added & not_yet_removed)
    windows = windows.withColumn("batch_no", F.explode("batches"))
    return (
        count_books(windows.drop("batches"), readings, ["user_id", "batch_no"])
        .filter(reaches_goal())
        .select(*ENROLLMENT_KEY, "batch_no", "books_read")
    )


def with_replaced_counts(recounts: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Add the previous count as ``replaced_books`` to each row from ``get_qualifying_recounts``.

    The value is null for a first-time completion.
    """
    previous_count = F.lag("books_read").over(
        Window.partitionBy(*ENROLLMENT_KEY).orderBy("batch_no")
    )
    return recounts.join(enrollments, ENROLLMENT_KEY).select(
        *recounts.columns,
        F.coalesce(previous_count, "recorded_books").alias("replaced_books"),
    )
