"""Streaming jobs over the shelf change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readloom.functions.arguments import require_positive
from readloom.functions.dates import HOUR, MINUTE, period_start, utc_date
from readloom.functions.frames import top_k, union_all
from readloom.labels import READ_SHELF
from readloom.operators.changes import BATCH_CLOSED, CHANGE_COLUMNS, is_insert
from readloom.operators.ledger import (
    CHANGE_LOG,
    build_completion_writes,
    build_change_log_write,
    replay_on_current_shelves,
    unseen,
)
from readloom.operators.revisions import build_revision_writes
from readloom.sources.platform import Platform
from readloom.sources.scratch import materialize
from readloom.sources.store import REMOVED, Append, Replace, TableStore, Upsert, Write
from readloom.streaming.batches import (
    GAP_TOLERANCE,
    NO_BATCH,
    get_last_ready_batch,
    get_latest_open_batches,
)
from readloom.streaming.runner import (
    WAITING,
    increment_stored_totals,
    deduplicate_stream,
    join_or_defer,
    start_store_query,
    read_matching_rows,
    read_waiting_rows,
)

CLOSED_BATCH = "last_closed_batch"
SHELF_ACTIVITY = "shelf_activity"
TRENDING_COUNTS = "trending_counts"
TRENDING_BOOKS = "trending_books"
SESSIONS = "shelving_sessions"


def maintain_completions(
    changes: DataFrame,
    platform: Platform,
    store: TableStore,
    end_of_feed: bool = False,
    every: str | None = None,
    gap_patience: int = GAP_TOLERANCE,
    refuse_late: bool = False,
) -> StreamingQuery:
    """Incrementally update a ledger's shelves, completions and completion notices.

    ``changes`` streams the platform's feed. Daily batches are applied in full and in order, once
    they are ready under the rules in ``batches`` or the caller sets ``end_of_feed``. Any of a
    batch's rows in files the stream has not yet read are loaded at that point.

    Late changes (new changes with a batch number up to the last applied batch) are merged into
    history as described in ``revisions``, so the final ledger is independent of delivery order.
    This can amend or retract a notice. If notices must be immutable, set ``refuse_late`` to log
    late changes as ``batch_closed`` without applying them.
    """
    require_positive(gap_patience=gap_patience)
    if end_of_feed and every:
        raise ValueError("a feed that is still being watched has no end")
    batch_no = F.col("batch_no")

    def process_batch(batch_df: DataFrame) -> dict[str, Write]:
        last_closed = (
            store.read(CLOSED_BATCH).first()[0] if CLOSED_BATCH in store else NO_BATCH
        )
        batch_df = batch_df.select(*CHANGE_COLUMNS)
        buffered_df = read_waiting_rows(store, batch_df)
        pending_df = batch_df.union(buffered_df)
        if end_of_feed:
            last_ready = pending_df.agg(
                F.greatest(F.max(batch_no), F.lit(last_closed))
            ).first()[0]
        else:
            open_batches = get_latest_open_batches(
                batch_df, buffered_df, last_closed, gap_patience + 2
            )
            last_ready = get_last_ready_batch(last_closed, open_batches, gap_patience)
        is_ready = (batch_no > last_closed) & (batch_no <= last_ready)
        ready_df = pending_df.union(
            platform.shelf_changes.select(*CHANGE_COLUMNS)
        ).filter(is_ready)
        new_df = unseen(store, ready_df.union(batch_df.filter(batch_no <= last_closed)))
        late_df = new_df.filter(batch_no <= last_closed)
        if not refuse_late and last_closed != NO_BATCH and not late_df.isEmpty():
            # If the stream stops after this commit, the retried micro-batch sees these as logged.
            store.commit(build_revision_writes(platform, store, late_df))
        rejected_df = late_df.filter(F.lit(refuse_late)).distinct()
        rejected_df = rejected_df.withColumn("outcome", F.lit(BATCH_CLOSED))
        if last_ready == last_closed and CLOSED_BATCH in store:
            buffer_write = Append(batch_df.filter(batch_no > last_ready))
            return {
                CHANGE_LOG: build_change_log_write(store, rejected_df),
                WAITING: buffer_write,
            }
        replay = replay_on_current_shelves(platform, store, new_df.filter(is_ready))
        return {
            **build_completion_writes(platform, store, replay),
            CHANGE_LOG: build_change_log_write(
                store, rejected_df.unionByName(replay.outcomes())
            ),
            WAITING: Replace(pending_df.filter(batch_no > last_ready)),
            CLOSED_BATCH: Replace(
                platform.spark.range(last_ready, last_ready + 1, 1, 1).toDF("batch_no")
            ),
        }

    return start_store_query(changes, store, process_batch, every)


def maintain_shelf_activity(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of inserts, updates and backdated changes per UTC hour and shelf."""
    key_cols = ["hour_start", "shelf"]
    events_df = changes.dropna(subset=["changed_at", "shelf"]).select(
        "change_id",
        period_start("changed_at", HOUR).alias("hour_start"),
        "shelf",
        is_insert().alias("is_insert"),
        (F.col("added_on") < utc_date("changed_at")).alias("is_backdated"),
    )

    def process_batch(batch_df: DataFrame) -> dict[str, Write]:
        increments_df = batch_df.groupBy(*key_cols).agg(
            F.count_if("is_insert").alias("inserts"),
            F.count_if(~F.col("is_insert")).alias("updates"),
            F.count_if("is_backdated").alias("backdated"),
        )
        return {
            SHELF_ACTIVITY: Upsert(
                increment_stored_totals(store, SHELF_ACTIVITY, increments_df, key_cols),
                key_cols,
            )
        }

    return start_store_query(deduplicate_stream(events_df), store, process_batch, every)


def maintain_trending_books(
    changes: DataFrame,
    platform: Platform,
    store: TableStore,
    top_n: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Rank the books added to the most bookcases, per 24-hour window sliding by 6 hours.

    Counts only increase, so a book can enter the top N only when its own count changes. Each new
    ranking can therefore be computed from just the previous ranking and the updated counts.
    """
    require_positive(places=top_n)
    key_cols = ["window_start", "isbn"]
    inserts_df = (
        changes.filter(is_insert())
        .dropna(subset=["changed_at", "bookcase_id", "isbn"])
        .select(F.window("changed_at", "24 hours", "6 hours"), "isbn", "bookcase_id")
        .select(F.col("window.start").alias("window_start"), "isbn", "bookcase_id")
    )

    def process_batch(batch_df: DataFrame) -> dict[str, Write]:
        increments_df = batch_df.groupBy(*key_cols).agg(
            F.count("*").alias("total_bookcases")
        )
        books_df = platform.books.select("isbn")
        matched_df, deferred_writes = join_or_defer(
            store, increments_df, books_df, "isbn"
        )
        increments_df = matched_df.groupBy(*key_cols).agg(
            F.sum("total_bookcases").alias("total_bookcases")
        )
        counts_df = materialize(
            increment_stored_totals(store, TRENDING_COUNTS, increments_df, key_cols)
        )
        candidates_df = (
            counts_df.union(
                read_matching_rows(store, TRENDING_BOOKS, counts_df, ["window_start"])
            )
            .groupBy(*key_cols)
            .agg(F.max("total_bookcases").alias("total_bookcases"))
        )
        rankings_df = top_k(
            candidates_df, "window_start", [F.desc("total_bookcases"), "isbn"], top_n
        )
        rankings_df = rankings_df.select(
            "window_start", "place", "isbn", "total_bookcases"
        )
        return {
            TRENDING_COUNTS: Upsert(counts_df, key_cols),
            TRENDING_BOOKS: Upsert(rankings_df, ["window_start", "place"]),
            **deferred_writes,
        }

    return start_store_query(
        deduplicate_stream(inserts_df), store, process_batch, every
    )


def merge_sessions(intervals_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's activity intervals that are at most ``gap_minutes`` apart.

    Intervals starting in the same gap-sized time bucket always merge, so they are pre-aggregated.
    The window function then sees only one row per bucket, however active the user is.
    """
    gap_micros = gap_minutes * MINUTE
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("total_changes").alias("total_changes"),
        F.sum("read_changes").alias("read_changes"),
    ]
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy("user_id", period_start("started_at", gap_micros))
        .agg(*session_aggs)
        .withColumn("pause", F.unix_micros("started_at") - F.unix_micros(prev_max_end))
        .withColumn(
            "session", F.count_if(F.col("pause") > gap_micros).over(user_window)
        )
        .groupBy("user_id", "session")
        .agg(*session_aggs)
        .drop("session")
    )


def maintain_shelving_sessions(
    changes: DataFrame,
    platform: Platform,
    store: TableStore,
    gap_minutes: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's changes, splitting on inactivity longer than ``gap_minutes``.

    A late change can extend a stored session or merge two. Superseded rows are then deleted.
    """
    require_positive(gap_minutes=gap_minutes)
    key_cols = ["user_id", "started_at"]
    events_df = changes.dropna(subset=["changed_at", "bookcase_id"]).select(
        "change_id",
        "bookcase_id",
        "changed_at",
        F.col("shelf").eqNullSafe(READ_SHELF).alias("is_read"),
    )

    def process_batch(batch_df: DataFrame) -> dict[str, Write]:
        owners_df = platform.bookcases.dropna()
        matched_df, deferred_writes = join_or_defer(
            store, batch_df, owners_df, "bookcase_id"
        )
        intervals_df = matched_df.select(
            "user_id",
            F.col("changed_at").alias("started_at"),
            F.col("changed_at").alias("ended_at"),
            F.lit(1).cast("long").alias("total_changes"),
            F.col("is_read").cast("long").alias("read_changes"),
        )
        # Only sessions within one gap of the new changes can be affected.
        start_micros = F.unix_micros("started_at")
        gap_micros = gap_minutes * MINUTE
        bounds = intervals_df.agg(
            F.min(start_micros) - gap_micros, F.max(start_micros) + gap_micros
        ).first()
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
        )
        overlaps_bounds = (F.col("ended_at") >= min_ts) & (
            F.col("started_at") <= max_ts
        )
        existing_df = read_matching_rows(
            store, SESSIONS, intervals_df, ["user_id"]
        ).filter(overlaps_bounds)
        sessions_df = materialize(
            merge_sessions(intervals_df.union(existing_df), gap_minutes)
        )
        superseded_df = existing_df.join(sessions_df, key_cols, "left_anti").withColumn(
            REMOVED, F.lit(True)
        )
        changed_df = sessions_df.join(existing_df, sessions_df.columns, "left_anti")
        changed_df = changed_df.withColumn(REMOVED, F.lit(False))
        return {
            SESSIONS: Upsert(union_all([changed_df, superseded_df]), key_cols),
            **deferred_writes,
        }

    return start_store_query(deduplicate_stream(events_df), store, process_batch, every)
