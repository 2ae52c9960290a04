"""Apply late-arriving changes to a ledger that has already processed later batches.

Completions depend on event order, so a late change cannot simply be appended. Instead, the affected
history is replayed from the change log, once without the change and once with it, and only the diff
is written. The ledger ends up as if every change had arrived on time.

The replay scope is small. A late change *affects* the keys it references, and a logged update
propagates this from its old key to its new key. Only the bookcases of affected keys are replayed,
along with their owners' other bookcases, which are needed for the recounts.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.frames import union_all
from readloom.operators.challenges import (
    build_enrollment_windows,
    get_stored_completions,
)
from readloom.operators.changes import (
    ADDED,
    CHANGE_COLUMNS,
    NOT_STORED,
    REJECTION_REASONS,
    is_insert,
    replay_changes,
)
from readloom.operators.ledger import (
    CHANGE_LOG,
    COMPLETION_KEY,
    COMPLETIONS,
    NOTICES,
    SHELF_ENTRIES,
    summarize_recounts,
    build_completion_notices,
)
from readloom.sources.concurrency import run_concurrently
from readloom.sources.platform import Platform
from readloom.sources.pruning import filter_by_keys
from readloom.sources.schemas import ENROLLMENT_KEY, ENTRY_KEY, OLD_ENTRY_KEY
from readloom.sources.scratch import materialize, materialize_with_count
from readloom.sources.store import REMOVED, Append, TableStore, Upsert, Write

NOTICE_CORRECTIONS = "notice_corrections"

_TABLE_KEYS = {
    SHELF_ENTRIES: ENTRY_KEY,
    CHANGE_LOG: ["change_id"],
    COMPLETIONS: COMPLETION_KEY,
    NOTICES: COMPLETION_KEY,
}


class _ReplayScope(NamedTuple):
    """A subset of ``bookcases`` and the data needed to replay their history.

    ``targets`` holds the destination bookcases of their changes, which may be out of scope.
    """

    bookcases: DataFrame
    entries: DataFrame
    logged: DataFrame
    targets: DataFrame
    books: DataFrame
    enrollments: DataFrame
    challenges: DataFrame


def build_revision_writes(
    platform: Platform, store: TableStore, late_changes: DataFrame
) -> dict[str, Write]:
    """Build the writes that apply unlogged ``late_changes`` in event order. Commit them together.

    ``platform`` must hold the ledger's initial shelves and completions. Previously rejected changes
    stay rejected, and manually inserted shelf entries are treated as part of the initial state.
    Each notice that is issued, amended or withdrawn gets a row in ``NOTICE_CORRECTIONS``.
    """
    late_changes = materialize(late_changes.select(*CHANGE_COLUMNS).distinct())
    scope = _build_replay_scope(platform, store, late_changes)
    feeds = {"before": scope.logged, "after": union_all([scope.logged, late_changes])}
    actions = {
        name: partial(_rebuild_ledger, scope, feed) for name, feed in feeds.items()
    }
    before, after = run_concurrently(platform.spark, actions).values()
    patches = {
        name: _build_patch(before[name], after[name], key_cols)
        for name, key_cols in _TABLE_KEYS.items()
    }
    corrections = _build_notice_corrections(
        before[NOTICES], after[NOTICES], store.version + 1
    )
    writes = {name: Upsert(patch, _TABLE_KEYS[name]) for name, patch in patches.items()}
    return {**writes, NOTICE_CORRECTIONS: Append(corrections)}


def find_affected_keys(late_changes: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the keys in ``late_changes`` and all keys reachable from them via logged updates.

    The breadth-first search takes one iteration per update in the longest update chain.
    """
    updates = change_log.filter(~is_insert()).select(*ENTRY_KEY, *OLD_ENTRY_KEY)
    seed_keys = late_changes.select(*ENTRY_KEY).union(
        late_changes.select(*OLD_ENTRY_KEY)
    )
    frontier, frontier_size = materialize_with_count(seed_keys.dropna().distinct())
    visited = [frontier]
    while frontier_size:
        sources = frontier.toDF(*OLD_ENTRY_KEY)
        outgoing = filter_by_keys(updates, sources, "old_bookcase_id")
        next_keys = (
            outgoing.join(sources, OLD_ENTRY_KEY, "left_semi")
            .select(*ENTRY_KEY)
            .distinct()
        )
        frontier, frontier_size = materialize_with_count(
            next_keys.join(union_all(visited), ENTRY_KEY, "left_anti")
        )
        visited.append(frontier)
    return union_all(visited)


def _build_replay_scope(
    platform: Platform, store: TableStore, late_changes: DataFrame
) -> _ReplayScope:
    change_log = store.read(CHANGE_LOG).filter(
        ~F.col("outcome").isin(*REJECTION_REASONS)
    )
    affected_ids = find_affected_keys(late_changes, change_log).select("bookcase_id")
    owners = materialize(
        filter_by_keys(platform.bookcases, affected_ids, "bookcase_id")
    )
    # An entry may belong to a bookcase that is unknown or has no owner.
    owned_bookcases = filter_by_keys(platform.bookcases, owners, "user_id")
    bookcases = materialize(
        affected_ids.distinct().join(owned_bookcases, "bookcase_id", "full")
    )
    logged_changes = materialize(_get_logged_changes(change_log, bookcases))
    changes = union_all([logged_changes, late_changes])
    loaders = {
        "entries": lambda: _get_initial_entries(
            platform, store, bookcases, logged_changes
        ),
        "targets": lambda: filter_by_keys(platform.bookcases, changes, "bookcase_id"),
        "books": lambda: filter_by_keys(platform.books.select("isbn"), changes, "isbn"),
        "enrollments": lambda: filter_by_keys(
            platform.enrollments, bookcases, "user_id"
        ),
    }
    actions = {
        name: lambda loader=loader: materialize(loader())
        for name, loader in loaders.items()
    }
    materialized = run_concurrently(platform.spark, actions)
    challenges = materialize(
        filter_by_keys(platform.challenges, materialized["enrollments"], "challenge_id")
    )
    return _ReplayScope(
        bookcases,
        logged=logged_changes.drop("outcome"),
        challenges=challenges,
        **materialized,
    )


def _get_logged_changes(change_log: DataFrame, bookcases: DataFrame) -> DataFrame:
    """Return the logged changes whose source or destination is in ``bookcases``.

    Out-of-scope keys are unaffected, so an update from one keeps its logged outcome: it is flagged
    for replay with ``as_insert`` if it matched its old row, and dropped otherwise.
    """
    sources = bookcases.select(F.col("bookcase_id").alias("old_bookcase_id"))
    from_scope = filter_by_keys(change_log, sources, "old_bookcase_id")
    from_outside_scope = (
        filter_by_keys(change_log, bookcases, "bookcase_id")
        .filter(F.col("outcome") != NOT_STORED)
        .join(sources, "old_bookcase_id", "left_anti")
        .withColumn("as_insert", F.lit(True))
    )
    return union_all([from_scope, from_outside_scope])


def _get_initial_entries(
    platform: Platform,
    store: TableStore,
    bookcases: DataFrame,
    logged_changes: DataFrame,
) -> DataFrame:
    """Return the bookcases' original entries plus stored entries not added by a logged change."""
    original = filter_by_keys(platform.shelf_entries, bookcases, "bookcase_id")
    tracked = union_all([original, logged_changes.filter(F.col("outcome") == ADDED)])
    stored = store.read_matching(SHELF_ENTRIES, bookcases.select("bookcase_id"))
    return original.unionByName(stored.join(tracked, ENTRY_KEY, "left_anti"))


def _rebuild_ledger(excerpt: _ReplayScope, feed: DataFrame) -> dict[str, DataFrame]:
    """Replay ``feed`` in order and return the in-scope rows of each ledger table."""
    old_key_cols = {
        name: F.when(F.col("as_insert").isNull(), F.col(name)) for name in OLD_ENTRY_KEY
    }
    replay = replay_changes(
        excerpt.entries, feed.withColumns(old_key_cols), excerpt.targets, excerpt.books
    )
    change_log = feed.drop("as_insert").join(
        replay.outcomes()["change_id", "outcome"], "change_id"
    )
    windows = build_enrollment_windows(excerpt.enrollments, excerpt.challenges)
    recounts = summarize_recounts(replay, excerpt.bookcases, windows)
    updated_enrollments = excerpt.enrollments.join(
        recounts, ENROLLMENT_KEY, "left"
    ).withColumn("recorded_books", F.coalesce("last_count", "recorded_books"))
    current_entries = (
        replay.history()
        .filter(F.col("to_batch").isNull())
        .select(*ENTRY_KEY, "added_on")
    )
    return {
        SHELF_ENTRIES: current_entries.join(
            excerpt.bookcases, "bookcase_id", "left_semi"
        ),
        CHANGE_LOG: _filter_outcomes_to_scope(change_log, excerpt),
        COMPLETIONS: get_stored_completions(updated_enrollments),
        NOTICES: build_completion_notices(
            recounts, get_stored_completions(excerpt.enrollments)
        ),
    }


def _filter_outcomes_to_scope(outcomes: DataFrame, excerpt: _ReplayScope) -> DataFrame:
    """Drop outcomes of logged updates into out-of-scope bookcases, whose rows are not loaded."""
    outgoing = excerpt.logged.join(excerpt.bookcases, "bookcase_id", "left_anti")
    return outcomes.join(outgoing, "change_id", "left_anti")


def _diff_by_key(before: DataFrame, after: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return changed keys with their values in ``before`` and ``after`` structs, null if absent."""
    values = F.struct(*(name for name in after.columns if name not in key_cols))
    before_values = before.select(*key_cols, values.alias("before"))
    joined = before_values.join(
        after.select(*key_cols, values.alias("after")), key_cols, "full"
    )
    return joined.filter(~F.col("before").eqNullSafe(F.col("after")))


def _build_patch(before: DataFrame, after: DataFrame, key_cols: list[str]) -> DataFrame:
    is_removed = F.col("after").isNull().alias(REMOVED)
    return _diff_by_key(before, after, key_cols).select(
        *key_cols, "after.*", is_removed
    )


def _build_notice_corrections(
    before: DataFrame, after: DataFrame, version: int
) -> DataFrame:
    action = (
        F.when(F.col("before").isNull(), "issued")
        .when(F.col("after").isNull(), "withdrawn")
        .otherwise("amended")
    )
    return _diff_by_key(before, after, ENROLLMENT_KEY).select(
        F.lit(version).cast("long").alias("version"),
        *ENROLLMENT_KEY,
        action.alias("action"),
        "after.*",
    )
