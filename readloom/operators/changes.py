"""Apply a change feed of inserts and updates to the shelves.

Batches are applied in ascending ``batch_no`` order. Each batch first deletes the old keys of its
updates, then inserts the new rows whose keys do not exist; the lowest ``change_id`` wins a key
conflict. An update is valid only if its old key exists at the start of its batch.

All batches are resolved together in one scan of the shelves. The batches in which an update
references a key as its old key split that key's history into *intervals*. The key is deleted or
already absent whether or not the update is valid, so intervals can be derived from the feed alone.
Every existing or new row is a *claim* on the interval in which it arrives, and the earliest valid
claim wins. An update is valid if and only if the interval it closes has a valid claim.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions.frames import attach, union_all
from readloom.functions.sieves import sparse_join
from readloom.operators import facts
from readloom.sources.schemas import ENTRY_KEY, OLD_ENTRY_KEY
from readloom.sources.scratch import materialize, materialize_with_metrics
from readloom.sources.store import REMOVED

ADDED = "added"
NOT_STORED = "not_stored"
BATCH_CLOSED = "batch_closed"

# Outcomes that do not depend on the current shelf contents.
REJECTION_REASONS = (
    "no_shelf",
    "empty_isbn",
    "unknown_bookcase",
    "unknown_book",
    BATCH_CLOSED,
)

CHANGE_COLUMNS = ["change_id", "batch_no", *ENTRY_KEY, "added_on", *OLD_ENTRY_KEY]

# An interval is identified by its entry key and closing batch (_OPEN_INTERVAL_END if still open).
_INTERVAL_KEY = [*ENTRY_KEY, "term_end"]
_OPEN_INTERVAL_END = 2**31


def is_insert() -> Column:
    """Check whether a change has no old key. Any other change is an update."""
    bookcase_is_null, isbn_is_null, shelf_is_null = (
        F.col(name).isNull() for name in OLD_ENTRY_KEY
    )
    return bookcase_is_null & isbn_is_null & shelf_is_null


def as_single_batch(changes: DataFrame) -> DataFrame:
    """Assign all changes to one batch, regardless of which batch delivered them."""
    return changes.withColumn("batch_no", F.lit(0))


def get_read_shelf_inserts(changes: DataFrame, added_on: date) -> DataFrame:
    """Return the read-shelf inserts as a single batch dated ``added_on``."""
    inserts = facts.filter_by_shelf(changes).filter(is_insert())
    return as_single_batch(inserts).withColumn("added_on", F.lit(added_on))


def affected_users(changes: DataFrame, bookcases: DataFrame) -> DataFrame:
    """Return the bookcase owners for changes targeting the read shelf. Moves off it are ignored."""
    bookcase_ids = facts.filter_by_shelf(changes).select("bookcase_id").distinct()
    return facts.with_owner(bookcase_ids, bookcases).select("user_id").distinct()


@dataclass(frozen=True)
class ReplayResult:
    """The result of applying a change feed to the shelves, returned by ``replay_changes``.

    ``claims`` has one row per change, plus one with a null ``change_id`` for each row of
    ``shelf_entries`` whose key appears in the feed. Changes were validated against ``bookcases``.
    """

    shelf_entries: DataFrame
    bookcases: DataFrame
    claims: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per change with the first ``outcome`` that applies to it.

        ``no_shelf``, ``empty_isbn``, ``unknown_bookcase``, ``unknown_book`` and ``not_stored``
        (old key not found) mean the change was a no-op. ``already_shelved`` and ``repeated`` mean
        its new key conflicts with a row added before or within its batch, respectively; such an
        update still deletes its old row. Otherwise the outcome is ``added``.
        """
        return self.claims.filter(F.col("change_id").isNotNull()).select(
            *CHANGE_COLUMNS, "outcome"
        )

    def history(self) -> DataFrame:
        """Return every version of every entry, with the batches that added and removed it.

        ``from_batch`` is null for original entries, and ``to_batch`` is null for current ones.
        """
        return self.original_versions(self.shelf_entries).unionByName(
            self.added_versions()
        )

    def original_versions(self, entries: DataFrame) -> DataFrame:
        """Add ``from_batch`` and ``to_batch`` to any subset of the original entries."""
        versions = self.touched_versions()
        closed = versions.filter(
            F.col("from_batch").isNull() & F.col("to_batch").isNotNull()
        )
        return sparse_join(entries, closed.drop("added_on"), ENTRY_KEY, "left")

    def touched_versions(self) -> DataFrame:
        """Return the ``history`` rows whose keys appear in the feed."""
        return self.claims.filter(F.col("outcome") == ADDED).select(
            *ENTRY_KEY,
            "added_on",
            F.col("batch_no").alias("from_batch"),
            F.nullif("term_end", F.lit(_OPEN_INTERVAL_END))
            .cast("int")
            .alias("to_batch"),
        )

    def added_versions(self) -> DataFrame:
        """Return the ``history`` rows added by the feed."""
        return self.touched_versions().filter(F.col("from_batch").isNotNull())

    def net_effect(self) -> DataFrame:
        """Return one row per changed key: its final entry or a ``REMOVED`` tombstone."""
        is_current = F.col("to_batch").isNull()
        return (
            self.touched_versions()
            .filter(F.col("from_batch").isNotNull() | ~is_current)
            .groupBy(*ENTRY_KEY)
            .agg(
                F.max(F.when(is_current, F.col("added_on"))).alias("added_on"),
                F.bool_and(~is_current).alias(REMOVED),
            )
        )


def replay_changes(
    shelf_entries: DataFrame, changes: DataFrame, bookcases: DataFrame, books: DataFrame
) -> ReplayResult:
    """Compute the effect of ``changes`` on ``shelf_entries``, deduplicating redeliveries."""
    validated = materialize(_validate_changes(changes, bookcases, books))
    rejected = validated.filter(F.col("outcome").isNotNull())
    accepted = validated.filter(F.col("outcome").isNull()).drop("outcome")
    valid_claims, unmatched = _resolve_update_chains(
        _build_interval_claims(shelf_entries, accepted)
    )
    unmatched = unmatched.withColumn("outcome", F.lit(NOT_STORED))
    claims = materialize(
        union_all([_select_earliest_claims(valid_claims), unmatched, rejected])
    )
    return ReplayResult(shelf_entries, bookcases, claims)


def _validate_changes(
    changes: DataFrame, bookcases: DataFrame, books: DataFrame
) -> DataFrame:
    """Deduplicate changes and set ``outcome`` to a rejection reason if the new row is invalid."""
    rejection_reason = (
        F.when(F.col("shelf").isNull(), "no_shelf")
        .when(F.col("isbn").isNull() | (F.col("isbn") == ""), "empty_isbn")
        .when(F.col("has_bookcase").isNull(), "unknown_bookcase")
        .when(F.col("has_book").isNull(), "unknown_book")
    )
    return (
        changes.select(*CHANGE_COLUMNS)
        .distinct()
        .join(bookcases.withColumn("has_bookcase", F.lit(True)), "bookcase_id", "left")
        .join(books.withColumn("has_book", F.lit(True)), "isbn", "left")
        .select(*CHANGE_COLUMNS, rejection_reason.alias("outcome"))
    )


def _ended_interval_key() -> list[Column]:
    """Return the key of the interval an update closes, aliased to the ``_INTERVAL_KEY`` names."""
    values = [*map(F.col, OLD_ENTRY_KEY), F.col("batch_no").cast("long")]
    return [value.alias(name) for value, name in zip(values, _INTERVAL_KEY)]


def _build_interval_claims(shelf_entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes and the existing entries they reference, each with its interval end."""
    key_refs = [
        changes.select(*ENTRY_KEY),
        changes.filter(~is_insert()).select(*_ended_interval_key()),
    ]
    # A key has at most one interval end per batch.
    keys = (
        union_all(key_refs)
        .groupBy(*ENTRY_KEY)
        .agg(F.collect_set("term_end").alias("ends"))
    )
    batch_no = F.col("batch_no")
    next_end = F.array_min(
        F.filter("ends", lambda end: batch_no.isNull() | (end > batch_no))
    )
    return (
        sparse_join(
            union_all([changes, shelf_entries]), materialize(keys), ENTRY_KEY, "inner"
        )
        .withColumn("term_end", F.coalesce(next_end, F.lit(_OPEN_INTERVAL_END)))
        .drop("ends")
    )


def _resolve_update_chains(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the claims into valid claims and updates with no matching row to replace.

    Existing entries and inserts are always valid. Each iteration accepts the updates to rows
    accepted in the previous one, so the iteration count is bounded by the longest update chain.
    """
    is_valid = F.col("admitted")
    is_closed = F.col("term_end") != _OPEN_INTERVAL_END
    candidates = claims.withColumn("admitted", is_insert())
    valid_claims = []
    while True:
        candidates, n_closed = materialize_with_metrics(
            candidates, F.count_if(is_valid & is_closed)
        )
        valid_claims.append(candidates.filter(is_valid).drop("admitted"))
        pending = candidates.filter(~is_valid).drop("admitted")
        if not n_closed:
            return union_all(valid_claims), pending
        frontier = candidates.filter(is_valid & is_closed).select(
            *(F.col(new).alias(old) for new, old in zip(ENTRY_KEY, OLD_ENTRY_KEY)),
            F.col("term_end").cast("int").alias("batch_no"),
            "admitted",
        )
        candidates = attach(
            pending, frontier.distinct(), [*OLD_ENTRY_KEY, "batch_no"], "left"
        )
        candidates = candidates.fillna({"admitted": False})


def _select_earliest_claims(claims: DataFrame) -> DataFrame:
    """Assign each interval to its earliest claim. Existing entries (null batch) sort first."""
    earliest = F.min(F.struct("batch_no", "change_id")).alias("holder")
    winners = claims.groupBy(*_INTERVAL_KEY).agg(earliest, F.count("*").alias("claims"))
    conflicts = materialize(winners.filter(F.col("claims") > 1).drop("claims"))
    outcome = (
        F.when(F.col("holder").isNull(), ADDED)
        .when(F.col("holder.change_id").eqNullSafe(F.col("change_id")), ADDED)
        .when(F.col("holder.batch_no") == F.col("batch_no"), "repeated")
        .otherwise("already_shelved")
    )
    joined = sparse_join(claims, conflicts, _INTERVAL_KEY, "left")
    return joined.withColumn("outcome", outcome).drop("holder")
