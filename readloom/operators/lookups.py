"""Listings and single-user lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.operators.challenges import get_stored_completions
from readloom.operators.facts import filter_by_shelf

MAX_LISTED_BOOKCASES = 200


def list_challenges(challenges: DataFrame) -> DataFrame:
    """Return every challenge with its goal and end date, ordered by ID."""
    return challenges.select("challenge_id", "goal", "end_date").orderBy("challenge_id")


def user_read_books(
    shelf_entries: DataFrame, bookcases: DataFrame, user_id: int
) -> DataFrame:
    """Return the read-shelf entries in all of a user's bookcases, oldest first, null dates last.

    A join would shuffle every user's entries, so the user's bookcase IDs are collected and pushed
    down as a scan filter. Falls back to a semi join above ``MAX_LISTED_BOOKCASES`` bookcases.
    """
    require_positive(user_id=user_id)
    user_bookcases = bookcases.filter(F.col("user_id") == user_id).select("bookcase_id")
    bookcase_ids = [
        row.bookcase_id for row in user_bookcases.take(MAX_LISTED_BOOKCASES + 1)
    ]
    if len(bookcase_ids) <= MAX_LISTED_BOOKCASES:
        entries = shelf_entries.filter(F.col("bookcase_id").isin(bookcase_ids))
    else:
        entries = shelf_entries.join(user_bookcases, "bookcase_id", "left_semi")
    return filter_by_shelf(entries).orderBy(
        F.asc_nulls_last("added_on"), "isbn", "bookcase_id"
    )


def user_completions(enrollments: DataFrame, user_id: int) -> DataFrame:
    """Return a user's stored completions without recomputing them."""
    require_positive(user_id=user_id)
    return (
        get_stored_completions(enrollments)
        .filter(F.col("user_id") == user_id)
        .drop("user_id")
    )
