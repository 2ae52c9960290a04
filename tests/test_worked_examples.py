"""Tests for challenge metrics, audits and repairs against hand-computed results."""

from __future__ import annotations

import pytest
from readloom.operators import repairs
from readloom.plans import catalog, challenges, maintenance, reports
from readloom.sources.schemas import TABLES
from tests.support import collect_sorted_rows, write_tables
from tests.test_ledger import (
    READ,
    SCENARIO_CHANGES,
    make_change,
    january,
    write_small_platform,
)

pytestmark = pytest.mark.side_by_side


def write_platform(data_dir, **tables):
    return write_tables(data_dir, **{**dict.fromkeys(TABLES, []), **tables})


def make_author(user_id, name, *isbns):
    return user_id, name, None, True, "BR", list(isbns)


@pytest.fixture(scope="module")
def contest(tmp_path_factory):
    """Write a dataset with a two-book challenge running from 1 to 20 January.

    In that period, user 1 reads three books, user 2 reads one book twice, and user 3 reads none.
    """
    return write_platform(
        tmp_path_factory.mktemp("contest"),
        bookcases=[(1, 1), (2, 2), (3, 2)],
        challenges=[(9, 2, january(20)), (10, 1, january(20))],
        enrollments=[
            (9, 1, january(1), None),
            (9, 2, january(1), 2),
            (9, 3, january(1), None),
        ],
        shelf_entries=[
            *(
                (1, isbn, READ, january(day))
                for isbn, day in zip("ABCD", (1, 5, 20, 21))
            ),
            *((bookcase, "A", READ, january(bookcase)) for bookcase in (2, 3)),
        ],
    )


def test_multi_genre_authors_includes_author_of_one_book_with_two_genres(
    spark, tmp_path
):
    data_dir = write_platform(
        tmp_path,
        books=[("A", "", ["x", "y"]), ("B", "", ["x", "x", None]), ("C", "", ["x"])],
        users=[
            make_author(1, "Ana", "A"),
            make_author(2, "Bia", "B", "C", "Z"),
            make_author(3, "Ana", "A", "B"),
        ],
    )
    assert (
        collect_sorted_rows(reports.multi_genre_authors(spark, data_dir))
        == [("Ana", "BR", 2)] * 2
    )


def test_author_reach_counts_distinct_readers_and_followers(spark, tmp_path):
    data_dir = write_platform(
        tmp_path,
        users=[make_author(1, "Ana", "A", "B", "B"), make_author(2, "Bia")],
        bookcases=[(1, 5), (2, 5), (3, 6), (4, None), (5, 7)],
        shelf_entries=[*zip(range(1, 5), "ABBA", [READ] * 4), (5, "A", "Lendo")],
        follows=[(5, 1), (5, 1), (7, 1), (8, 1)],
    )
    assert collect_sorted_rows(catalog.author_reach(spark, data_dir)) == [
        (1, 2, 2, 3, 1),
        (2, 0, 0, 0, 0),
    ]


def test_completion_drift_detects_missing_and_unearned_completions(spark, contest):
    result = collect_sorted_rows(challenges.completion_drift(spark, contest))
    assert result == [(9, 1, None, 3, "missing"), (9, 2, 2, 1, "unearned")]


def test_challenge_finish_date_is_date_goal_was_reached(spark, contest):
    assert collect_sorted_rows(challenges.challenge_finish_dates(spark, contest)) == [
        (9, 1, january(5), 4)
    ]


def test_challenge_funnel_includes_users_with_no_books_read(spark, contest):
    result = collect_sorted_rows(challenges.challenge_funnel(spark, contest))
    assert result == [
        (9, 3, 2, 1, pytest.approx((3 + 1 + 0) / 2 / 3)),
        (10, 0, 0, 0, None),
    ]


def test_challenge_pace_expects_half_of_goal_at_midpoint(spark, contest):
    result = collect_sorted_rows(challenges.challenge_pace(spark, contest, january(10)))
    assert result == [
        (9, 1, 2, 1, "done"),
        (9, 2, 1, 1, "on_track"),
        (9, 3, 0, 1, "behind"),
    ]


def test_completion_history_includes_previous_count(spark, tmp_path):
    result = maintenance.completion_history(
        spark, write_small_platform(tmp_path, SCENARIO_CHANGES, recorded=7)
    )
    assert collect_sorted_rows(result) == [
        (9, 1, 5, 2, 7),
        (9, 1, 6, 3, 2),
        (9, 1, 8, 2, 3),
    ]


def test_ignored_changes_report_first_matching_reason(spark, tmp_path):
    keys = [
        (8, "", READ),
        (8, "Z", READ),
        (1, "Z", READ),
        (3, "A", READ),
        *[(1, "A", READ)] * 2,
    ]
    feed = [
        make_change(change_id, key, None, batch=1)
        for change_id, key in enumerate(keys, start=1)
    ]
    result = collect_sorted_rows(
        maintenance.ignored_shelf_changes(spark, write_small_platform(tmp_path, feed))
    )
    assert {change_id: reason for change_id, _, reason in result} == {
        1: "empty_isbn",
        2: "unknown_bookcase",
        3: "unknown_book",
        4: "already_shelved",
        6: "repeated",
    }


def write_platform_with_orphans(data_dir):
    """Write a dataset missing user 2 and book Z.

    The orphaned records include a bookcase, a poll, and the poll's option and vote.
    """
    return write_platform(
        data_dir,
        users=[make_author(1, "Ana", "A", "Z")],
        books=[("A",)],
        bookcases=[(1, 1), (2, 2), (3, None)],
        shelf_entries=[(1, "A", READ), (2, "A", READ), (2, "Z", READ), (3, "A", READ)],
        posts=[(5, 2, "poll")],
        poll_votes=[(50, 5, 1)],
    )
