"""Test reading cascades with long chains, ties and high-degree users."""

from __future__ import annotations

from datetime import date

import pytest

from readloom.operators.cascades import build_reading_cascades
from tests.support import create_df, collect_sorted_rows, work_done

pytestmark = pytest.mark.side_by_side


def collect_cascades(spark, readings, follows):
    dated_readings = [
        (isbn, user, date.fromordinal(738_000 + day)) for isbn, user, day in readings
    ]
    readings_df = create_df(
        spark, "isbn STRING, user_id BIGINT, added_on DATE", dated_readings
    )
    return collect_sorted_rows(
        build_reading_cascades(readings_df, create_df(spark, "follows", follows)).drop(
            "read_on"
        )
    )


def test_source_is_latest_prior_reader_with_ties_broken_by_smallest_id(spark):
    readings = [
        ("A", 1, 0),
        ("A", 2, 1),
        ("A", 3, 1),
        ("A", 4, 2),
        ("A", 5, 2),
        ("A", 1, 1),
    ]
    follows = [(4, 1), (4, 3), (4, 2), (4, 2), (4, 4), (4, 5), (2, 1), (2, 3), (1, 4)]
    assert collect_cascades(spark, readings, follows) == [
        ("A", 1, None, 1, 0, 3),
        ("A", 2, 1, 1, 1, 3),
        ("A", 3, None, 3, 0, 1),
        ("A", 4, 2, 1, 2, 3),
        ("A", 5, None, 5, 0, 1),
    ]


def test_long_chain_runs_few_jobs(spark):
    with work_done(spark) as metrics:
        actual = collect_cascades(
            spark, [("A", n, n) for n in range(700)], [(n + 1, n) for n in range(699)]
        )
    assert actual == [("A", n, n - 1 if n else None, 0, n, 700) for n in range(700)]
    assert metrics["jobs"] < 80


def test_high_degree_user_readings_are_not_replicated_per_follower(spark):
    followers = range(1, 3001)
    readings = [(str(n), 0, 0) for n in followers] + [
        ("1", user, 1) for user in followers
    ]
    with work_done(spark) as metrics:
        actual = collect_cascades(
            spark,
            readings,
            [(user, 0) for user in followers] + [(0, user) for user in followers],
        )
    assert actual[:2] == [("1", 0, None, 0, 0, 3001), ("1", 1, 0, 0, 1, 3001)]
    assert metrics["shuffled"] < 100_000
