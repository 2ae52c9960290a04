"""Test that exact book co-occurrence counting does not shuffle one row per pair."""

from __future__ import annotations

import random

import pytest

from readloom.algorithms.nearest import find_nearest_items
from tests.support import create_df, collect_sorted_rows, work_done

pytestmark = pytest.mark.side_by_side

PAIR_COUNT = 100 * 150 * 149 // 2


def create_varied_shelves_df(spark, schema):
    rng = random.Random(3)
    rows = [
        (user, f"b{n}") for user in range(100) for n in rng.sample(range(3000), 150)
    ]
    return create_df(spark, schema, rows)


def test_nearest_items_shuffle_far_fewer_rows_than_pair_count(spark):
    with work_done(spark) as metrics:
        actual = collect_sorted_rows(
            find_nearest_items(
                create_varied_shelves_df(spark, "basket BIGINT, item STRING"), 3, 10
            )
        )
    assert actual and metrics["shuffled"] < PAIR_COUNT / 2
