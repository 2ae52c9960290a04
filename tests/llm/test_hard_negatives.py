"""Tests for hard negative mining against a brute-force reference implementation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from readloom.llm import jobs, sql
from readloom.llm.hard_negatives import mine_hard_negatives, quantise
from readloom.llm.length_buckets import (
    HIGHEST,
    LOWEST,
    Bucket,
    Vectors,
    top_k_in_windows,
    feasible_range,
    build_length_buckets,
)
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
CONFLICTING_COLUMNS = (
    "vector is_anchor pool tag shard block low high place score rank window".split()
)


def create_embeddings_df(spark, rows):
    df = create_df(spark, EMBEDDINGS_SCHEMA, rows).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def reference_triples(rows, anchor_interval):
    valid_rows = {}
    for vec_id, values, label in rows:
        if None not in (vec_id, values, label) and None not in values:
            if all(map(math.isfinite, values)):
                row = (label, [math.floor(256 * x) for x in values])
                valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triples = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_interval == 0):
        anchor_label, anchor_vector = valid_rows[anchor]
        scores = {
            n: sum(a * b for a, b in zip(anchor_vector, vector))
            for n, (_, vector) in valid_rows.items()
        }
        ranked = sorted(valid_rows.keys() - {anchor}, key=lambda n: (-scores[n], n))
        negatives = [n for n in ranked if valid_rows[n][0] != anchor_label]
        for p in [n for n in ranked if valid_rows[n][0] == anchor_label][:5]:
            hard_negatives = [
                n
                for n in negatives
                if 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]
            ]
            triples += [
                (anchor, p, r, n, scores[p], scores[n])
                for r, n in enumerate(hard_negatives[:10], 1)
            ]
    return sorted(triples)


def make_vectors(values):
    return Vectors(
        np.arange(len(values)), np.arange(len(values)), np.asarray(values, np.int64)
    )


def test_feasible_range_contains_all_directions_within_cosine_threshold():
    directions = make_vectors(
        np.random.default_rng(1).integers(-9, 10, (300, 3))
    ).directions()
    low, high = feasible_range(
        directions[:, None], (directions @ directions.T)[..., None]
    )
    assert ((low <= directions) & (directions <= high)).all()
    assert feasible_range(np.array(0.6), np.array(0.8)) == pytest.approx(
        (0, 0.96), abs=1e-5
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 2])
def test_pruning_skips_most_rows_and_preserves_top_k(monkeypatch, spread_of_lengths):
    rng = np.random.default_rng(2)
    candidate_counts = []
    original_verify = Bucket.verify
    directions = make_vectors(rng.normal(0, 1000, (20_000, 6))).directions()
    vectors = make_vectors(
        1000 * directions * rng.lognormal(0, spread_of_lengths, (20_000, 1))
    )
    queries = vectors.take(slice(50))
    bounds = np.full((50, 1), HIGHEST)

    def verify_spy(bucket, query_batch, candidates):
        candidate_counts.append(candidates.sum())
        return original_verify(bucket, query_batch, candidates)

    monkeypatch.setattr(Bucket, "verify", verify_spy)
    *_, neighbour_ids, _ = top_k_in_windows(
        build_length_buckets(vectors), queries, -bounds, bounds, 5
    )
    scores = queries.values @ vectors.values.T
    np.fill_diagonal(scores, LOWEST)
    assert (
        neighbour_ids.reshape(50, 5)
        == np.argsort(-scores, axis=1, kind="stable")[:, :5]
    ).all()
    assert sum(candidate_counts) < scores.size / 4


def test_large_scores_are_exact_and_overflow_raises():
    def search(magnitude):
        vectors = make_vectors(
            [[magnitude + 1, 1], [magnitude + 3, 2], [magnitude + 3, 1]]
        )
        bounds = np.array([[HIGHEST]])
        return top_k_in_windows(
            build_length_buckets(vectors), vectors.take(slice(1)), -bounds, bounds, 2
        )[-1]

    assert search(2**30).tolist() == [
        (2**30 + 1) * (2**30 + 3) + extra for extra in (2, 1)
    ]
    with pytest.raises(ValueError, match="overflow"):
        search(2**32)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("width", "values_per_task"),
    [(2, 150), (5, 1000), (48, 10**6)],
    ids=["ties", "tiles", "wide"],
)
def test_triples_match_brute_force_search(spark, width, values_per_task):
    rng = random.Random(width)

    def generate_vector():
        scale = rng.choice([0.01, 0.02, 0.02, 1, 30])
        return [rng.gauss(0, scale) for _ in range(width)]

    hot_vector = generate_vector()
    rows = [
        (n, hot_vector if n % 3 == 0 else generate_vector(), min(n % 7, 4))
        for n in range(-50, 550)
    ]
    rows += [
        (1000, None, 1),
        (1010, generate_vector(), None),
        (1020, [None, *hot_vector[1:]], 1),
        (1030, [math.nan, *hot_vector[1:]], 1),
        (1040, [-math.inf, *hot_vector[1:]], 1),
        (1050, [0.0] * width, 1),
        (1060, [], 2),
        (1070, hot_vector[:1], 2),
        (1080, [*hot_vector, 9.0], 3),
        (1090, generate_vector(), 77),
        (1100, hot_vector, 88),
        (1110, [-x for x in hot_vector], 88),
        (None, hot_vector, 1),
        *[(1120, hot_vector, 2)] * 2,
        (1120, generate_vector(), 1),
    ]
    quantised_df = quantise(create_embeddings_df(spark, rows))
    is_anchor = F.col("vec_id") % 10 == 0
    actual_df = mine_hard_negatives(
        quantised_df, is_anchor, values_per_task=values_per_task
    )
    expected = reference_triples(rows, 10)
    assert len(expected) > 1000 and collect_sorted_rows(actual_df) == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1), (2, [1.0], 1)]], ids=["no rows", "no anchor"]
)
def test_input_without_anchors_returns_no_rows(spark, rows):
    assert (
        collect_sorted_rows(jobs.training_triples(create_embeddings_df(spark, rows)))
        == []
    )


@pytest.mark.side_by_side
def test_job_matches_reference_sql(spark, medium_data):
    actual_df = jobs.hard_negatives(spark, medium_data)
    assert_matches_sql(actual_df, sql.get_statement("hard_negatives"), medium_data)
    assert "NestedLoop" not in actual_df._jdf.queryExecution().executedPlan().toString()
