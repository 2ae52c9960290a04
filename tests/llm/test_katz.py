"""Tests for the sharded Katz backoff model against an in-memory reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache
from statistics import linear_regression

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from readloom.llm import jobs
from readloom.llm.katz import (
    KatzModel,
    fit_and_score,
    fit_katz_model,
    good_turing_discounts,
)
from readloom.llm.packets import (
    ShardRouter,
    count_by_key,
    find_key_indices,
    pack,
    unpack,
)
from tests.llm.corpus import (
    create_documents_df,
    lower,
    make_edge_case_rows,
    split_words,
)
from tests.support import collect_sorted_rows, sort_rows

UINT64_STRATEGY = st.integers(0, 2**64 - 1) | st.integers(0, 3)
PAIRS_STRATEGY = st.lists(st.tuples(UINT64_STRATEGY, UINT64_STRATEGY))


def extract_ngrams(text, order):
    tokens = [" begin"] * (order - 1) + split_words(lower(text)) + [" end"]
    return list(zip(*(tokens[offset:] for offset in range(order))))


def reference_discounts(counts_of_counts):
    """Compute Katz discounts from counts of counts, falling back to a log-log fit, then to 0.5."""
    points = [
        (math.log(r), math.log(counts_of_counts[r]))
        for r in range(1, 7)
        if counts_of_counts[r]
    ]
    slope = linear_regression(*zip(*points)).slope if len(points) > 1 else 0
    for n in (counts_of_counts, {r: r**slope for r in range(1, 7)}):
        if all(n[r] for r in range(1, 7)) and (cutoff_ratio := 6 * n[6] / n[1]) < 1:
            adjusted_counts = {
                r: ((r + 1) * n[r + 1] / n[r] - r * cutoff_ratio) / (1 - cutoff_ratio)
                for r in range(1, 6)
            }
            if all(0 < count < r for r, count in adjusted_counts.items()):
                return {r: r - count for r, count in adjusted_counts.items()}
    return dict.fromkeys(range(1, 6), 0.5)


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram, count in Counter(
            g for text in texts for g in extract_ngrams(text, order)
        ).items():
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += count
        counts_of_counts = [Counter() for _ in range(order)]
        for history, word_counts in self.followers.items():
            counts_of_counts[len(history)].update(word_counts.values())
        self.withheld = [reference_discounts(counts) for counts in counts_of_counts]
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def _seen(self, history):
        counts = self.followers[history]
        discounts = self.withheld[len(history)]
        total = counts.total() + (
            not any(count in discounts for count in counts.values())
        )
        return {
            word: (count - discounts.get(count, 0)) / total
            for word, count in counts.items()
        }

    def _weight(self, history):
        lower_order_mass = (
            sum(self.probability(history[1:], w) for w in self.seen(history))
            if history
            else 0
        )
        return (1 - sum(self.seen(history).values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def row(self, text):
        ngrams = extract_ngrams(text, self.order)
        counts = self.followers[()]
        smoothed_total = counts.total() + len(counts) + 1
        return (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            sum(
                math.log10((counts[ngram[-1]] + 1) / smoothed_total) for ngram in ngrams
            ),
            sum(
                math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
            ),
        )


def generate_zipf_rows(seed, n_rows):
    rng = random.Random(seed)
    texts = [
        [f"W{int(rng.paretovariate(0.6))}" for _ in range(n % 50)]
        for n in range(n_rows)
    ]
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


def pairs_to_array(pairs):
    return np.array(pairs, np.uint64).reshape(-1, 2).T


@settings(max_examples=100, deadline=None, derandomize=True)
@given(PAIRS_STRATEGY, PAIRS_STRATEGY)
def test_pack_count_and_lookup_handle_arbitrary_uint64_keys(first, second):
    rows = pairs_to_array(first + second)
    known_keys = sorted(set(first))
    assert (
        unpack(pack(pairs_to_array(first)), pack(pairs_to_array(second))).tolist()
        == rows.tolist()
    )
    expected_counts = sorted(Counter(first + second).items())
    assert count_by_key(rows).T.tolist() == [
        [*pair, count] for pair, count in expected_counts
    ]
    expected_indices = [
        known_keys.index(pair) if pair in known_keys else -1 for pair in first + second
    ]
    assert (
        find_key_indices(pairs_to_array(known_keys), rows).tolist() == expected_indices
    )


def test_bytes_per_ngram_stay_nearly_constant_as_shard_count_grows():
    def measure_bytes_per_row(n_shards):
        rng = np.random.default_rng(1)
        words = np.minimum(rng.zipf(1.1, (3, 500_000)), 10**7)
        rows = np.vstack([rng.integers(n_shards, size=500_000), words]).astype(
            np.uint64
        )
        packets = ShardRouter(n_shards).packets(rows, sender=5)
        assert len(packets) <= 256
        return packets.nbytes / 500_000

    assert (
        measure_bytes_per_row(10_000_000) < measure_bytes_per_row(20) + 3
    ), "the shard's own number takes two"


def test_good_turing_discounted_mass_equals_singleton_count():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40}
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.24) / (1 - 0.24))
    discounted_mass = sum(
        counts_of_counts[count] * discounts[count] for count in range(1, 6)
    )
    assert discounted_mass == pytest.approx(1000)
    noisy_counts = Counter({**counts_of_counts, 5: 95})
    assert good_turing_discounts(noisy_counts)[1:] == pytest.approx(
        [*reference_discounts(noisy_counts).values()]
    )
    assert 0.5 not in good_turing_discounts(noisy_counts)
    assert good_turing_discounts({2: 9}) == [0, 0.5, 0.5, 0.5, 0.5, 0.5]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("order", "fan_out"), [(1, 256), (2, 256), (3, 256), (4, 3)])
def test_scores_match_reference_model(spark, tmp_path, order, fan_out):
    train_rows = (
        generate_zipf_rows(1, 300)
        + [(7, "always the same")] * 9
        + make_edge_case_rows()[:5]
    )
    eval_rows = (
        train_rows[:20]
        + generate_zipf_rows(2, 60)
        + [(8, "ALWAYS new the same")]
        + make_edge_case_rows()
    )
    fit_katz_model(
        create_documents_df(spark, train_rows), order, str(tmp_path), 600, fan_out
    )
    loaded_model = KatzModel(spark, str(tmp_path))
    actual = collect_sorted_rows(
        loaded_model.score(create_documents_df(spark, eval_rows), tokens_per_block=150)
    )
    reference_model = ReferenceKatzModel([text for _, text in train_rows], order)
    expected = sort_rows(
        (doc_id, *reference_model.row(text)) for doc_id, text in eval_rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-5) for row in expected
    ]


@pytest.mark.side_by_side
def test_fit_and_score_trains_only_on_selected_rows(spark):
    rows = (
        generate_zipf_rows(5, 200)
        + make_edge_case_rows()[:5]
        + make_edge_case_rows()[6:]
    )
    _, scores_df = fit_and_score(
        create_documents_df(spark, rows), F.col("doc_id") % 3 == 1, 3, None, 100
    )
    reference_model = ReferenceKatzModel(
        [text for n, text in rows if n and n > 0 and n % 3 == 1], 3
    )
    expected = sort_rows((doc_id, *reference_model.row(text)) for doc_id, text in rows)
    actual = collect_sorted_rows(scores_df)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-5) for row in expected
    ]


@pytest.mark.side_by_side
def test_conditional_probabilities_sum_to_one(spark, tmp_path):
    rows = generate_zipf_rows(3, 60) + [(0, "a b")] * 9
    model = fit_katz_model(create_documents_df(spark, rows), 3, str(tmp_path))
    counts_by_order = {
        n: {tuple(row[0]): row[1] for row in model.counts(n).collect()}
        for n in (1, 2, 3)
    }
    for n, counts in counts_by_order.items():
        expected_counts = Counter(
            ngram for _, text in rows for ngram in extract_ngrams(text, n)
        )
        assert sorted(counts.values()) == sorted(expected_counts.values())
    assert spark.read.parquet(str(tmp_path / "hot3")).count() > 0

    words = [word for (word,) in counts_by_order[1]] + [0]
    histories = {ngram[:2] for ngram in counts_by_order[3]} | {(0, words[0]), (0, 0)}
    ngrams = np.array(
        [(*history, word) for history in histories for word in words], np.uint64
    ).T
    probabilities = model.estimates.of_words(
        np.array([*counts_by_order[1].values(), 0] * len(histories))
    )
    for n in (2, 3):
        layers, hash_fn, lookup_fn = model._table(n)
        parts = defaultdict(list)
        lookup_results = np.empty((3, ngrams.shape[1]), np.uint64)
        for row in (row for layer in layers for row in layer.collect()):
            parts[row.block] += row.parts
        shard_ids = hash_fn(ngrams[-n:]) % model.estimates.shards
        for shard in set(shard_ids.tolist()):
            lookup_results[:, shard_ids == shard] = lookup_fn(
                parts[shard], ngrams[-n:, shard_ids == shard]
            )
        probabilities = model.estimates.factors(n, lookup_results) * np.where(
            lookup_results[0] > 0, 1, probabilities
        )
    assert probabilities.min() > 0
    assert probabilities.reshape(len(histories), -1).sum(axis=1) == pytest.approx(
        1, abs=1e-12
    )


@pytest.mark.side_by_side
def test_model_trained_on_empty_corpus_returns_zero_scores(spark):
    model = fit_katz_model(create_documents_df(spark, []), 2)
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, [(1, "a b")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert collect_sorted_rows(model.score(create_documents_df(spark, []))) == []


@pytest.mark.side_by_side
def test_held_out_log_likelihood_exceeds_baseline(spark, medium_data):
    rows = jobs.katz_scores(spark, medium_data).collect()
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.side_by_side
def test_job_scores_with_trigram_context(spark, tmp_path):
    # The last text has bigrams as frequent as those in the other texts, but a rare trigram.
    texts = ["a x b", "c x d"] * 35 + ["a x d"]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = jobs.katz_scores(spark, str(tmp_path)).collect()
    scores = {texts[row.doc_id]: row.score for row in rows}
    assert scores["a x d"] < min(scores["a x b"], scores["c x d"]) - 1
