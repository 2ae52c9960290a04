"""Tests for MinHash grouping against a brute-force pairwise comparison. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from readloom.llm import jobs
from readloom.llm.minhash import (
    CirculantMinHash,
    required_bands,
    drop_near_duplicates,
    minhash_groups,
    shingle_sets,
)
from readloom.llm.set_links import count_pairwise_overlaps, build_similarity_links
from tests.llm.corpus import (
    create_documents_df,
    lower,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import create_df, collect_sorted_rows, sort_rows, work_done


def reference_shingles(text, shingle_size):
    words = split_words(lower(text))
    shingles = set(zip(*(words[offset:] for offset in range(shingle_size))))
    return shingles or {tuple(words)} - {()}


def label_connected_components(n_nodes, edges):
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def reference_cluster_labels(sets, threshold_pct):
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return label_connected_components(len(sets), edges)


def reference_duplicate_groups(rows, shingle_size, threshold_pct):
    sets = [reference_shingles(text, shingle_size) for _, text in rows]
    doc_ids_by_label = defaultdict(set)
    labels = reference_cluster_labels(sets, threshold_pct)
    for (doc_id, _), label in zip(rows, labels):
        doc_ids_by_label[label] |= {doc_id} - {None}
    canonical_ids = [min(doc_ids_by_label[label], default=None) for label in labels]
    return sort_rows(
        (doc_id, len(shingles), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingles, canonical_id in zip(rows, sets, canonical_ids)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé \n\0", "b" * 7, "b" * 31, "B" * 33])),
        min_size=1,
    ),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlaps(fragment_lists, shingle_size):
    texts = ["".join(fragments) for fragments in fragment_lists]
    hashed_sets = [
        set(shingles.tolist())
        for shingles in shingle_sets(pa.array(texts), shingle_size)
    ]
    reference_sets = [reference_shingles(text, shingle_size) for text in texts]
    assert [[len(a & b) for b in hashed_sets] for a in hashed_sets] == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]


def test_signature_holds_minimum_of_each_circular_shift():
    hasher = CirculantMinHash(40, cells=101)
    shingles = np.array([3, 50, 77, 205], np.uint64)
    initial_perm, circulant_perm = hasher.permutations
    assert sorted(initial_perm) == sorted(circulant_perm) == list(range(101))
    expected = [
        np.roll(circulant_perm, shift)[initial_perm[shingles % 101]].min()
        for shift in range(40)
    ]
    assert hasher.signature(shingles).tolist() == expected


def test_band_collision_rate_matches_independent_permutations():
    n_bands = required_bands(85, 8, 1e-6)
    rng = np.random.default_rng(1)
    hasher = CirculantMinHash(8 * n_bands)
    collision_counts = []
    for size in [40, 200, 1200] * 200:
        union = rng.integers(2**63, size=size).astype(np.uint64)
        n_exclusive = 3 * size // 40
        matches = hasher.signature(union[n_exclusive:]) == hasher.signature(
            union[:-n_exclusive]
        )
        collision_counts.append(matches.reshape(n_bands, 8).all(axis=1).sum())
    collision_prob = 0.85**8
    assert (
        (1 - collision_prob) ** n_bands <= 1e-6 < (1 - collision_prob) ** (n_bands - 1)
    )
    assert min(collision_counts) > 0 and np.mean(collision_counts) == pytest.approx(
        n_bands * collision_prob, rel=0.05
    )
    assert np.var(collision_counts) == pytest.approx(
        n_bands * collision_prob * (1 - collision_prob), rel=0.2
    )


def test_overlaps_count_rare_and_common_tokens():
    rng = random.Random(2)
    sets = [set(rng.sample(range(5000), rng.choice([0, 9, 4000]))) for _ in range(40)]
    overlaps = count_pairwise_overlaps(
        np.array([t for tokens in sets for t in tokens]), np.array(list(map(len, sets)))
    )
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        assert (overlaps[i, j], overlaps[j, i]) == (len(a & b), 0)


def generate_dense_cluster(shape):
    rng = random.Random(shape)

    def perturb(base, n_dropped, n_added, vocab_size=10**9):
        retained_tokens = rng.sample(sorted(base), len(base) - n_dropped)
        return {
            *retained_tokens,
            *(1000 + rng.randrange(vocab_size) for _ in range(n_added)),
        }

    if shape == "borderline":
        return [
            perturb(range(60), rng.randint(2, 4), rng.randint(2, 4)) for _ in range(200)
        ]
    if shape == "boilerplate":
        return [
            perturb(range(60), 0, rng.randint(4, 14), vocab_size=400)
            for _ in range(200)
        ]
    if shape == "chain":
        return [set(range(start, start + 50)) for start in rng.sample(range(700), 200)]
    bases = [range(80)] * 5 + [range(15, 95)] * 3 + [range(24, 104)]
    return [
        perturb(rng.choice(bases), rng.randint(0, 8), rng.randint(0, 5))
        for _ in range(200)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("shape", ["borderline", "boilerplate", "chain", "clusters"])
def test_links_preserve_connected_components_in_dense_cluster(spark, shape):
    sets = generate_dense_cluster(shape)
    rows = [(node, 0, sorted(tokens)) for node, tokens in enumerate(sets)]
    members_df = create_df(
        spark, "node BIGINT, family BIGINT, tokens ARRAY<BIGINT>", rows
    )
    expected = reference_cluster_labels(sets, 85)
    assert 1 < len(set(expected)) < len(sets)
    assert (
        label_connected_components(
            len(sets),
            collect_sorted_rows(
                build_similarity_links(members_df, 85, rows_per_block=12)
            ),
        )
        == expected
    )


@pytest.mark.side_by_side
def test_shuffle_scales_linearly_for_boilerplate_and_near_duplicates(spark):
    def measure_shuffle(n_sets):
        unique_tokens = F.sequence(
            F.col("id") * 100, F.col("id") * 100 + F.col("id") % 3 * 10
        )
        boilerplate_tokens = F.sequence(
            F.col("id") % 2 * 15 - 99, F.col("id") % 2 * 15 - 40
        )
        members_df = spark.range(n_sets).select(
            "id", F.lit(0), F.concat(boilerplate_tokens, unique_tokens)
        )
        with work_done(spark) as metrics:
            edges = collect_sorted_rows(
                build_similarity_links(
                    members_df.toDF("node", "family", "tokens"), 85, 8
                )
            )
        component_sizes = Counter(label_connected_components(n_sets, edges)).values()
        assert Counter(component_sizes) == {n_sets // 6: 2, 1: n_sets * 2 // 3}
        return metrics["shuffled"]

    assert measure_shuffle(6000) / 6000 == pytest.approx(
        measure_shuffle(600) / 600, rel=0.2
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("size", "percent", "rows_per_block"), [(3, 85, 16), (5, 80, 1024)]
)
def test_groups_match_brute_force_comparison(spark, size, percent, rows_per_block):
    rng = random.Random(3)
    base_texts = [generate_text(seed, 30 + 40 * seed) for seed in range(6)]
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randrange(7))
        for _ in range(240)
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (950, "ONE"),
        (951, "one two"),
        (952, "one\ttwo "),
    ]
    rows.append((953, dict(make_edge_case_rows())[906] + " and a little more"))
    actual_df = minhash_groups(
        create_documents_df(spark, rows), size, percent, rows_per_block=rows_per_block
    )
    assert collect_sorted_rows(actual_df) == reference_duplicate_groups(
        rows, size, percent
    )


@pytest.mark.side_by_side
def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 2))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    actual = collect_sorted_rows(
        minhash_groups(create_documents_df(spark, rows), 3, 85)
    )
    assert actual == [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 100, 3, True),
        (4, 84, 4, True),
    ]


@pytest.mark.side_by_side
def test_minhash_groups_handles_empty_input(spark):
    assert collect_sorted_rows(minhash_groups(create_documents_df(spark, []))) == []


@pytest.mark.side_by_side
def test_job_matches_reference_on_sample_documents(spark, medium_data):
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        jobs.minhash_near_duplicates(spark, medium_data)
    ) == reference_duplicate_groups(rows, 3, 85)


@pytest.mark.side_by_side
def test_drop_near_duplicates_evaluates_rows_with_same_id_independently(spark):
    text = generate_text(1, 200)
    near_duplicate = f"{generate_text(1, 200)} more"
    expected = [(1, text), (1, text), (2, generate_text(2, 50)), *make_edge_case_rows()]
    docs_df = create_documents_df(
        spark, [*expected, (2, near_duplicate), (3, text), (None, near_duplicate)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        expected
    )


@pytest.mark.side_by_side
def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
