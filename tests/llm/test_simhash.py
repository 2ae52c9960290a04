"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from readloom.llm import simhash
from readloom.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    build_fingerprint_links,
    simhash_groups,
)
from tests.llm.corpus import (
    create_documents_df,
    lower,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def reference_fingerprint(text, shingle_size=3):
    words = split_words(lower(text))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count):
    """Generate three dense clusters and one long chain of fingerprints to force oversized buckets."""
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = [rng.getrandbits(64)]
    for i in range(count):
        base = fingerprints[-1] if i < 40 else rng.choice(centres)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_is_independent_of_block_boundaries(size, monkeypatch):
    monkeypatch.setattr(simhash, "_TEXT_BLOCK_BYTES", 3)
    for text in [
        "",
        " \n",
        "A",
        "a  B",
        "É\u00a0x\x1cy z\x0bw ",
        "a b a b a b",
        generate_text(1, 50),
    ]:
        assert simhash.fingerprint(text.encode(), size) == reference_fingerprint(
            text, size
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 40])
def test_bit_sliced_distances_match_popcounts(radius):
    fingerprints = generate_clustered_fingerprints(300)
    fingerprints.insert(70, fingerprints[66])
    bucket_ends = np.repeat(
        [1, 64, 129, len(fingerprints)], [1, 63, 65, len(fingerprints) - 129]
    )
    actual = zip(
        *find_close_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius)
    )
    pairs = (
        (i, j) for i in range(len(fingerprints)) for j in range(i + 1, bucket_ends[i])
    )
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize(("radius", "max_bucket"), [(1, 5), (2, 20), (3, 1024)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, max_bucket
):
    fingerprints = generate_clustered_fingerprints(600)
    signed_df = create_df(
        spark, "fingerprint BIGINT", [(fp - (fp >> 63 << 64),) for fp in fingerprints]
    )
    edge_rows = build_fingerprint_links(signed_df, radius, max_bucket).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    assert edges and find_connected_components(
        fingerprints, edges
    ) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def generate_near_duplicates():
    rng, rows = random.Random(2), []
    for seed in range(6):
        words = generate_text(seed, 500).split()
        for _ in range(12):
            words[rng.randrange(500)] = "edited"
            rows.append((rng.randrange(800), " ".join(words)))
    return [*rows, *[(n, "The Same") for n in range(810, 850)], *make_edge_case_rows()]


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 2)
    )
    members = [
        [row for row, other_fp in zip(rows, fingerprints) if other_fp in components[fp]]
        for fp in fingerprints
    ]
    return fingerprints, members


@pytest.mark.side_by_side
def test_groups_match_brute_force_reference(spark):
    rows, expected = generate_near_duplicates(), []
    for row, fp, members in zip(rows, *reference_duplicate_groups(rows)):
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.append((row[0], fp - (fp >> 63 << 64), min_doc_id, len(members)))
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert_same_rows(
        collect_sorted_rows(simhash_groups(create_documents_df(spark, rows))), expected
    )


@pytest.mark.side_by_side
def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = generate_near_duplicates()
    expected = {
        min(g, key=lambda row: (row[0] is not None, row[0]))
        for g in reference_duplicate_groups(rows)[1]
    }
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_sorted_rows(deduplicated_df.select("doc_id", "text")), expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("operator", [simhash_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_sorted_rows(operator(create_documents_df(spark, []))) == []
