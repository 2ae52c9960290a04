"""Tests for the genetic bin packing algorithm and lossless sequence packing."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readloom.llm import jobs
from readloom.llm import packing as packing_module
from readloom.llm.genetic_packing import Island
from readloom.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.corpus import (
    crc32,
    create_documents_df,
    make_edge_case_rows,
    plain_ids,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def find_min_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = [
        (*bin_loads[:n], load + first, *bin_loads[n + 1 :])
        for n, load in enumerate((*bin_loads, 0))
    ]
    return min(
        find_min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_small_inputs_are_packed_optimally_and_lower_bound_holds(lengths):
    island = Island(np.array(lengths), 20, seed=[1])
    best_packing = island.evolve(island.founders(4), 4, children=100)[0]
    assert np.bincount(best_packing, lengths).max() <= 20
    assert (
        island.lower_bound()
        <= find_min_bin_count(lengths, 20)
        == island.cost(best_packing)[0]
    )


def test_offspring_are_valid_packings_and_improve_on_best_fit():
    lengths = np.random.default_rng(1).integers(200, 500, 240)
    island = Island(lengths, 1000, seed=[1])
    initial_population = island.founders(4)
    for _ in range(50):
        bin_loads = np.bincount(
            island.crossover(initial_population[0], initial_population[1]), lengths
        )
        assert (
            0 < bin_loads.min()
            and bin_loads.max() <= 1000
            and bin_loads.sum() == lengths.sum()
        )
    best_cost = island.cost(island.evolve(initial_population, 4, children=400)[0])
    assert (
        best_cost < min(map(island.cost, initial_population))
        and best_cost[0] < island.cost(initial_population[0])[0]
    )


@pytest.mark.side_by_side
def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = (
        [(n, generate_text(n, n)) for n in range(120)]
        + [(200, "a" + " a" * 126)]
        + make_edge_case_rows()
    )
    assert len(plain_ids(rows[120][1])) + 1 == 128
    expected = []
    for doc_id, text in rows:
        token_ids = [*plain_ids(text), 2]
        boundaries = [0, *reversed(range(len(token_ids), 0, -128))]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    crc32(token_ids[start:end]),
                    token_ids[start:end],
                )
            )
    packed_df = pack_pieces(
        split_into_pieces(create_documents_df(spark, rows), 128, 2),
        128,
        EvolutionConfig(pool_size=50),
    )
    actual = packed_df.collect()
    assert_same_rows([tuple(row[:6]) for row in actual], expected)
    assert (
        validate_and_count_sequences(actual, 128)
        <= sum(row[3] for row in expected) / 128 + 8
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[r.sequence_id][r.offset : r.offset + r.length] == r.token_ids
        for r in actual
    )


@pytest.mark.side_by_side
def test_packing_is_independent_of_partitioning_and_replaces_conflicting_columns(spark):
    rng = random.Random(2)
    rows = [
        (n, 30 if n % 3 == 0 else rng.randint(20, 50), "old", "kept")
        for n in range(300)
    ]
    pieces_df = create_df(
        spark, "doc_id BIGINT, length INT, offset STRING, rank STRING", rows
    )
    baseline_df, repartitioned_df = (
        pack_pieces(pieces_df.repartition(n), 100, EvolutionConfig(pool_size=120))
        for n in (1, 5)
    )
    assert baseline_df.columns == ["doc_id", "length", "rank", "sequence_id", "offset"]
    assert (
        collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)
        and validate_and_count_sequences(baseline_df.collect(), 100) < 110
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("length", [0, 11, None])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(create_df(spark, "length INT", [(5,), (length,)]), 10)


@pytest.mark.side_by_side
def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            pack_pieces(split_into_pieces(create_documents_df(spark, []), 8, 2), 8)
        )
        == []
    )


@pytest.mark.side_by_side
def test_job_padding_overhead_is_below_one_percent(spark, medium_data):
    packed_rows = jobs.sequence_packing(spark, medium_data).collect()
    assert (
        validate_and_count_sequences(packed_rows, 1024)
        < 1.01 * sum(row.length for row in packed_rows) / 1024
    )


@pytest.mark.parametrize(("island", "neighbour"), [(0, 1), (2, 0)])
def test_best_packing_migrates_into_neighbouring_island_population(island, neighbour):
    lengths = [2, 3, 4, 6, 7, 8]
    config = EvolutionConfig(islands=3, population=2, children=0)
    best_packing = [0, 1, 2, 2, 1, 0]
    worst_packing = [0, 1, 2, 3, 4, 5]

    def run_epoch(island_id, packings):
        rows = [
            dict(pool=0, island=island_id, lengths=lengths, packing=packing)
            for packing in packings
        ]
        return packing_module._make_epoch_runner(1, 10, config)(
            pa.Table.from_pylist(rows)
        ).to_pylist()

    (migrant,) = [
        row
        for row in run_epoch(island, [worst_packing, best_packing])
        if row["island"] != island
    ]
    assert (migrant["island"], migrant["packing"]) == (neighbour, best_packing)
    assert min(row["bins"] for row in run_epoch(neighbour, [worst_packing])) == 6
    assert (
        min(
            row["bins"]
            for row in run_epoch(neighbour, [worst_packing, migrant["packing"]])
        )
        == 3
    )
