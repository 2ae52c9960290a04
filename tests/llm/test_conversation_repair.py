"""Test conversation repair against a row-by-row reference. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from readloom.llm import jobs, repair_grammar
from readloom.llm.conversation_repair import repair_conversations
from readloom.llm.digests import joined_sha256
from readloom.llm.repair_grammar import (
    START,
    EditCosts,
    find_min_cost_repair,
    re_pair_compress,
    build_transfer_matrices,
    flatten_rope,
)
from tests.llm.corpus import read_sample_rows
from tests.llm.plain_repair import cheapest_repair, build_digest_row
from tests.support import create_df, collect_sorted_rows, sort_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
CONFLICTING_COLUMNS = "conversation part fault number ending first position rows steps key cost audit".split()
ROLES_BY_CODE = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def turns(spark, rows):
    df = create_df(spark, TURNS_SCHEMA, rows).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def expected_digests(rows):
    rows_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(row)
    return sort_rows(
        (conv_id, *build_digest_row(conv_rows))
        for conv_id, conv_rows in rows_by_conv.items()
    )


def generate_conversation_rows(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    endings = [".", "!", "? \n"] * 3 + ["", ". "]
    return [
        (
            conv_id,
            rng.choice([turn] * 12 + [turn + 3, -turn, None]),
            rng.choice(roles),
            rng.choice(
                [f"say {rng.randrange(max_turns)}{rng.choice(endings)}"] * 9
                + [" ", None]
            ),
        )
        for conv_id in range(num_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]


def reference_repair(sequence, costs):
    rows = [(0, ROLES_BY_CODE[code.lower()], "") for code in sequence]
    faults = [
        "blank" if c == "x" else "truncated" if c.isupper() else None for c in sequence
    ]
    return cheapest_repair(rows, faults, costs)[:2]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.text("uax", max_size=40)))
def test_re_pair_compression_is_lossless_with_no_repeated_pairs(sequences):
    rules, compressed = re_pair_compress(sequences)

    def expand(symbols):
        return "".join(s if isinstance(s, str) else expand(rules[s]) for s in symbols)

    assert [expand(symbols) for symbols in compressed] == sequences
    assert set(
        Counter(pair for symbols in compressed for pair in pairwise(symbols)).values()
    ) <= {1}


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(5, 2, 1, 7)]
)
def test_short_sequence_repair_minimizes_cost_and_breaks_ties_by_audit(costs):
    rng = random.Random(1)
    sequences = [
        "".join(codes) for n in (1, 2, 3) for codes in product("suaoSUAOx", repeat=n)
    ]
    sequences += ["".join(rng.choices("uauauasoUAx", k=n % 40 + 4)) for n in range(150)]
    for sequence, matrix in build_transfer_matrices(sequences, costs).items():
        cost, rope = find_min_cost_repair(matrix, START, None, costs)
        assert (cost, flatten_rope(rope)) == reference_repair(sequence, costs), sequence


def test_rule_matrices_are_reused_across_conversations(monkeypatch):
    calls = []
    original_product = repair_grammar.product
    monkeypatch.setattr(
        repair_grammar,
        "product",
        lambda *args: calls.append(1) or original_product(*args),
    )
    sequences = ["s" + "ua" * n + "x" + "ua" * 500 for n in range(200)]
    assert len(build_transfer_matrices(sequences, EditCosts())) == 200
    assert len(calls) < sum(map(len, sequences)) / 200


@pytest.mark.side_by_side
def test_repair_returns_expected_report_turns_and_edits(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (2, "user", " "),
        (4, "user", "And then"),
        (5, "tool", "Done."),
        (6, "tool", "Done."),
    ]
    repair = repair_conversations(turns(spark, [(7, *row) for row in rows]))
    assert collect_sorted_rows(repair.report()) == [(7, 1, 1, 1, 1, 4, 17, "KIKDKRD")]
    assert [row[2:] for row in collect_sorted_rows(repair.turns())] == [
        ("system", "Be brief."),
        ("user", ""),
        ("assistant", "Hello!"),
        ("user", "And then"),
        ("assistant", "Done."),
    ]
    assert [row[2:] for row in collect_sorted_rows(repair.edits())][-3:] == [
        ("K", 4, "user", "truncated", "user"),
        ("R", 5, "tool", None, "assistant"),
        ("D", 6, "tool", "duplicate", None),
    ]


@pytest.mark.side_by_side
def test_edge_case_repairs_match_reference(spark):
    long_text = "word " * 400_000 + "end."
    rows = generate_conversation_rows(2, 150, 12) + [
        *[(900, 0, "user", "Again.")] * 5,
        (901, None, None, None),
        (902, 0, "user", long_text),
        (902, 1, "assistant", long_text),
        (902, 2, "assistant", long_text),
        (902, 3, "assistant", "A" + long_text),
        (None, 0, "user", "Whose?"),
        (None, 2**62, "assistant", "Ours 😀"),
    ]
    turns_df = turns(spark, rows)
    assert collect_sorted_rows(
        jobs.repair_digests(turns_df, turns_df)
    ) == expected_digests(rows)


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows_per_part", [4, 25])
def test_multipart_repair_matches_full_conversation_repair(spark, rows_per_part):
    rows = generate_conversation_rows(3, 25, 60) + [
        (None, n, "user", f"Line {n}.") for n in range(70)
    ]
    repair = repair_conversations(turns(spark, rows), rows_per_part=rows_per_part)
    assert repair.parts.agg(F.max(F.size("rows"))).first()[0] == rows_per_part
    lines_by_conv = defaultdict(list)
    for conv_id, _, role, text in collect_sorted_rows(repair.turns()):
        lines_by_conv[conv_id].append(f"{role}:{text}")
    assert expected_digests(rows) == [
        (*row, sha256("\n".join(lines_by_conv[row[0]]).encode()).hexdigest())
        for row in collect_sorted_rows(repair.report())
    ]


@pytest.mark.side_by_side
def test_reports_conversation_with_no_turns(spark):
    empty_df = turns(spark, [])
    actual_df = jobs.repair_digests(empty_df, turns(spark, [(4,), (4,)]))
    assert collect_sorted_rows(actual_df) == [
        (4, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    ]


@pytest.mark.side_by_side
def test_checksum_accumulates_across_batches(spark):
    chunks_df = spark.range(25_000).selectExpr(
        "id % 2 AS key", "-id AS step", "string(id) AS text"
    )
    texts = ["-".join(map(str, range(24_998 + key, -1, -2))) for key in (0, 1)]
    expected = [
        (key, sha256(text.encode()).hexdigest()) for key, text in enumerate(texts)
    ]
    assert collect_sorted_rows(joined_sha256(chunks_df, "-")) == expected


@pytest.mark.side_by_side
def test_repair_job_matches_reference_on_sample_data(spark, medium_data):
    rows = read_sample_rows(
        medium_data, "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_sorted_rows(
        jobs.conversation_repair(spark, medium_data)
    ) == expected_digests(rows)
