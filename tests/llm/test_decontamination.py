"""Test benchmark contamination detection against a brute-force search. All items are synthetic."""

from __future__ import annotations

import math
import random
import re
from decimal import Decimal

import pytest

from readloom.llm.decontamination import (
    ContaminationRule,
    detect_contamination,
    decontaminate,
)
from tests.llm.corpus import (
    create_documents_df,
    lower,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

pytestmark = pytest.mark.side_by_side


def create_items_df(spark, rows):
    return create_df(spark, "item_id BIGINT, text STRING, words STRING", rows)


def runs(words, length):
    return [
        tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))
    ]


def reference_contamination(text, items, rule):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        for window in runs(item_words, rule.window_words or len(item_words)):
            item_shingles = runs(window, rule.shingle_words)
            for start in range(len(words) - len(window) + 1):
                doc_shingles = runs(
                    words[start : start + len(window)], rule.shingle_words
                )
                num_matches = sum(a == b for a, b in zip(item_shingles, doc_shingles))
                if num_matches >= math.ceil(rule.min_containment * len(item_shingles)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    is_contaminated = 20 * len(hit_positions) >= max(len(words), 1)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        is_contaminated,
    )


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(window_words=6, shingle_words=2),
        ContaminationRule(
            window_words=None, shingle_words=2, min_containment=Decimal("0.7")
        ),
    ],
)
def test_hits_match_brute_force_search(spark, rule):
    rng = random.Random(1)

    def random_text(num_words):
        return " ".join(rng.choices(["a", "B,", "é", "É", "c1"], k=num_words))

    items = [
        (n, random_text(length)) for n, length in enumerate([4, 7, 13, 14, 25, 30])
    ]
    items += [
        items[4],
        (10, items[4][1]),
        (11, "rare"),
        (None, "no id"),
        (12, None),
        (13, "?!"),
    ]
    rows = [
        (200, "A rare word, no ID."),
        (201, "a " * 60),
        *make_edge_case_rows()[:5],
        *make_edge_case_rows()[6:],
    ]
    for i in range(40):
        passage = rng.choice(items[:6])[1].split()[rng.randint(0, 3) * (i % 2) :]
        if i % 3 == 0:
            passage[len(passage) // 2] = "other"
        segments = [
            random_text(rng.choice([0, 3, 30])),
            "-".join(passage),
            random_text(rng.choice([0, 20])),
        ]
        rows.append((i % 38, " ".join(segments) + " filler" * 300 * (i % 10 == 1)))
    actual = detect_contamination(
        create_documents_df(spark, rows), create_items_df(spark, items), rule
    ).collect()
    assert_same_rows(
        [
            (*row[:3], [n for span in row.spans for n in range(*span)], *row[4:])
            for row in actual
        ],
        [
            (doc_id, *reference_contamination(text, items, rule))
            for doc_id, text in rows
        ],
    )
    assert {(row.n_hit > 0, row.contaminated) for row in actual} == {
        (0, 0),
        (1, 0),
        (1, 1),
    }


def test_drops_documents_at_five_percent_overlap_and_preserves_schema(spark):
    item_text = generate_text(1, 13, "bb")
    rows = [
        (1, f"{generate_text(2, 247)} {item_text}"),
        (2, f"{generate_text(2, 248)} {item_text}"),
        (None, item_text),
    ]
    rows += make_edge_case_rows()
    docs_df = create_documents_df(spark, rows)
    clean_df = decontaminate(docs_df, create_items_df(spark, [(1, item_text)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_sorted_rows(clean_df.select("doc_id", "text")),
        [rows[1], *make_edge_case_rows()],
    )


def test_detects_match_at_end_of_long_document(spark):
    item_text = generate_text(1, 20, "bb")
    long_text = dict(make_edge_case_rows())[906]
    docs_df = create_documents_df(spark, [(1, f"{long_text} {item_text}")])
    benchmark_df = create_items_df(spark, [(7, item_text)])
    assert collect_sorted_rows(detect_contamination(docs_df, benchmark_df)) == [
        (1, 220_020, 20, [(220_000, 220_020)], [7], False)
    ]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    actual_df = detect_contamination(
        create_documents_df(spark, rows), create_items_df(spark, items)
    )
    assert collect_sorted_rows(actual_df) == [(1, 2, 0, [], [], False)] * len(rows)
