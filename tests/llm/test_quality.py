"""Test text statistics and the guarantees of calibrated thresholds. Low-quality texts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from fractions import Fraction
from math import ceil, comb, floor
from statistics import median

import numpy as np
import pytest

from readloom.llm import jobs
from readloom.llm.quality import (
    calibrate_tolerances,
    evaluate_quality,
    max_allowed_failures,
    text_counts,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

HOLDOUT_SCHEMA = "stratum INT, good BOOLEAN, excess BIGINT"


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    joined = "".join(words)
    return (
        len(words),
        len(joined),
        sum(character in "#*$%&|<>" for character in joined),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum("A" <= character <= "Z" for character in joined),
    )


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id BIGINT, quality INT, excess STRING", rows)


@pytest.mark.side_by_side
def test_text_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "B#\n", "é\t", "\n", "\r\n", "\u00a0", "<>"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(300)
    ] + make_edge_case_rows()
    counts_df = create_documents_df(spark, rows).select(
        "doc_id", text_counts("text").alias("all")
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert_same_rows(collect_sorted_rows(counts_df.select("doc_id", "all.*")), expected)


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 200, 1500])
def test_binomial_bound_is_exact(trials):
    rate, alpha = Fraction(1, 20), Fraction(1, 20)
    pmf = (
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(trials // 9 + 1)
    )
    assert (
        max_allowed_failures(trials, 0.05, 0.05)
        == sum(np.cumsum(list(pmf)) <= alpha) - 1
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("strata", "certified"), [(1, 1), (2, 0)])
def test_more_strata_require_larger_samples(spark, strata, certified):
    # With zero failures, 59 trials suffice at alpha = 0.05, but alpha = 0.025 requires 72.
    rows = [(s, n < 60, 2 if n < 60 else 9) for s in range(strata) for n in range(70)]
    tolerances_df = calibrate_tolerances(
        create_df(spark, HOLDOUT_SCHEMA, rows), 0.05, 0.95
    )
    assert collect_sorted_rows(tolerances_df) == [(0, 8, 60, 0, 10)] * certified


@pytest.mark.side_by_side
def test_false_rejection_rate_is_bounded_in_all_strata(spark):
    # Excess is uniform on 1-100 for good rows, so tolerance t rejects (100 - t)% of that population.
    # Bad rows share the distribution but outnumber them, favoring the strictest certified tolerance.
    rng = random.Random(2)
    rows = [(s, n < 300, rng.randint(1, 100)) for s in range(60) for n in range(1200)]
    tolerances_df = calibrate_tolerances(
        create_df(spark, HOLDOUT_SCHEMA, rows), 0.2, 0.95
    )
    tolerances = [row.tolerance for row in tolerances_df.collect()]
    assert len(tolerances) == 60 and 80 <= min(tolerances) and max(tolerances) < 95


@pytest.mark.side_by_side
def test_uses_per_stratum_baselines_and_handles_edge_cases(spark):
    def make_text(doc_id, lang):
        base_text = generate_text(doc_id, 40)
        is_uppercase = doc_id % 10 == 0
        return (base_text.upper() if is_uppercase else base_text).replace(
            " ", "# " if lang == "code" else " "
        )

    langs = ["aa"] * 300 + ["code"] * 300 + ["few"] * 20
    rows = [(n, make_text(n, lang), lang) for n, lang in enumerate(langs)]
    rows += [
        (700, generate_text(701, 40).replace(" ", "### "), "aa"),
        (701, "a b c d e " * 3, "aa"),
    ]
    labels = [(n, int(n % 10 > 0)) for n in range(620) if n % 3] + [
        (1, 0),
        (3, None),
        (None, 1),
    ]
    results = evaluate_quality(
        create_documents_df(spark, rows + make_edge_case_rows()),
        create_labels_df(spark, labels),
    ).collect()
    assert len(results) == len(rows + make_edge_case_rows())
    assert {row.doc_id for row in results if row.base_failed} == {
        701,
        901,
        902,
        903,
        904,
        905,
        None,
    }
    failed_rules = {
        row.doc_id: row.worst_rule
        for row in results
        if not row.kept and not row.base_failed
    }
    assert failed_rules == {
        700: "symbols",
        **dict.fromkeys(range(0, 600, 10), "capitals"),
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 20))]])
def test_applies_only_base_rules_without_labels(spark, rows):
    result_df = evaluate_quality(
        create_documents_df(spark, rows), create_labels_df(spark, []), strata=()
    )
    assert collect_sorted_rows(result_df.select("kept", "tolerance")) == [
        (True, None)
    ] * len(rows)


def reference_filter_decisions(rows, labels):
    """Return whether each (doc_id, text, lang) row passes the filter, using exact binomial tests."""
    binned_metrics = {}
    for doc_id, text, _ in rows:
        words, chars, symbols, dup_lines, repeats, lines, capitals = reference_counts(
            text
        )
        if words >= 10 and 5 * repeats <= words:
            ratios = [
                symbols / chars / 0.005,
                capitals / chars / 0.02,
                dup_lines / lines / 0.04,
            ]
            ratios += [
                repeats / words / 0.02,
                chars / words / 0.5,
                chars / words / -0.2,
            ]
            binned_metrics[doc_id] = np.minimum(list(map(ceil, ratios)), 1000)
    holdout_ids = {n for n in labels if zlib.crc32(str(n).encode()) % 8}
    strata = {
        lang
        for doc_id, _, lang in rows
        if doc_id in holdout_ids and doc_id in binned_metrics
    }
    decisions = {doc_id: doc_id in binned_metrics for doc_id, *_ in rows}
    for stratum in strata:
        stratum_doc_ids = {
            doc_id
            for doc_id, _, lang in rows
            if lang == stratum and doc_id in binned_metrics
        }
        baseline = [
            floor(median(values))
            for values in zip(*map(binned_metrics.get, stratum_doc_ids - holdout_ids))
        ]
        excess = {
            doc_id: max(binned_metrics[doc_id] - baseline) for doc_id in stratum_doc_ids
        }
        good, bad = (
            [excess[n] for n in stratum_doc_ids & holdout_ids if labels[n] == group]
            for group in (1, 0)
        )
        certified, n = [], len(good)
        for tolerance in range(100, 0, -1):
            false_rejections, true_rejections = (
                sum(e > tolerance for e in group) for group in (good, bad)
            )
            p_value = Fraction(
                sum(comb(n, k) * 19 ** (n - k) for k in range(false_rejections + 1)),
                20**n,
            )
            if p_value > Fraction(1, 20 * len(strata)):
                break
            certified.append((true_rejections - false_rejections, tolerance))
        decisions |= {
            doc_id: excess[doc_id] <= max(certified)[1]
            for doc_id in stratum_doc_ids
            if certified
        }
    return decisions


@pytest.mark.side_by_side
@pytest.mark.parametrize("only_labelled", [False, True])
def test_decisions_match_reference_with_partial_or_full_labels(
    spark, medium_data, only_labelled
):
    labels = dict(read_sample_rows(medium_data, "labels", "doc_id", "quality"))
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text", "lang")
    rows = [row for row in rows if row[0] in labels or not only_labelled]
    results = evaluate_quality(
        create_documents_df(spark, rows), create_labels_df(spark, labels.items())
    ).collect()
    assert {row.doc_id: row.kept for row in results} == reference_filter_decisions(
        rows, labels
    )
    assert any(not row.kept and not row.base_failed for row in results)


@pytest.mark.side_by_side
def test_job_drops_low_quality_and_keeps_high_quality_documents(spark, medium_data):
    labels = dict(read_sample_rows(medium_data, "labels", "doc_id", "quality"))
    results = jobs.quality_rules(spark, medium_data).filter("NOT base_failed").collect()
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in results)
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, False] > confusion_matrix[0, True]
        and confusion_matrix[None, False]
    )
