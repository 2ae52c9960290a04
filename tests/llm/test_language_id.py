"""Tests for nearest-centroid language identification, using synthetic languages."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pyarrow as pa
import pytest

from readloom.llm import arrays, jobs, language_id
from readloom.llm.language_id import (
    fit_language_model,
    ngram_counts,
    spherical_kmeans,
    tf_idf,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

LATIN_TO_CYRILLIC = str.maketrans("thernoaigsblu", "тхерноаигсблу")


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 60
    rows = [
        (n, generate_text(n, 5 + n, language), language)
        for n, language in enumerate(languages)
    ]
    # Add a second script for the first language, plus a few mislabelled rows.
    rows += [
        (200 + n, generate_text(n, 80).translate(LATIN_TO_CYRILLIC), "aa")
        for n in range(20)
    ]
    rows += [(300 + n, generate_text(n, 80, "cc"), "bb") for n in range(4)]
    rows += [
        (400, None, "aa"),
        (401, "123", "dd"),
        (402, "xyzzy", None),
        (None, "ther", "aa"),
    ]
    return fit_language_model(
        create_documents_df(spark, rows + rows[:5]), sample_per_language=70
    )


def identify_languages(spark, model, texts):
    docs_df = create_documents_df(spark, enumerate(texts))
    return [
        tuple(prediction)
        for _, prediction in collect_sorted_rows(
            docs_df.select("doc_id", model.identify("text"))
        )
    ]


def test_ngram_counts_match_substring_counts():
    vectors, letter_counts = ngram_counts(pa.array(["Abab, ab!", "", "7 7"]))
    # N-grams of length 1 to 3 end at a, b or the end of a word; word starts are counted three times.
    assert sorted(vectors.weights) == [1, 1, 1, 2, 2, 2, 2, 2, 3, 3, 3]
    assert (vectors.sizes.tolist(), letter_counts.tolist()) == ([11, 0, 0], [6, 0, 0])


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        ["ther", generate_text(1, 900, "bb") + "x" * 99, "", "漢字。9" * 80, "on"]
    )
    expected = ngram_counts(texts)
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 30)
    np.testing.assert_equal(ngram_counts(texts), expected)


def reference_features(text):
    """Count the hashed character n-grams ending at each letter and end-of-word marker."""
    feature_counts = Counter()
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        code_points = [0, 0, *map(ord, word), 0]
        for stop, length in (
            (s, n) for s in range(3, len(code_points) + 1) for n in (1, 2, 3)
        ):
            hash_value = 0
            for code_point, multiplier in zip(
                code_points[stop - length : stop], language_id._HASH_MULTIPLIERS
            ):
                hash_value = (hash_value + code_point) * multiplier % 2**32
            feature_counts.update([hash_value >> 16] * (hash_value > 0))
    return feature_counts


@pytest.mark.side_by_side
def test_weights_cosines_and_rejections_match_reference(spark):
    rows = [
        (n, generate_text(n, 3 + n, language), language)
        for n, language in enumerate(list(SYLLABLES) * 20)
    ]
    fitted_model = fit_language_model(
        create_documents_df(spark, rows), centroids_per_language=1, margin=0.2
    )
    doc_frequencies = Counter(
        feature for _, text, _ in rows for feature in reference_features(text)
    )

    def l2_normalise(weights):
        return Counter(
            {f: weight / math.hypot(*weights.values()) for f, weight in weights.items()}
        )

    def vectorise(text):
        counts = reference_features(text)
        idf = {
            f: 1 + math.log((1 + len(rows)) / (1 + doc_frequencies[f])) for f in counts
        }
        return l2_normalise(
            {f: (1 + math.log(count)) * idf[f] for f, count in counts.items()}
        )

    centroids = {
        language: l2_normalise(
            sum(
                (vectorise(text) for _, text, label in rows if label == language),
                Counter(),
            )
        )
        for language in SYLLABLES
    }

    def find_nearest_centroid(text):
        vector = vectorise(text)
        cosine, language = max(
            (sum(c[f] * vector[f] for f in vector), label)
            for label, c in centroids.items()
        )
        return language, cosine, sum(map(str.isalpha, text)).bit_length()

    distances = defaultdict(lambda: defaultdict(list))
    for _, text, label in rows:
        language, cosine, length_bucket = find_nearest_centroid(text)
        distances[label][length_bucket] += [round(1 - cosine, 3)] * (language == label)
    texts = [
        f"{generate_text(n, 3 * n, language)} {'xyzzy wax kwy ' * (n % 9)}"
        for n, _, language in rows[1:]
    ]
    texts += [
        f"{generate_text(n, 20, 'aa')} {generate_text(n, n, 'bb')} {generate_text(n, n, 'cc')}"
        for n in range(20)
    ]
    expected = []
    for language, cosine, length_bucket in map(find_nearest_centroid, texts):
        buckets = sorted(distances[language])
        median_distance = np.interp(
            length_bucket, buckets, [median(distances[language][b]) for b in buckets]
        )
        expected.append(
            (
                language,
                pytest.approx(cosine, abs=1e-5),
                1 - cosine > 0.8 * median_distance + 0.2,
            )
        )
    assert identify_languages(spark, fitted_model, texts) == expected
    assert {rejected for *_, rejected in expected} == {False, True}


def test_clustering_separates_two_scripts():
    texts = [generate_text(n, 50) for n in range(30)]
    texts += [text.translate(LATIN_TO_CYRILLIC) for text in texts[:9]]
    vectors, _ = tf_idf(
        pa.array(texts), np.ones(1 << language_id.FEATURE_BITS, np.float32)
    )
    centroids = spherical_kmeans(vectors, 2)
    assert np.linalg.norm(centroids, axis=1) == pytest.approx([1, 1], abs=1e-5)
    assert vectors.cosines(centroids).argmax(axis=0).tolist() == [0] * 30 + [1] * 9


@pytest.mark.side_by_side
def test_identifies_unseen_texts_in_either_script(spark, model):
    languages = list(SYLLABLES) * 30
    texts = [
        generate_text(500 + n, 4 + 3 * n, language)
        for n, language in enumerate(languages)
    ]
    texts += [
        generate_text(1, 60).upper(),
        generate_text(99, 60).translate(LATIN_TO_CYRILLIC),
    ]
    predictions = identify_languages(spark, model, texts)
    assert [row[::2] for row in predictions] == [
        (language, False) for language in [*languages, "aa", "aa"]
    ]


@pytest.mark.side_by_side
def test_unknown_languages_are_rejected_but_get_nearest_label(spark, model):
    predictions = identify_languages(
        spark, model, ["这是一段没有学过的文字" * 9, "xyzzy kwyjibo wax fuzzy " * 9]
    )
    assert all(
        language in SYLLABLES and score < 0.3 and rejected
        for language, score, rejected in predictions
    )


@pytest.mark.side_by_side
def test_handles_edge_case_texts(spark, model):
    predictions = identify_languages(
        spark, model, ["42 — 😀", *(text for _, text in make_edge_case_rows())]
    )
    assert predictions[:4] == [("und", 0.0, True)] * 4
    assert predictions[6][::2] == ("aa", False) and predictions[7] == predictions[8]
    assert all(0 <= score <= 1 for _, score, _ in predictions)


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, "ther", None), (2, "?", "aa")]])
def test_predicts_undetermined_without_valid_training_data(spark, rows):
    empty_model = fit_language_model(create_documents_df(spark, rows))
    assert (
        identify_languages(spark, empty_model, ["ther on", None])
        == [("und", 0.0, True)] * 2
    )
    assert identify_languages(spark, empty_model, []) == []


@pytest.mark.side_by_side
def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        create_documents_df(spark, [(1, "ther", "zz"), (2, "ther", "mm")])
    )
    assert identify_languages(spark, tied_model, ["ther"]) == [("mm", 1.0, False)]


@pytest.mark.side_by_side
def test_held_out_accuracy(spark, medium_data):
    true_labels = dict(read_sample_rows(medium_data, "documents", "doc_id", "lang"))
    held_out = [
        row
        for row in collect_sorted_rows(jobs.language_id(spark, medium_data))
        if row[1]
    ]
    assert np.mean([true_labels[row[0]] == row[2] for row in held_out]) > 0.98
    assert np.mean([row[4] for row in held_out]) < 0.02
