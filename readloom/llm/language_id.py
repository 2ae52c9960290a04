"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical
k-means runs per language, so different registers and scripts get their own centroids. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if its
distance is much larger than is typical for texts of that language and length.

Centroids are fitted on a bounded sample. Document frequencies and rejection thresholds are
computed over all labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.functions.frames import repartition_for_fan_out, top_k
from readloom.llm.arrays import (
    merge_counts,
    iter_chunks,
    classify_code_points,
    to_code_points,
    iter_text_blocks,
    to_struct_array,
    segment_sums,
    make_text_udf,
)
from readloom.llm.model_files import load_arrays, save_arrays

UNDETERMINED = "und"
MAX_CENTROIDS = 2048
FEATURE_BITS = 16

_NUM_FEATURES = 1 << FEATURE_BITS
# Odd multipliers for hashing character unigrams, bigrams and trigrams.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_NUM_SIZE_CLASSES = 33
_KMEANS_ITERATIONS = 6
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]")
_NEAREST_CENTROID_SCHEMA = "centroid INT, similarity DOUBLE, size_class INT"


class SparseVectors(NamedTuple):
    """Concatenated sparse rows, where row i has ``sizes[i]`` (feature, weight) entries."""

    sizes: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return dot products with one row per unit centroid and one column per vector."""
        products = (centroid[self.features] * self.weights for centroid in centroids)
        return np.array(
            [segment_sums(product, self.sizes, np.float64) for product in products]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length ``centroids``, each with a language and rejection ``radii`` per size class.

    A text's size class is the bit length of its letter count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        return cls(**{**arrays, "languages": arrays["languages"].tolist()})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory at ``path``."""
        save_arrays(spark, path, **vars(self))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (cosine similarity) and a ``rejected`` flag.

        Null texts and texts without letters are labelled "und" with score 0 and rejected, as are
        all texts if the model is empty. Any other text gets a known language, even if rejected.
        Ties are broken by language in alphabetical order.
        """
        schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
        return make_text_udf(self._identify, schema)(text)

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest ``centroid`` (or -1), ``similarity`` and ``size_class``."""
        vectors, n_letters = tf_idf(texts, self.idf)
        # Row 0 is a "no centroid" sentinel, chosen only for letterless texts or an empty model.
        cosines = np.vstack(
            [np.where(n_letters > 0, -1.0, 0.0), *vectors.cosines(self.centroids)]
        )
        return to_struct_array(
            centroid=(cosines.argmax(axis=0) - 1).astype(np.int32),
            similarity=cosines.max(axis=0).clip(0, 1).round(6),
            size_class=np.frexp(n_letters)[1].astype(np.int32),
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        centroid, similarity, size_class = (
            field.to_numpy() for field in self.nearest(texts).flatten()
        )
        radii = np.vstack([np.full(_NUM_SIZE_CLASSES, -1.0), self.radii])
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(centroid + 1),
            score=similarity,
            rejected=1 - similarity > radii[centroid + 1, size_class],
        )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 3,
    sample_per_language: int = 1000,
    margin: float = 0.5,
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count separately.
    Centroids are fitted on at most ``sample_per_language`` rows, sampled by row hash. A rejection
    radius is ``median + margin * (1 - median)``, using the median cosine distance for the language
    and size class. A distance of 1 means the text shares no n-gram with the centroid.
    """
    require_positive(
        centroids_per_language=centroids_per_language,
        sample_per_language=sample_per_language,
    )
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    ).select(F.col("lang").cast("string"), "text", sample_key.alias("draw"))
    sample = _sample_by_language(
        labelled, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    idf = _compute_idf(labelled)
    fit_centroids = partial(_cluster_language, idf, centroids_per_language)
    clusters = (
        repartition_for_fan_out(sample, "lang")
        .groupBy("lang")
        .applyInArrow(
            lambda group: fit_centroids(group),
            "lang STRING, number INT, centroid ARRAY<FLOAT>",
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    initial_radii = np.ones((len(centroids), _NUM_SIZE_CLASSES))
    model = LanguageModel(idf, centroids, clusters["lang"].to_pylist(), initial_radii)
    return _calibrate_model(model, labelled, margin)


def ngram_counts(texts: pa.Array) -> tuple[SparseVectors, np.ndarray]:
    """Return each text's hashed lowercase character n-gram counts and its letter count.

    Non-letter characters are treated as word boundaries, which an n-gram may include.
    """
    key_type = np.uint32 if len(texts) < 1 << (32 - FEATURE_BITS) else np.uint64
    row_keys = np.arange(len(texts), dtype=key_type) << FEATURE_BITS
    n_letters = np.zeros(len(texts), np.int64)

    def encode_char(character: str) -> int:
        return ord(character.lower()[0]) if character.isalpha() else 0

    def count_ngrams(start: int, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, lengths = to_code_points(block)
        symbols = classify_code_points(codes, encode_char, np.uint32)
        row_slice = slice(start, start + len(block))
        rows = np.repeat(row_keys[row_slice], lengths)
        hashes = np.zeros(len(codes), np.uint32)
        keys = []
        is_letter = symbols > 0
        n_letters[row_slice] += segment_sums(is_letter, lengths)
        for multiplier in _HASH_MULTIPLIERS:
            # Reset the hash at word boundaries so no n-gram spans two words or two texts.
            hashes = (np.roll(hashes * is_letter, 1) + symbols) * np.uint32(multiplier)
            keys.append((rows | hashes >> (32 - FEATURE_BITS))[hashes > 0])
        return np.unique(np.concatenate(keys), return_counts=True)

    keys, counts = merge_counts(
        count_ngrams(*block) for block in iter_text_blocks(texts, _NON_LETTER_PATTERN)
    )
    sizes = np.diff(keys.searchsorted(row_keys), append=len(keys))
    features = (keys & (_NUM_FEATURES - 1)).astype(np.intp)
    return SparseVectors(sizes, features, counts.astype(np.float32)), n_letters


def tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[SparseVectors, np.ndarray]:
    """Return each text's L2-normalised TF-IDF vector (sublinear TF) and its letter count."""
    (sizes, features, counts), n_letters = ngram_counts(texts)
    weights = (1 + np.log(counts)) * idf[features]
    norms = np.sqrt(segment_sums(weights * weights, sizes, np.float32))
    return SparseVectors(sizes, features, weights / np.repeat(norms, sizes)), n_letters


def spherical_kmeans(vectors: SparseVectors, clusters: int) -> np.ndarray:
    """Fit up to ``clusters`` unit centroids, initialised by quantiles of distance from the mean."""

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        flat_indices = (
            np.repeat(assignments * _NUM_FEATURES, vectors.sizes) + vectors.features
        )
        sums = np.bincount(
            flat_indices, vectors.weights, clusters * _NUM_FEATURES
        ).reshape(clusters, -1)
        norms = np.linalg.norm(sums, axis=1)
        return (sums[norms > 0] / norms[norms > 0, None]).astype(np.float32)

    centroids = compute_centroids(np.zeros(len(vectors.sizes), np.intp))
    if len(centroids):
        ranks = np.argsort(np.argsort(-vectors.cosines(centroids)[0], kind="stable"))
        centroids = compute_centroids(ranks * clusters // len(ranks))
        for _ in range(_KMEANS_ITERATIONS):
            centroids = compute_centroids(vectors.cosines(centroids).argmax(axis=0))
    return centroids


def _sample_by_language(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the rows with the lowest ``draw`` values for each language.

    ``draw`` is uniformly distributed, so each language's cutoff can be estimated from its row
    count. Filtering on it first means few extra rows are shuffled, however skewed the corpus is.
    """
    lang_stats = (
        labelled.groupBy("lang")
        .agg(F.count("*"), F.min("draw"))
        .take(max_languages + 1)
    )
    if len(lang_stats) > max_languages:
        raise ValueError(f"a model holds at most {MAX_CENTROIDS} centroids")
    cutoffs = [
        (lang, max((1.2 * sample_size + 20) / n_rows, min_key))
        for lang, n_rows, min_key in lang_stats
    ]
    cutoff_map = F.create_map(*(F.lit(value) for pair in cutoffs for value in pair))
    candidates = labelled.filter(
        F.col("draw") <= cutoff_map.cast("map<string,double>")[F.col("lang")]
    )
    return top_k(candidates, "lang", ["draw", "text"], sample_size)


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for _, texts in iter_chunks(batches):
            vectors, n_letters = ngram_counts(texts)
            doc_freqs += np.bincount(vectors.features, minlength=_NUM_FEATURES + 1)
            doc_freqs[-1] += np.count_nonzero(n_letters)
        yield pa.record_batch(
            {"cell": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "cell BIGINT, holders BIGINT"
    )
    indices, totals = (
        partial_counts.groupBy("cell").agg(F.sum("holders")).toArrow().columns
    )
    doc_freqs = np.bincount(indices.to_numpy(), totals.to_numpy(), _NUM_FEATURES + 1)
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _cluster_language(idf: np.ndarray, clusters: int, sample: pa.Table) -> pa.Table:
    vector_chunks = [
        tf_idf(texts, idf)[0]
        for _, texts in iter_chunks(sample.sort_by("place").to_batches())
    ]
    centroids = spherical_kmeans(
        SparseVectors(*map(np.concatenate, zip(*vector_chunks))), clusters
    )
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "number": np.arange(len(centroids), dtype=np.int32),
            "centroid": pa.array(list(centroids), pa.list_(pa.float32())),
        }
    )


def _calibrate_model(
    model: LanguageModel, labelled: DataFrame, margin: float
) -> LanguageModel:
    """Fit the rejection radii and drop centroids that arise only from mislabelled texts."""
    if not model.languages:
        return model
    nearest = labelled.select(
        "lang",
        make_text_udf(model.nearest, _NEAREST_CENTROID_SCHEMA)("text").alias("near"),
    )
    matches_label = F.col("lang") == F.get(F.lit(model.languages), "centroid")
    # Rounding limits the exact median's aggregation state to about a thousand counters.
    distance = F.when(matches_label, F.round(1 - F.col("similarity"), 3))
    stats = (
        nearest.select("lang", "near.*")
        .select("lang", "centroid", "size_class", distance.alias("distance"))
        .groupingSets(
            [["centroid"], ["lang", "size_class"]], "centroid", "lang", "size_class"
        )
        .agg(
            (F.count("distance") / F.count("*")).alias("own_share"),
            F.median("distance").alias("median"),
        )
        .collect()
    )
    precision = np.zeros(len(model.languages))
    medians: dict[str, dict[int, float]] = {}
    for row in stats:
        if row.median is None:
            continue
        if row.lang is None:
            precision[row.centroid] = row.own_share
        else:
            medians.setdefault(row.lang, {})[row.size_class] = row.median

    languages = np.array(model.languages)
    radii = model.radii.copy()
    for language, median_by_size in medians.items():
        median_distances = np.interp(
            np.arange(_NUM_SIZE_CLASSES), *zip(*sorted(median_by_size.items()))
        )
        radii[languages == language] = median_distances + margin * (
            1 - median_distances
        )
    best_precision = np.array(
        [precision[languages == language].max() for language in languages]
    )
    keep_mask = precision >= np.minimum(0.5, best_precision)
    return replace(
        model,
        centroids=model.centroids[keep_mask],
        languages=languages[keep_mask].tolist(),
        radii=radii[keep_mask],
    )
