"""Score texts for toxicity after deobfuscation.

*Cues* are the words and word prefixes of the deobfuscated text. Those significantly associated with
toxic examples are weighted in a noisy-OR model, where any single cue can make a text toxic through
its count or density. Padding an insult with benign text therefore cannot hide it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
    transform_texts,
    split_words,
    to_struct_array,
    make_text_udf,
    from_code_points,
)
from readloom.llm.deobfuscation import SAFE_SPLIT_PATTERN, CharacterModel
from readloom.llm.model_files import load_arrays, save_arrays
from readloom.sources.scratch import materialize_with_metrics

_CUE_LENGTHS = range(3, 9)
_MIN_TOXIC_EXAMPLES = 3
_MIN_EVIDENCE = 7.0
_L2_PENALTY = 1.0
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model with count and density ``weights`` for each of the ``cues``.

    ``leak`` is the baseline weight, which applies even if no cue matches. Whole-word cues end with
    a space.
    """

    characters: CharacterModel
    cues: pa.Array
    weights: np.ndarray
    leak: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        cues = pa.array(arrays["cues"].tolist(), pa.string())
        return cls(
            CharacterModel(arrays["costs"]),
            cues,
            arrays["weights"],
            float(arrays["leak"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including its character model, to a new directory at ``path``."""
        costs = self.characters.costs
        cues = self.cues.to_pylist()
        save_arrays(
            spark, path, costs=costs, cues=cues, weights=self.weights, leak=self.leak
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability (0 to 1). Null and empty texts get the minimum score."""
        return make_text_udf(self._scores, "double")(text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        row_ids, feature_ids, values = _extract_features(
            _normalize_texts(self.characters, texts), self.cues
        )
        hazard = self.leak + np.bincount(
            row_ids, self.weights[feature_ids] * values, len(texts)
        )
        return pa.array(-np.expm1(-hazard))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    char_model: CharacterModel,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` labelled documents, sampled by a hash of their id.

    The model keeps every cue that is significantly associated with toxic examples.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are skipped.
    Examples are deduplicated by id: each is toxic if any of its labels is, and uses the text that
    sorts first. Unless both classes are present, no cues are learned and every text is scored at
    the smoothed base rate.
    """
    require_positive(max_examples=max_examples)
    sampled_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = top_k(examples, "doc_id", ["text"], 1)
    normalize_udf = make_text_udf(
        lambda texts: _normalize_texts(char_model, texts), "string"
    )
    examples, n_toxic, n_examples = materialize_with_metrics(
        repartition_for_fan_out(examples, "doc_id").select(
            "doc_id", "toxic", normalize_udf("text").alias("text")
        ),
        F.count_if("toxic"),
        F.count("*"),
    )
    base_rate = (n_toxic + 1) / (n_examples + 2)
    cues = _select_significant_cues(examples, base_rate)

    def featurize(texts: pa.Array) -> pa.Array:
        row_ids, feature_ids, values = _extract_features(texts, cues)
        bounds = row_ids.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            bounds, to_struct_array(id=feature_ids.astype(np.int32), value=values)
        )

    featurize_udf = make_text_udf(featurize, "ARRAY<STRUCT<id: INT, value: FLOAT>>")
    table = examples.select(
        "doc_id", "toxic", featurize_udf("text").alias("features")
    ).toArrow()
    table = table.sort_by("doc_id")
    feature_lists = table["features"].combine_chunks()
    feature_ids, values = (
        field.to_numpy() for field in feature_lists.flatten().flatten()
    )
    row_ids = pc.list_parent_indices(feature_lists).to_numpy()
    is_toxic = table["toxic"].to_numpy()
    return ToxicityModel(
        char_model,
        cues,
        *_fit_noisy_or(row_ids, feature_ids, values, is_toxic, 2 * len(cues)),
    )


def _normalize_texts(char_model: CharacterModel, texts: pa.Array) -> pa.Array:
    """Deobfuscate and lowercase texts, replacing non-letters with spaces."""

    def normalize_char(character: str) -> int:
        return ord(character.lower()[0] if character.isalpha() else " ")

    def normalize_block(block: pa.Array) -> pa.Array:
        codes, lengths = char_model.restore_codes(*to_code_points(block))
        return from_code_points(
            classify_code_points(codes, normalize_char, np.uint32), lengths
        )

    return transform_texts(texts, normalize_block, SAFE_SPLIT_PATTERN)


def _extract_cues(words: pa.Array) -> Iterator[pa.Array]:
    """Yield cues for each prefix length, then longer whole words. Missing cues are null."""
    padded_words = pc.binary_join_element_wise(words, "", " ")
    lengths = pc.utf8_length(padded_words)
    for length in _CUE_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(padded_words, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), prefixes, None)
    yield pc.if_else(pc.greater(lengths, _CUE_LENGTHS[-1]), padded_words, None)


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as row ids, feature ids and values, sorted by row.

    For cue c, feature 2c is its count and feature 2c + 1 is its density.
    """
    n_words = np.zeros(len(texts), np.int64)

    def count_cues(row_offset: int, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(block)
        n_words[row_offset : row_offset + len(block)] += words.counts
        cues_by_length = _extract_cues(words.spellings)
        cue_lookup = np.array(
            [pc.index_in(cues, vocabulary).fill_null(-1) for cues in cues_by_length]
        )
        has_cue = (cue_lookup >= 0).any(axis=0)[words.ids]
        cue_ids = cue_lookup[:, words.ids[has_cue]]
        row_ids = row_offset + words.owners[has_cue]
        return np.unique((row_ids << 32 | cue_ids)[cue_ids >= 0], return_counts=True)

    pairs, counts = merge_counts(
        count_cues(*block) for block in iter_text_blocks(texts, SAFE_SPLIT_PATTERN)
    )
    row_ids, cue_ids = pairs >> 32, pairs & 0xFFFFFFFF
    feature_ids = np.column_stack([2 * cue_ids, 2 * cue_ids + 1])
    # A single occurrence has zero density; otherwise any word in a very short text would be dense.
    values = np.log1p(np.column_stack([counts, 100 * (counts - 1) / n_words[row_ids]]))
    return np.repeat(row_ids, 2), feature_ids.ravel(), values.ravel().astype(np.float32)


def _select_significant_cues(examples: DataFrame, base_rate: float) -> pa.Array:
    """Select cues whose documents have a toxicity rate significantly above ``base_rate``."""

    def count_docs_per_cue(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_chunks(batches):
            words = split_words(texts)
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
            for cues in map(pc.dictionary_encode, _extract_cues(words.spellings)):
                cue_ids = cues.indices.fill_null(-1).to_numpy()[words.ids]
                pairs, _ = np.unique(
                    (words.owners << 32 | cue_ids)[cue_ids >= 0], return_counts=True
                )
                pair_cue_ids = pairs & 0xFFFFFFFF
                n_cues = len(cues.dictionary)
                columns = {
                    "cue": cues.dictionary,
                    "holders": np.bincount(pair_cue_ids, minlength=n_cues),
                    "toxic": np.bincount(
                        pair_cue_ids[is_toxic[pairs >> 32]], minlength=n_cues
                    ),
                }
                yield pa.record_batch(columns)

    n_docs, n_toxic = F.col("holders"), F.col("toxic")
    toxic_rate = n_toxic / n_docs
    # Log-likelihood ratio of the cue's toxicity rate against the base rate.
    llr = n_toxic * F.log(toxic_rate / base_rate) + F.when(
        n_toxic < n_docs, (n_docs - n_toxic) * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    significant_cues = (
        examples.mapInArrow(
            count_docs_per_cue, "cue STRING, holders BIGINT, toxic BIGINT"
        )
        .groupBy("cue")
        .agg(F.sum(n_docs).alias("holders"), F.sum(n_toxic).alias("toxic"))
        .filter(
            (n_toxic >= _MIN_TOXIC_EXAMPLES)
            & (toxic_rate > base_rate)
            & (llr >= _MIN_EVIDENCE)
        )
        .orderBy(llr.desc(), "cue")
    )
    return pa.array([row.cue for row in significant_cues.collect()], pa.string())


def _fit_noisy_or(
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    is_toxic: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak by L2-regularized maximum likelihood.

    The penalty spreads weight across correlated cues.
    """
    # Treat the leak as the weight of a bias feature present in every example. Smooth it with two
    # pseudo-examples that have no cues, one toxic and one non-toxic.
    is_toxic = np.append(is_toxic, [True, False]).astype(bool)
    row_ids = np.concatenate([row_ids, np.arange(len(is_toxic))])
    feature_ids = np.concatenate([feature_ids, np.full(len(is_toxic), n_features)])
    values = np.concatenate([values, np.ones(len(is_toxic))])
    negative_term = np.bincount(feature_ids, values * ~is_toxic[row_ids])
    weights = np.full(n_features + 1, 0.05)
    for _ in range(_TRAINING_STEPS):
        hazard = np.bincount(row_ids, weights[feature_ids] * values).clip(max=50)
        positive_term = np.bincount(
            feature_ids, values * (is_toxic / np.expm1(hazard))[row_ids]
        )
        # At the optimum, each weight is zero or its positive and negative gradient terms cancel.
        weights *= (positive_term / (negative_term + _L2_PENALTY * weights)).clip(
            0.2, 5
        ) ** 0.1
    return weights[:-1], float(weights[-1])
