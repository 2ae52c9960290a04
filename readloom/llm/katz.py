"""Text scoring with a Katz backoff n-gram language model (Katz, 1987).

The probability of a seen n-gram is its count divided by the count of its history, with Good-Turing
discounting applied to small counts. The discounted mass is redistributed to words never seen after
that history, in proportion to their lower-order probability. The history's backoff weight
normalises the total to exactly 1. For unigrams, the discounted mass goes to the unknown word.

N-grams are not pruned. Words are keyed by a 64-bit hash and assigned ids by their rank in
``vocabulary``. The ``gramsN`` table stores order-N counts in bounded-size shards partitioned by
history, and the co-partitioned ``contextsN`` table stores each history's denominator and backoff
weight. A single lookup therefore returns either a token's probability or its backoff weight, and
only tokens that back off query the next table. To avoid skew, a *hot* history is spread across all
shards instead, and its weight is broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.algorithms.numbering import add_row_numbers
from readloom.functions.arguments import require_positive
from readloom.functions.frames import union_all
from readloom.llm.arrays import to_list_array, mix, owners, segment_sums
from readloom.llm.packets import (
    BLOCK_WRITE_OPTIONS,
    BLOCK_SCHEMA,
    FAN_OUT,
    Parts,
    Rows,
    ShardRouter,
    ShardedTable,
    flat_map_blocks,
    find_key_indices,
    map_blocks,
    create_blocks,
    pack,
    stack_columns,
    run_starts,
    unpack,
)
from readloom.llm.token_blocks import (
    FIRST_WORD,
    TOKENS_PER_BLOCK,
    UNKNOWN,
    count_tokens,
    ngrams_of,
    extract_training_ngrams,
    assign_word_ids,
    tally_words,
    build_text_blocks,
    words_of,
)
from readloom.sources.files import Folder
from readloom.sources.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_count,
    release,
    new_scratch_path,
    scratch_scope,
)

MAX_DISCOUNTED = 5

# Cap the number of hot histories to bound the broadcast size.
MAX_HOT_HISTORIES = 1 << 20

# Samples per shard used to detect hot histories, which fill at least a quarter of a shard.
_SAMPLES_PER_SHARD = 64

# Maximum number of scoring passes. Each pass keeps only its share of the shuffle data on disk.
_TURNS = 3

# Counts and probabilities are summed in fixed point so results do not depend on summation order.
_COUNT_UNIT = 1 << 20
_PROBABILITY_UNIT = 1 << 56

# Hashing makes several passes, so process rows in chunks that fit in the CPU cache.
_CACHED_ROWS = 1 << 14
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_VOCABULARY_SCHEMA = "hash BIGINT, count BIGINT, number BIGINT"
_HOT_HISTORY_SCHEMA = "history BIGINT, total BIGINT, given_up BIGINT, lower BIGINT"
_SCORES_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class KatzParameters:
    """Model parameters that are stored separately from the tables.

    ``withheld[n - 1][r]`` is the discount for an n-gram with count r, scaled by ``_COUNT_UNIT``.
    ``unknown`` is the unigram probability of an out-of-vocabulary word.
    """

    shards: int
    fan_out: int
    n_tokens: int
    n_distinct: int
    denominator: int
    unknown: float
    withheld: list[list[int]]

    def given_up(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each n-gram count, scaled by ``_COUNT_UNIT``."""
        return np.array([*self.withheld[order - 1], 0]).take(
            counts.view(np.int64), mode="clip"
        )

    def seen(
        self, order: int, counts: np.ndarray, denominators: np.ndarray | int
    ) -> np.ndarray:
        """Return the discounted probabilities of seen n-grams with the given counts."""
        return (counts - self.given_up(order, counts) / _COUNT_UNIT) / np.maximum(
            denominators, 1
        )

    def of_words(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of words with the given counts."""
        return np.where(
            counts > 0, self.seen(1, counts, self.denominator), self.unknown
        )

    def factors(self, order: int, lookup_results: Rows) -> np.ndarray:
        """Return each n-gram's probability if it was seen, otherwise its backoff weight."""
        counts, denominators, weights = lookup_results
        weights = np.where(weights > 0, weights.view(float), 1)
        return np.where(counts > 0, self.seen(order, counts, denominators), weights)


class KatzModel:
    """A Katz backoff model saved to ``path`` by ``fit_katz_model``."""

    def __init__(
        self, spark: SparkSession, path: str, estimates: KatzParameters | None = None
    ):
        self.spark, self.path = spark, path
        if estimates is None:
            estimates = KatzParameters(
                **json.loads(Folder(spark, path).read_text("estimates.json"))
            )
        self.estimates = estimates
        self.order = len(estimates.withheld)
        self._shards = ShardRouter(estimates.shards, estimates.fan_out)
        self._count_of = partial(
            _lookup_word_counts, _broadcast_count_boundaries(spark, path)
        )

    def counts(self, order: int) -> DataFrame:
        """Return one row per n-gram of the given order, with ``gram`` (word ids) and ``count``."""

        def to_record_batch(_: int, parts: Parts) -> pa.RecordBatch:
            rows = unpack(parts[0]).view(np.int64)
            grams = to_list_array(rows[:-1].T.ravel(), np.full(rows.shape[1], order))
            return pa.record_batch({"gram": grams, "count": rows[-1]})

        if order == 1:
            vocabulary = self._read("vocabulary", _VOCABULARY_SCHEMA)
            return vocabulary.select(F.array("number").alias("gram"), "count")
        return flat_map_blocks(
            self._read(f"grams{order}"),
            to_record_batch,
            "gram ARRAY<BIGINT>, count BIGINT",
        )

    def score(
        self, docs: DataFrame, tokens_per_block: int = TOKENS_PER_BLOCK
    ) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score and score (log10 probability) for each row.

        Text is split on whitespace, ASCII-lowercased and terminated with an end marker; null or
        empty text yields only the marker. ``base_score`` is the log10 probability under a unigram
        model with add-one smoothing. Rows with a null or duplicate ``doc_id`` are scored
        individually. Empty input produces empty output.
        """
        require_positive(tokens_per_block=tokens_per_block)
        events = self.estimates.n_tokens + self.estimates.n_distinct + 1
        word_table = _load_word_table(self.spark, self.path)
        init_scores = partial(_init_block_scores, self._count_of, events)
        with freeing_shuffles(self.spark):
            text_blocks = materialize(
                build_text_blocks(docs, F.lit(False), tokens_per_block),
                **BLOCK_WRITE_OPTIONS,
            )
            return self._scores(
                self._consult([text_blocks], words_of, word_table, init_scores, _TURNS)
            )

    def _consult(
        self,
        block_dfs: list[DataFrame],
        key_fn: Callable,
        table: ShardedTable,
        merge_fn: Callable,
        n_passes: int,
    ) -> list[DataFrame]:
        """Run one table lookup, materialize the resulting blocks and release the input blocks."""
        n_passes = min(
            n_passes,
            -(-self._shards.size // self.spark.sparkContext.defaultParallelism),
        )
        result_dfs = self._shards.consult(
            union_all(block_dfs), key_fn, table, merge_fn, n_passes
        )
        materialized_dfs = [materialize(df, **BLOCK_WRITE_OPTIONS) for df in result_dfs]
        release(*block_dfs)
        return materialized_dfs

    def _scores(self, block_dfs: list[DataFrame]) -> DataFrame:
        """Score encoded blocks, backing each token off to lower orders until an n-gram matches."""
        estimates = self.estimates
        count_of = self._count_of
        order = self.order

        def get_pending(n: int, parts: Parts) -> tuple[np.ndarray, Rows]:
            """Return the document index and n-gram of each token that has backed off to order n."""
            if n == order:
                return owners(unpack(parts[0])[-1].view(np.int64)), ngrams_of(parts, n)
            rows = unpack(parts[1])
            return rows[0].view(np.int64), rows[1:]

        def update_scores(n: int, parts: Parts, lookup_results: Rows) -> Parts:
            (doc_indices, grams), sums, unseen = (
                get_pending(n, parts),
                unpack(parts[2]),
                lookup_results[0] == 0,
            )
            scores = sums[-1].view(float)
            scores += np.bincount(
                doc_indices, np.log10(estimates.factors(n, lookup_results)), len(scores)
            )
            return [
                parts[0],
                pack(stack_columns(doc_indices[unseen], grams[1:, unseen])),
                pack(sums),
            ]

        def finalize_scores(_: int, parts: Parts) -> pa.RecordBatch:
            (doc_indices, (word_ids,)), (n_known, base_scores, scores) = get_pending(
                1, parts
            ), unpack(parts[2])
            ids, is_null, _, sizes = unpack(parts[0]).view(np.int64)
            unigram_scores = np.bincount(
                doc_indices, np.log10(estimates.of_words(count_of(word_ids))), len(ids)
            )
            columns = [pa.array(ids, mask=is_null > 0), sizes, n_known.view(np.int64)]
            columns += [base_scores.view(float), scores.view(float) + unigram_scores]
            return pa.record_batch(
                columns, [field.split()[0] for field in _SCORES_SCHEMA.split(",")]
            )

        def make_key_fn(n: int) -> Callable[[Parts], Rows]:
            return (
                partial(ngrams_of, order=n)
                if n == order
                else lambda parts: get_pending(n, parts)[1]
            )

        for n in range(order, 1, -1):
            n_passes = _TURNS if n == order else 1
            block_dfs = self._consult(
                block_dfs,
                make_key_fn(n),
                self._table(n),
                partial(update_scores, n),
                n_passes,
            )
        return flat_map_blocks(union_all(block_dfs), finalize_scores, _SCORES_SCHEMA)

    def _table(self, order: int) -> ShardedTable:
        sums = self._read(f"hot{order}", _HOT_HISTORY_SCHEMA).toArrow()
        sums = stack_columns(*(column.to_numpy() for column in sums.columns))
        sums = sums[:, np.argsort(sums[0])]
        hot = self.spark.sparkContext.broadcast(
            stack_columns(sums[0], _compute_backoff_weights(sums[1:]))
        )
        layers = [self._read(f"{name}{order}") for name in ("grams", "contexts")]
        return ShardedTable(
            layers, partial(_partition_hash, hot), partial(_lookup_ngrams, hot)
        )

    def _write_contexts(self, order: int, hot: Broadcast) -> None:
        """Write one order's denominators and backoff weights. Lower orders must be written first."""
        estimates = self.estimates
        count_of = self._count_of

        def compute_contexts(parts: Parts, lookup_results: Rows | None = None) -> Parts:
            grams = unpack(parts[0])
            if lookup_results is None:
                lower_probs = estimates.of_words(count_of(grams[1]))
            else:
                lower_probs = estimates.factors(order - 1, lookup_results)
            lower_probs = (lower_probs * _PROBABILITY_UNIT).astype(np.uint64)
            starts = run_starts(grams[:-2])
            masses = stack_columns(
                grams[-1], estimates.given_up(order, grams[-1]), lower_probs
            )
            sums = np.add.reduceat(masses, starts, axis=1)
            hashes = _hash_keys(grams[:-2].take(starts, axis=1))
            is_hot = _find_hash_indices(hot.value[0], hashes) >= 0
            return [
                pack(_compute_backoff_weights(sums)),
                pack(stack_columns(hashes[is_hot], sums[:, is_hot])),
            ]

        def extract_hot_sums(_: int, parts: Parts) -> pa.RecordBatch:
            names = [field.split()[0] for field in _HOT_HISTORY_SCHEMA.split(",")]
            return pa.record_batch(list(unpack(parts[1]).view(np.int64)), names)

        grams = self._read(f"grams{order}")
        if order == 2:
            contexts = map_blocks(grams, compute_contexts)
        else:
            (contexts,) = self._shards.consult(
                grams, _suffixes, self._table(order - 1), compute_contexts
            )
        sums = flat_map_blocks(
            _write(contexts, f"{self.path}/contexts{order}"),
            extract_hot_sums,
            _HOT_HISTORY_SCHEMA,
        )
        totals = sums.groupBy("history").sum(*sums.columns[1:]).toDF(*sums.columns)
        totals.write.parquet(f"{self.path}/hot{order}")

    def _read(self, name: str, schema: str = BLOCK_SCHEMA) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def fit_katz_model(
    docs: DataFrame,
    order: int = 3,
    path: str | None = None,
    tokens_per_block: int = TOKENS_PER_BLOCK,
    fan_out: int = FAN_OUT,
) -> KatzModel:
    """Fit a model on ``text`` and save it to the new directory ``path``, or to scratch space.

    Null or empty text counts as one end marker, and rows are not deduplicated. With empty input,
    every token is unknown and has probability 1. Each task holds one block or shard at a time, of
    about ``tokens_per_block`` tokens unless a single text is longer. Results do not depend on
    ``tokens_per_block`` or ``fan_out``.
    """
    texts = docs.select(F.lit(None).alias("doc_id"), "text")
    with freeing_shuffles(docs.sparkSession):
        model, encoded_blocks = _fit(
            texts, F.lit(True), order, path, tokens_per_block, fan_out
        )
    release(encoded_blocks)
    return model


def fit_and_score(
    docs: DataFrame,
    is_train: Column,
    order: int = 3,
    path: str | None = None,
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where ``is_train`` is true and return it with scores for all rows.

    Equivalent to fitting and scoring separately, but reads, tokenizes and encodes the text once.
    """
    with freeing_shuffles(docs.sparkSession):
        model, encoded_blocks = _fit(
            docs, is_train, order, path, tokens_per_block, FAN_OUT
        )
        return model, model._scores([encoded_blocks])


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Return the Good-Turing discount to subtract from each count from 0 to ``MAX_DISCOUNTED``.

    Duplicates in a corpus can skew the counts of counts enough to produce invalid discounts. In
    that case they are smoothed with a best-fit power law, following Gale and Sampson (1995). If
    that decays too slowly, as it can for a tiny corpus, fall back to an absolute discount of 0.5.
    """
    counts = np.arange(1, MAX_DISCOUNTED + 2)
    observed = np.array(
        [counts_of_counts.get(count, 0) for count in counts.tolist()], float
    )
    candidates = [observed] * bool(observed.all())
    present = observed > 0
    if present.sum() > 1:
        slope, _ = np.polyfit(np.log(counts[present]), np.log(observed[present]), 1)
        candidates.append(counts ** round(slope, 9))
    for frequencies in candidates:
        mass = counts * frequencies
        if (cutoff_ratio := mass[-1] / mass[0]) < 1:
            ratios = (mass[1:] / mass[:-1] - cutoff_ratio) / (1 - cutoff_ratio)
            if ((ratios > 0) & (ratios < 1)).all():
                return [0.0, *(counts[:-1] * (1 - ratios)).tolist()]
    return [0.0] + [0.5] * MAX_DISCOUNTED


def _fit(
    docs: DataFrame,
    is_train: Column,
    order: int,
    path: str | None,
    block_size: int,
    fan_out: int,
) -> tuple[KatzModel, DataFrame]:
    """Fit and save the model, and return it with all documents as materialized word-id blocks."""
    require_positive(order=order, tokens_per_block=block_size, fan_out=fan_out)
    spark = docs.sparkSession
    path = path or new_scratch_path(spark)
    text_blocks = materialize(
        build_text_blocks(docs, is_train, block_size), **BLOCK_WRITE_OPTIONS
    )
    token_counts = flat_map_blocks(text_blocks, count_tokens, "tokens BIGINT")
    n_tokens = token_counts.agg(F.sum("tokens")).first()[0] or 0
    n_shards = max(n_tokens // block_size, spark.sparkContext.defaultParallelism)
    shards = ShardRouter(n_shards, max(fan_out, 2))
    with scratch_scope(spark):
        vocabulary = _write_vocabulary(text_blocks, shards, path, block_size)
    histograms = [dict(vocabulary.groupBy("count").agg(F.count("*")).collect())]

    count_of = partial(_lookup_word_counts, _broadcast_count_boundaries(spark, path))
    init_scores = partial(
        _init_block_scores, count_of, n_tokens + sum(histograms[0].values()) + 1
    )
    (encoded_blocks,) = shards.consult(
        text_blocks, words_of, _load_word_table(spark, path), init_scores
    )
    source = encoded_blocks = materialize(encoded_blocks, **BLOCK_WRITE_OPTIONS)
    release(text_blocks)
    with scratch_scope(spark):
        hot = _find_hot_histories(
            encoded_blocks, order, _SAMPLES_PER_SHARD * shards.size / max(n_tokens, 1)
        )
    for n in range(order, 1, -1):
        count_fn = partial(_tally_ngrams, n) if n == order else _tally_suffixes
        grams = shards.add_up(source, count_fn, partial(_partition_hash, hot[n]))
        source = _write(grams, f"{path}/grams{n}")
        histograms.insert(1, _counts_of_counts(source))

    model = KatzModel(spark, path, _estimate_parameters(histograms, n_tokens, shards))
    for n in range(2, order + 1):
        model._write_contexts(n, hot[n])
    Folder(spark, path).publish_text(
        "estimates.json", json.dumps(asdict(model.estimates))
    )
    return model, encoded_blocks


def _init_block_scores(
    count_of: Callable, events: int, parts: Parts, numbers: Rows
) -> Parts:
    """Encode a block and add each document's known-token count, add-one score and running score."""
    sizes, word_indices = (unpack(part)[-1].view(np.int64) for part in parts[:2])
    counts = count_of(numbers[0])
    is_known = (counts > 0).take(word_indices)
    base_scores = np.log10((counts + 1) / events).take(word_indices)
    sums = (
        segment_sums(is_known, sizes),
        segment_sums(base_scores, sizes, float),
        np.zeros(len(sizes)),
    )
    return [*assign_word_ids(parts, numbers), pack(stack_columns(*sums))]


def _estimate_parameters(
    histograms: list[dict[int, int]], n_tokens: int, shards: ShardRouter
) -> KatzParameters:
    discounts = [
        [int(discount * _COUNT_UNIT) for discount in good_turing_discounts(h)]
        for h in histograms
    ]
    total_discount = sum(
        histograms[0].get(count, 0) * discount
        for count, discount in enumerate(discounts[0])
    )
    unigram_stats = (
        n_tokens,
        sum(histograms[0].values()),
        *_denominator_and_backoff_mass(n_tokens, total_discount),
    )
    return KatzParameters(shards.size, shards.fan_out, *unigram_stats, discounts)


def _denominator_and_backoff_mass(
    total: np.ndarray | int, discount: np.ndarray | int
) -> tuple:
    """Return a history's denominator and backoff mass, adding a pseudocount if undiscounted."""
    pseudocount = discount == 0
    return total + pseudocount, (discount / _COUNT_UNIT + pseudocount) / (
        total + pseudocount
    )


def _compute_backoff_weights(sums: Rows) -> Rows:
    """Compute denominators and weights from each history's count, discount and lower-order mass."""
    total, discount, lower_order_mass = sums.astype(np.int64)
    denominator, backoff_mass = _denominator_and_backoff_mass(total, discount)
    unseen_mass = (
        np.maximum(_PROBABILITY_UNIT - lower_order_mass, 1) / _PROBABILITY_UNIT
    )
    return stack_columns(denominator, backoff_mass / unseen_mass)


def _lookup_ngrams(hot: Broadcast, parts: Parts, keys: Rows) -> Rows:
    """Return the count and denominator for seen n-grams, and the backoff weight for unseen ones."""
    grams = unpack(parts[0]) if parts else np.empty((len(keys) + 1, 0), np.uint64)
    local_contexts = unpack(parts[1]) if parts else np.empty((2, 0), np.uint64)
    # Missing keys have index -1, which selects the trailing zeros.
    contexts = np.hstack([local_contexts, hot.value[1:], np.zeros((2, 1), np.uint64)])
    starts = run_starts(grams[:-2])
    history_indices = find_key_indices(grams[:-2].take(starts, axis=1), keys[:-1])
    stored_history_indices = owners(np.diff(starts, append=grams.shape[1]))
    stored_ids, query_ids = (
        (indices + 1).view(np.uint64)
        for indices in (stored_history_indices, history_indices)
    )
    gram_indices = find_key_indices([stored_ids, grams[-2]], [query_ids, keys[-1]])
    hot_indices = _find_hash_indices(hot.value[0], _hash_keys(keys[:-1]))
    history_indices = np.where(
        hot_indices < 0, history_indices, len(starts) + hot_indices
    )
    denominators, weights = contexts.take(history_indices, axis=1)
    counts = np.append(grams[-1], np.uint64(0))[gram_indices]
    return stack_columns(
        counts, denominators * (gram_indices >= 0), weights * (gram_indices < 0)
    )


def _hash_keys(keys: Rows) -> np.ndarray:
    hashes = np.empty(keys.shape[1], np.uint64)
    for start in range(0, len(hashes), _CACHED_ROWS):
        acc, *other_columns = keys[:, start : start + _CACHED_ROWS]
        for column in other_columns:
            acc = acc * _GOLDEN_RATIO + column
        hashes[start : start + _CACHED_ROWS] = mix(acc)
    return hashes


def _partition_hash(hot: Broadcast, grams: Rows) -> np.ndarray:
    hashes = _hash_keys(grams[:-1])
    hot_indices = np.flatnonzero(_find_hash_indices(hot.value[0], hashes) >= 0)
    hashes[hot_indices] = _hash_keys(grams[:, hot_indices])
    return hashes


def _find_hash_indices(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index, or -1 if absent. A prefix bitmap avoids most binary searches."""
    shift = 58 - len(sorted_hashes).bit_length()
    indices = np.full(len(hashes), -1)
    prefix_bitmap = np.zeros(1 << (64 - shift), bool)
    prefix_bitmap[sorted_hashes >> shift] = True
    candidates = np.flatnonzero(prefix_bitmap[(hashes >> shift).view(np.int64)])
    nearest = sorted_hashes.searchsorted(hashes[candidates], "right") - 1
    indices[candidates] = np.where(
        sorted_hashes[nearest] == hashes[candidates], nearest, -1
    )
    return indices


def _find_hot_histories(
    encoded_blocks: DataFrame, order: int, sample_rate: float
) -> dict[int, Broadcast]:
    """Broadcast hot history hashes per order. Sampling is safe as they only affect partitioning."""

    def sample_histories(block_id: int, parts: Parts) -> pa.RecordBatch:
        grams = extract_training_ngrams(parts, order)
        rng = np.random.default_rng(block_id)
        size = grams.shape[1]
        sample = grams[
            :, rng.integers(max(size, 1), size=rng.poisson(size * sample_rate))
        ]
        hashes = [_hash_keys(sample[-n:-1]).view(np.int64) for n in orders]
        return pa.record_batch(
            {"n": np.repeat(orders, sample.shape[1]), "hash": np.ravel(hashes)}
        )

    if not (orders := range(2, order + 1)):
        return {}
    sample_counts = (
        flat_map_blocks(encoded_blocks, sample_histories, "n BIGINT, hash BIGINT")
        .groupBy("n", "hash")
        .count()
    )
    frequent, n_frequent = materialize_with_count(
        sample_counts.filter(4 * F.col("count") >= _SAMPLES_PER_SHARD)
    )
    hottest = (
        frequent.orderBy(F.desc("count"))
        .limit(min(n_frequent, MAX_HOT_HISTORIES))
        .toArrow()
    )
    hot_orders, hashes = (hottest[name].to_numpy() for name in ("n", "hash"))
    broadcast = encoded_blocks.sparkSession.sparkContext.broadcast
    return {
        n: broadcast(np.sort(stack_columns(hashes[hot_orders == n]))) for n in orders
    }


def _tally_ngrams(order: int, parts: Parts) -> tuple[Rows, None]:
    return extract_training_ngrams(parts, order), None


def _tally_suffixes(parts: Parts) -> tuple[Rows, np.ndarray]:
    grams = unpack(parts[0])
    return grams[1:-1], grams[-1]


def _suffixes(parts: Parts) -> Rows:
    return _tally_suffixes(parts)[0]


def _counts_of_counts(grams: DataFrame) -> dict[int, int]:
    """Return the number of n-grams with each count, for the counts used to estimate discounts."""

    def build_histogram(_: int, parts: Parts) -> pa.RecordBatch:
        counts = unpack(parts[0])[-1].view(np.int64)
        frequencies = np.bincount(counts[counts <= MAX_DISCOUNTED + 1])
        return pa.record_batch(
            {"count": np.arange(len(frequencies)), "keys": frequencies}
        )

    rows = flat_map_blocks(grams, build_histogram, "count BIGINT, keys BIGINT")
    return dict(rows.groupBy("count").sum("keys").collect())


def _write_vocabulary(
    text_blocks: DataFrame, shards: ShardRouter, path: str, block_size: int
) -> DataFrame:
    """Assign word ids by descending count, then write the vocabulary and its sharded lookup table."""

    def to_record_batch(_: int, parts: Parts) -> pa.RecordBatch:
        return pa.record_batch(list(unpack(parts[0]).view(np.int64)), ["hash", "count"])

    def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Parts]:
        buffer, size = [], 0
        for batch in batches:
            buffer.append(
                pack(
                    stack_columns(batch["hash"].to_numpy(), batch["number"].to_numpy())
                )
            )
            if (size := size + len(batch)) >= block_size:
                yield buffer
                buffer, size = [], 0
        if buffer:
            yield buffer

    def extract_entries(parts: Parts) -> tuple[Rows, np.ndarray]:
        rows = unpack(*parts)
        return rows[:1], rows[1]

    totals = shards.add_up(text_blocks, tally_words, _hash_keys)
    word_counts = materialize(
        flat_map_blocks(totals, to_record_batch, "hash BIGINT, count BIGINT")
    ).withColumn("all", F.lit(0))
    ranked = add_row_numbers(
        word_counts, "all", [F.desc("count"), "hash"], "number"
    ).drop("all")
    ranked = ranked.withColumn("number", F.col("number") + (FIRST_WORD - 1))
    ranked.write.parquet(f"{path}/vocabulary")
    vocabulary = text_blocks.sparkSession.read.schema(_VOCABULARY_SCHEMA).parquet(
        f"{path}/vocabulary"
    )
    blocks = vocabulary.mapInArrow(
        lambda batches: create_blocks(buffer_batches(batches)), BLOCK_SCHEMA
    )
    _write(shards.add_up(blocks, extract_entries, _hash_keys), f"{path}/words")
    return vocabulary


def _load_word_table(spark: SparkSession, path: str) -> ShardedTable:
    """Load the lookup table that maps word hashes to word ids."""

    def look_up(parts: Parts, keys: Rows) -> Rows:
        entries = unpack(parts[0]) if parts else np.empty((2, 0), np.uint64)
        return stack_columns(
            np.append(entries[1], np.uint64(UNKNOWN))[
                find_key_indices(entries[:1], keys)
            ]
        )

    return ShardedTable(
        [spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/words")], _hash_keys, look_up
    )


def _broadcast_count_boundaries(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the first word id per distinct count. N tokens yield under sqrt(2 N) such counts."""
    vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
    boundaries = (
        vocabulary.groupBy("count")
        .agg(F.min("number").alias("first"))
        .toArrow()
        .sort_by("first")
    )
    first_ids, counts = (
        np.append(0, boundaries[name].to_numpy()) for name in ("first", "count")
    )
    return spark.sparkContext.broadcast((first_ids, counts))


def _lookup_word_counts(steps: Broadcast, numbers: np.ndarray) -> np.ndarray:
    first_ids, counts = steps.value
    return counts[first_ids.searchsorted(numbers.view(np.int64), "right") - 1]


def _write(blocks: DataFrame, path: str) -> DataFrame:
    blocks.write.options(**BLOCK_WRITE_OPTIONS).parquet(path)
    return blocks.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path)
