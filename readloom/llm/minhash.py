"""Near-duplicate document detection using circulant MinHash (Li and Li, 2021).

An initial permutation maps a document's shingles to cells in a circular array, and a second assigns
each cell a value. Signature element k is the minimum value over the document's cells after the
second permutation is circularly shifted by k. Two lookup tables therefore support any signature
length, and each shingle's values are contiguous in memory.

Identical shingle sets are deduplicated first. Sets that match on an LSH band share a candidate
group (a *family*), and only texts in a family are reread and verified; see ``set_links``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from readloom.algorithms.contraction import resolve_representatives
from readloom.functions.arguments import require_positive
from readloom.functions.frames import attach
from readloom.llm.arrays import (
    segment_bounds,
    hash_words,
    to_list_array,
    mix,
    to_struct_array,
    make_text_udf,
)
from readloom.llm.frames import pin_for_join, row_key, drop_rows_by_key
from readloom.llm.set_links import (
    ROWS_PER_BLOCK,
    assign_families,
    merge_star_components,
    build_similarity_links,
)
from readloom.sources.scratch import freeing_shuffles, materialize

RING_CELLS = 1 << 21

# Gather values for this many shingles at a time so they fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


class CirculantMinHash:
    """Computes MinHash signatures of ``length`` elements. Permutations are generated lazily."""

    def __init__(self, length: int, seed: int = 0, cells: int = RING_CELLS):
        self.length = length
        self.seed = seed
        self.cells = cells

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial and circulant permutations, reproducible across NumPy versions."""
        rng = np.random.RandomState(self.seed)
        return tuple(
            rng.permutation(np.arange(self.cells, dtype=np.uint32)) for _ in range(2)
        )

    @cached_property
    def _turned(self) -> np.ndarray:
        """Each cell's value at every circular shift, largest shift first. Rows share memory."""
        values = self.permutations[1].take(
            np.arange(1 - self.length, self.cells), mode="wrap"
        )
        return sliding_window_view(values, self.length)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of unsigned shingle hashes."""
        cells = self.permutations[0][shingles % np.uint64(self.cells)]
        min_values = np.full(self.length, self.cells, np.uint32)
        for start in range(0, len(cells), _SHINGLE_BATCH_SIZE):
            values = self._turned[cells[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_values, values.min(axis=0), out=min_values)
        return min_values[::-1]


def required_bands(percent: int, rows_per_band: int, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate <= ``miss_rate`` at the threshold."""
    collision_prob = (percent / 100) ** rows_per_band
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as 64-bit hashes in ascending order."""
    word_hashes, word_counts = hash_words(texts)
    bounds = segment_bounds(word_counts).tolist()
    # ngram_hashes[n][i] is the hash of the n + 1 words starting at word i.
    ngram_hashes = [word_hashes]
    for lag in range(1, shingle_words):
        ngram_hashes.append(mix(ngram_hashes[-1][:-1]) + word_hashes[lag:])
    for start, stop in zip(bounds, bounds[1:]):
        lag = max(min(shingle_words, stop - start) - 1, 0)
        sorted_hashes = np.sort(ngram_hashes[lag][start : stop - lag])
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


def minhash_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    rows_per_band: int = 8,
    miss_rate: float = 1e-6,
    rows_per_block: int = ROWS_PER_BLOCK,
    with_row_key: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each text is ASCII-lowercased, split on whitespace and converted to a set of shingles of
    ``shingle_words`` words; a shorter text forms one shingle. Two texts are linked if their Jaccard
    similarity is at least ``percent`` percent, and ``component_id`` is the smallest id in the
    connected component. Every link is verified on the full sets, regardless of size. The band count
    is chosen so a pair at the threshold is missed with probability at most ``miss_rate``, and more
    similar pairs far less often. Reduce ``rows_per_band`` for a low ``percent``, or the band count
    becomes very large.

    Null texts and texts without words are never linked. Rows with a null or duplicate ``doc_id``
    are each grouped by their own text, and all copies of a kept row are kept. A component's id is
    null only if it has no non-null id. Empty input produces empty output. ``with_row_key`` adds a
    ``row_key`` column to distinguish rows that share an id.
    """
    require_positive(shingle_words=shingle_words, rows_per_band=rows_per_band)
    if not (0 < percent <= 100 and 0 < miss_rate < 1):
        raise ValueError("percent must be from 1 to 100, and miss_rate between 0 and 1")
    n_bands = required_bands(percent, rows_per_band, miss_rate)
    hasher = CirculantMinHash(n_bands * rows_per_band)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, shingle_words))
        signatures = np.array([hasher.signature(shingles) for shingles in sets])
        band_keys = mix(np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), len(sets)))
        for values in signatures.reshape(-1, rows_per_band).T:
            band_keys = mix(band_keys + values)
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            digest=pa.array(map(xxh3_128_digest, sets), pa.binary()),
            bands=to_list_array(band_keys.view(np.int64), np.full(len(sets), n_bands)),
        )

    def list_shingles(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, shingle_words))
        return to_list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )

    signature = make_text_udf(
        compute_signatures, "n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>"
    )("text")
    tokens = make_text_udf(list_shingles, "ARRAY<BIGINT>")("text")
    with freeing_shuffles(docs.sparkSession):
        doc_signatures = materialize(
            docs.select(row_key(), signature.alias("of")).select("row_key", "of.*")
        )
        distinct_sets = materialize(
            doc_signatures.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min(F.struct("row_key", "bands")).alias("first"),
                F.min("row_key.doc_id"),
            )
            .toDF("digest", "first", "component_id")
            .select("digest", "component_id", "first.*")
            .withColumn("node", F.monotonically_increasing_id())
        )
        node_families = assign_families(
            distinct_sets.select("node", F.explode("bands").alias("bucket"))
        )
        candidates = distinct_sets.join(node_families, "node").select(
            "row_key", "node", "families"
        )
        candidates = pin_for_join(candidates, F.size("families"))
        texts = (
            docs.select(row_key(), "text")
            .join(candidates, "row_key")
            .dropDuplicates(["row_key"])
        )
        candidate_sets = texts.select("node", "families", tokens.alias("tokens"))
        members = candidate_sets.withColumn("family", F.explode("families"))
        levels = merge_star_components(
            build_similarity_links(members, percent, rows_per_block)
        )
        resolved_nodes = resolve_representatives(
            distinct_sets.select("node", "digest", "component_id"), levels
        )
    components = resolved_nodes.groupBy("leader").agg(
        F.min("component_id").alias("component_id")
    )
    components_by_digest = attach(
        resolved_nodes.select("digest", "leader"), components, "leader"
    )
    doc_id = F.col("row_key.doc_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        doc_id
    )
    return attach(doc_signatures, components_by_digest, "digest", "left").select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        *(["row_key"] if with_row_key else []),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Drop near-duplicates using ``minhash_groups`` with ``options``, preserving all columns.

    Unlike a join on ``doc_id``, this evaluates each row with a null or duplicate id by its own
    text. Texts without words and all copies of a kept row are retained. Empty input produces empty
    output.
    """
    groups = minhash_groups(docs, **options, with_row_key=True)
    return drop_rows_by_key(docs, groups.filter(~F.col("kept")))
