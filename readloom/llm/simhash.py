"""Detect near-duplicate documents with SimHash and bit-sliced Hamming distance.

Fingerprints are deduplicated first, then bucketed so that any two within the radius share a bucket:
if the bits are partitioned into ``radius + 2`` blocks, at least two blocks must match. An oversized
bucket is split recursively on its remaining bits, so no bucket is truncated.

Within a bucket, fingerprints are transposed into bit planes, so one machine word compares a
fingerprint with 64 others. The 64 distances are also stored as bit planes and accumulated with
carry-save addition. A word is pruned once all of its distances exceed the radius.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from readloom.algorithms.components import merge_components
from readloom.algorithms.contraction import resolve_representatives
from readloom.functions.arguments import require_positive
from readloom.functions.frames import attach, top_k, union_all
from readloom.llm.arrays import owners, concat_ranges, label_components, make_text_udf
from readloom.llm.frames import to_keyed_rows, pin_for_join, row_key, drop_rows_by_key
from readloom.sources.scratch import materialize, materialize_with_count

SEED = 42
MAX_BUCKET_SIZE = 1024

_WHITESPACE_RE = re.compile(rb"[\x20\x09-\x0D]")
_TEXT_BLOCK_BYTES = 1 << 20
_ROWS_PER_COMPARISON = 1 << 16
_PLANES_PER_PRUNING = 8
_ALL_LANES = np.uint64(2**64 - 1)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, BIGINT ``fingerprint``, ``component_id`` and ``group_size``.

    Fingerprints are linked if they differ in at most ``radius`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. A text that is null or has no words gets
    fingerprint 0 and is linked as usual. Rows with a null or duplicate ``doc_id`` are each grouped
    by their own text; ``component_id`` is null only if every id in the component is null. Empty
    input returns an empty DataFrame.
    """
    groups = _cluster_fingerprints(docs, shingle_words, radius, max_bucket)
    return groups.select("row_key.doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, choosing the smallest id (nulls first)."""
    members = _cluster_fingerprints(docs, shingle_words, radius, max_bucket).filter(
        F.col("group_size") > 1
    )
    members = materialize(members.select("row_key", "first_key"))
    first_keys = pin_for_join(
        members.select(F.col("first_key").alias("row_key")).distinct()
    )
    # A group's first row may itself have exact duplicates.
    representatives = top_k(
        to_keyed_rows(docs).join(first_keys, "row_key", "left_semi"),
        "row_key",
        ["row_key"],
        1,
    )
    return drop_rows_by_key(docs, members).union(representatives.select("row.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of a UTF-8 text: the bitwise majority of its shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_blocks(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += _bits(hashes).sum(axis=0, dtype=np.uint32)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(), "little"
    )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all ``i < j < stops[i]`` whose unsigned fingerprints differ in at most ``radius`` bits."""
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % 64, np.uint64)]
    )
    planes = np.packbits(_bits(padded).T.copy(), axis=1, bitorder="little").view("<u8")

    # Each comparison tests a probe against one word, whose 64 lanes are consecutive fingerprints.
    starts = np.arange(1, len(fingerprints) + 1)
    n_words = np.where(starts < stops, (stops - 1) // 64 - starts // 64 + 1, 0)
    probe, word = owners(n_words), concat_ranges(starts // 64, n_words)
    skip_low = np.maximum(starts[probe] - 64 * word, 0).astype(np.uint64)
    skip_high = np.maximum(64 * (word + 1) - stops[probe], 0).astype(np.uint64)
    match_mask = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)

    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    counters = np.zeros((width, len(probe)), np.uint64)
    counters[
        [
            bool((2**width - 1 - radius) >> counter_bit & 1)
            for counter_bit in range(width)
        ]
    ] = _ALL_LANES
    for first_plane in range(0, 64, _PLANES_PER_PRUNING):
        probe_values = fingerprints[probe]
        for plane in range(first_plane, first_plane + _PLANES_PER_PRUNING, 2):
            a, b = (
                planes[bit, word] ^ (probe_values >> bit & 1) * _ALL_LANES
                for bit in (plane, plane + 1)
            )
            carry = (a & b) | (counters[0] & (a ^ b))
            counters[0] ^= a ^ b
            for counter_bit in range(1, width):
                counters[counter_bit], carry = (
                    counters[counter_bit] ^ carry,
                    counters[counter_bit] & carry,
                )
            match_mask &= ~carry
        active = np.flatnonzero(match_mask)
        probe, word, match_mask, counters = (
            probe[active],
            word[active],
            match_mask[active],
            counters[:, active],
        )
    comparison, lane = np.nonzero(_bits(match_mask))
    return probe[comparison], 64 * word[comparison] + lane


def build_fingerprint_links(
    fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return links (``a``, ``b``) between distinct ``fingerprint`` values.

    The links form the same connected components as all pairs within ``radius`` would.
    """
    if not 0 <= radius < 63:
        raise ValueError(f"radius must be from 0 to 62, not {radius!r}")
    require_positive(max_bucket=max_bucket)
    bucket_key = ["mask", "key"]
    # A bucket with f free bits holds at most 2 ** f fingerprints, so splitting terminates.
    is_oversized = (F.col("count") > max_bucket) & (64 - F.bit_count("mask") > radius)
    rows = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    final_buckets = []
    n_oversized = 1
    while n_oversized:
        rows = rows.select("fingerprint", "mask")
        rows = rows.mapInArrow(partial(_split_buckets, radius), rows.schema)
        rows = materialize(rows).withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized, n_oversized = materialize_with_count(
            rows.groupBy(*bucket_key).count().filter(is_oversized)
        )
        final_buckets.append(rows.join(oversized, bucket_key, "left_anti"))
        rows = rows.join(oversized, bucket_key, "left_semi")
    return (
        union_all(final_buckets)
        .repartition(*bucket_key)
        .sortWithinPartitions(*bucket_key, "fingerprint")
        .select("fingerprint", *bucket_key)
        .mapInArrow(partial(_link_buckets, radius), "a BIGINT, b BIGINT")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    require_positive(shingle_words=shingle_words)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    rows = materialize(
        docs.select(
            row_key(), make_text_udf(compute_fingerprints, "long")("text").alias("node")
        )
    )
    exact_groups = rows.groupBy("node").agg(
        F.min("row_key").alias("first_key"),
        F.min("row_key.doc_id").alias("component_id"),
        F.count("*").alias("group_size"),
    )
    exact_groups = materialize(exact_groups)
    distinct_fingerprints = exact_groups.select(F.col("node").alias("fingerprint"))
    links = build_fingerprint_links(distinct_fingerprints, radius, max_bucket)
    resolved = resolve_representatives(exact_groups, merge_components(links))
    groups = resolved.groupBy("leader").agg(
        F.min("first_key").alias("first_key"),
        F.min("component_id").alias("component_id"),
        F.sum("group_size").alias("group_size"),
    )
    grouped = attach(
        rows, attach(resolved.select("node", "leader"), groups, "leader"), "node"
    )
    return grouped.withColumnRenamed("node", "fingerprint")


def _iter_shingle_blocks(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in blocks, so that a huge text is never tokenized all at once."""
    words: list[bytes] = []
    start = n_words = 0
    while start < len(text):
        whitespace = _WHITESPACE_RE.search(text, start + _TEXT_BLOCK_BYTES)
        stop = whitespace.end() if whitespace else len(text)
        # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
        new_words = text[start:stop].lower().split()
        words = words[max(0, len(words) - size + 1) :] + new_words
        start, n_words = stop, n_words + len(new_words)
        yield map(b" ".join, zip(*(words[lag:] for lag in range(size))))
    if 0 < n_words < size:
        yield [b" ".join(words)]


def _bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _split_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint once per mask that extends its own by two blocks of free bits."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy().view(np.uint64)
        for mask in np.unique(masks).tolist():
            free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
            blocks = [
                sum(free_bits[offset :: radius + 2]) for offset in range(radius + 2)
            ]
            members = fingerprints[masks == mask]
            for child_mask in sorted(
                {mask | a | b for a, b in combinations(blocks, 2)}
            ):
                child_masks = np.full(len(members), child_mask, np.uint64).view(
                    np.int64
                )
                yield pa.record_batch({"fingerprint": members, "mask": child_masks})


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link fingerprints within each bucket of a sorted partition, in batches of whole buckets."""
    buffer = np.empty((0, 3), np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, np.column_stack(batch.columns)])
        if len(buffer) >= _ROWS_PER_COMPARISON:
            last_bucket_start = np.argmax((buffer[:, 1:] == buffer[-1, 1:]).all(axis=1))
            yield _build_spanning_links(buffer[:last_bucket_start], radius)
            buffer = buffer[last_bucket_start:]
    yield _build_spanning_links(buffer, radius)


def _build_spanning_links(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Return at most one link per row, to the first fingerprint of its component in the bucket."""
    # Deduplicate rows, since different sequences of splits can produce the same mask.
    rows = rows[np.diff(rows, axis=0, prepend=~rows[:1]).any(axis=1)]
    bucket_ids = np.cumsum(
        np.diff(rows[:, 1:], axis=0, prepend=rows[:1, 1:]).any(axis=1)
    )
    fingerprints = rows[:, 0].copy()
    a, b = find_close_pairs(
        fingerprints.view(np.uint64),
        bucket_ids.searchsorted(bucket_ids, "right"),
        radius,
    )
    roots = label_components(len(fingerprints), a, b)
    is_child = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[roots[is_child]], "b": fingerprints[is_child]}
    )
