"""Bloom filter joins that avoid shuffling most rows when few of them have a match.

A key set that is too large to broadcast is stored in a blocked Bloom filter: a table of 64-bit
words in which each key sets three bits of one word. A row whose bits are not all set cannot match.
The remaining rows go through a regular join, so the result is exact at any false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.frames import union_all

_MAX_BROADCAST_ROWS = 10_000

# Gives a false positive rate of about 4%, which rises once the filter reaches its maximum size.
_KEYS_PER_WORD = 8
_MAX_FILTER_WORDS = 2_000_000


def sparse_join(
    df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to ``small_df``. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``.

    ``small_df`` is counted eagerly, so it should be materialized. ``df`` may be scanned twice.
    """
    num_keys = small_df.count()
    if num_keys <= _MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(small_df), list(on), how)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, small_df, on, num_keys)
    joined_df = candidates_df.join(small_df, list(on), how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else union_all([joined_df, unmatched_df])
    )


def prefilter_matches(
    df: DataFrame, small_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the rows that may match ``small_df``, without shuffling ``df``.

    The result may include false positives. ``small_df`` should be materialized.
    """
    num_keys = small_df.count()
    if num_keys <= _MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(small_df), list(on), "left_semi")
    return _split_by_bloom_filter(df, small_df, on, num_keys)[0]


def _split_by_bloom_filter(
    df: DataFrame, small_df: DataFrame, on: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches."""
    # Hashes depend on the input type, so cast both sides to their common wider type.
    key_schema = df.select(*on).union(small_df.select(*on)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    word_index = F.pmod(
        F.shiftright(key_hash, 18),
        F.lit(min(num_keys // _KEYS_PER_WORD, _MAX_FILTER_WORDS)),
    )
    mask = F.lit(0).cast("long")
    for shift in (0, 6, 12):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter_df = small_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(may_match).select(df.columns), probed_df.filter(
        ~may_match
    ).select(df.columns)
