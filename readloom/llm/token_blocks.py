"""Pack texts into blocks of word tokens for ``katz`` to count and score.

A block's first part holds document metadata: id, null-id flag, training flag and token count. The
second holds the tokens. Initially each token is an index into the third part, the hashes of the
block's distinct words. After the vocabulary lookup, each token is a word id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.llm.arrays import iter_chunks, hash_words, segment_starts
from readloom.llm.packets import (
    BLOCK_SCHEMA,
    Parts,
    Rows,
    distinct,
    create_blocks,
    pack,
    stack_columns,
    unpack,
)

TOKENS_PER_BLOCK = 1 << 19

# Ids of an out-of-vocabulary word, the start-of-text marker and the most frequent word.
UNKNOWN, BEGIN, FIRST_WORD = range(3)

_END_HASH = 0

# Tokenize texts in chunks small enough for the working arrays to stay in the CPU cache.
_CACHED_BYTES = 1 << 17


def build_text_blocks(
    docs: DataFrame, is_training: Column, tokens_per_block: int
) -> DataFrame:
    """Pack whole documents, each with an end marker, into blocks of about ``tokens_per_block``."""

    def iter_block_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Parts]:
        documents, tokens = [], []
        for rows, texts in iter_chunks(batches, min(_CACHED_BYTES, tokens_per_block)):
            (hashes, sizes), ids = hash_words(texts), rows["doc_id"]
            metadata = ids.fill_null(0), ids.is_null(), rows["teaches"].fill_null(False)
            documents.append(stack_columns(*map(np.array, metadata), sizes + 1))
            tokens.append(np.insert(hashes, np.cumsum(sizes), _END_HASH))
            if sum(map(len, tokens)) >= tokens_per_block:
                yield _pack_parts(documents, tokens)
                documents, tokens = [], []
        if documents:
            yield _pack_parts(documents, tokens)

    texts = docs.select(
        F.col("doc_id").cast("long"), "text", is_training.alias("teaches")
    )
    return texts.mapInArrow(
        lambda batches: create_blocks(iter_block_parts(batches)), BLOCK_SCHEMA
    )


def count_tokens(_: int, parts: Parts) -> pa.RecordBatch:
    """Return one row whose ``tokens`` column is the block's number of training tokens."""
    return pa.record_batch({"tokens": [np.count_nonzero(_training_mask(parts))]})


def words_of(parts: Parts) -> Rows:
    """Return the hashes of a block's distinct words."""
    return unpack(parts[2])


def tally_words(parts: Parts) -> tuple[Rows, np.ndarray]:
    """Return the distinct word hashes in a block's training documents, and their counts."""
    counts = np.bincount(unpack(parts[1])[0].view(np.int64)[_training_mask(parts)])
    present = np.flatnonzero(counts)
    return words_of(parts).take(present, axis=1), counts.take(present)


def assign_word_ids(parts: Parts, word_ids: Rows) -> Parts:
    """Replace a block's local word indices with the corresponding ``word_ids``."""
    return [parts[0], pack(word_ids[0][unpack(parts[1]).view(np.int64)])]


def ngrams_of(parts: Parts, order: int) -> Rows:
    """Return the n-gram of length ``order`` ending at each token of a block of word ids."""
    doc_starts, (tokens,) = segment_starts(unpack(parts[0])[-1].view(np.int64)), unpack(
        parts[1]
    )
    ngrams = np.empty((order, len(tokens)), np.uint64)
    ngrams[-1] = tokens
    for column in reversed(range(order - 1)):
        ngrams[column, 1:] = ngrams[column + 1, :-1]
        ngrams[column, doc_starts] = BEGIN
    return ngrams


def extract_training_ngrams(parts: Parts, order: int) -> Rows:
    """Return the n-grams of a block's training documents."""
    return ngrams_of(parts, order).compress(_training_mask(parts), axis=1)


def _training_mask(parts: Parts) -> np.ndarray:
    is_training, sizes = unpack(parts[0])[-2:].view(np.int64)
    return np.repeat(is_training > 0, sizes)


def _pack_parts(documents: list[Rows], tokens: list[np.ndarray]) -> Parts:
    words, word_indices = distinct(np.concatenate(tokens)[None])
    return [pack(np.hstack(documents)), pack(stack_columns(word_indices)), pack(words)]
