"""Convert text to token ids using a pretrained tokenizer file."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from readloom.llm.arrays import (
    segment_bounds,
    from_byte_buffer,
    concat_ranges,
    to_byte_buffer,
    segment_sums,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_LIST = pa.list_(pa.int32())

MAX_REMEMBERED_WORDS = 1_200_000

_WORDS_PER_STRING = 64
_TEXTS_PER_CALL = 256

# The character that represents a space in a byte-level vocabulary.
_SPACE_MARKER = "Ġ"


class WordCache:
    """Cache of token ids by word, backed by fixed-size buffers that reset when full.

    Each hash slot points to the last word stored in it. Lookups compare the stored word to detect
    collisions.
    """

    def __init__(self, capacity: int):
        self._codes = np.random.default_rng(0).integers(
            2**32, size=32 * 256, dtype=np.uint32
        )
        self._entries = np.zeros(3 * capacity, np.int32)
        # Contiguous buffers for word bytes and token ids. Entry 0 is the empty word.
        self._values = np.empty(11 * capacity, np.uint8), np.empty(
            5 * capacity, np.int32
        )
        self._bounds = np.zeros((2, capacity + 1), np.int32)
        self._size = 1

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return token ids for distinct words, calling ``encode`` only on cache misses."""
        data, bounds = to_byte_buffer(words)
        lengths = np.diff(bounds)
        byte_hashes = self._codes[
            concat_ranges(np.zeros_like(lengths), lengths) % 32 * 256 + data
        ]
        slots = segment_sums(byte_hashes, lengths) % len(self._entries)
        entries, (word_bounds, id_bounds) = (
            self._entries[slots],
            self._bounds[:, : self._size + 1],
        )
        cached_words = from_byte_buffer(self._values[0], word_bounds, pa.string()).take(
            entries
        )
        cached_ids = pa.ListArray.from_arrays(id_bounds, self._values[1]).take(entries)
        misses = pc.indices_nonzero(pc.not_equal(cached_words, words)).to_numpy()
        new_ids = encode(words.take(misses))
        indices = np.arange(len(words))
        indices[misses] = len(words) + np.arange(len(misses))
        self._store(words.take(misses), new_ids, slots[misses])
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _store(self, words: pa.Array, ids: pa.ListArray, slots: np.ndarray) -> None:
        buffers = to_byte_buffer(words), (ids.values.to_numpy(), ids.offsets.to_numpy())
        first, last = self._size, self._size + len(words)
        for values, bounds, (new_values, new_bounds) in zip(
            self._values, self._bounds, buffers
        ):
            end = int(bounds[first]) + len(new_values)
            if last >= len(bounds) or end > len(values):
                self._entries[:], self._size = 0, 1
                return
            values[bounds[first] : end] = new_values
            bounds[first : last + 1] = bounds[first] + new_bounds
        self._entries[slots], self._size = np.arange(first, last), last


class Encoder:
    """Encode texts to the same ids as the tokenizers library, without adding special tokens.

    Byte-level tokenizers never merge across word boundaries, so each distinct word is encoded once
    and each text is assembled from those ids. This gives the same result several times faster.
    Other tokenizers encode whole texts. As in the library, a special token that appears literally
    in a text is encoded as that token's id.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(self._tokenizer)
        self._memory = WordCache(MAX_REMEMBERED_WORDS)
        vocabulary = self._tokenizer.get_vocab()
        self._has_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._has_space[
            [
                token_id
                for token, token_id in vocabulary.items()
                if _SPACE_MARKER in token
            ]
        ] = True

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each non-null text, with ``end_id`` appended."""
        data, bounds = to_byte_buffer(texts)
        splits = np.zeros(len(data) + 1, bool)
        if self._by_word:
            splits[: len(data)] = _find_word_starts(data, bounds)
            # Added tokens are matched before word splitting, so don't split in or next to them.
            for token in self._tokenizer.get_added_tokens_decoder().values():
                pattern = re.compile(re.escape(token.content.encode()))
                start = 0
                while match := pattern.search(data, start):
                    splits[max(match.start() - 1, 0) : match.end() + 1] = False
                    start = match.start() + 1
        splits[bounds] = True
        splits = np.flatnonzero(splits)
        segments = from_byte_buffer(data, splits, pa.string()).dictionary_encode()
        encode_fn = self._remembered if self._by_word else self._from_library
        ids = encode_fn(segments.dictionary).take(segments.indices)
        offsets = ids.offsets.to_numpy()[splits.searchsorted(bounds)]
        values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            (offsets + np.arange(len(offsets))).astype(np.int32), values
        )

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        return self._memory.ids_of(words, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating space-prefixed alphabetic ones to halve tokenizer work."""
        is_alpha = pc.match_substring_regex(words, r"^ \p{L}+$").to_numpy(
            zero_copy_only=False
        )
        data, bounds = to_byte_buffer(words.filter(is_alpha))
        joined_words = from_byte_buffer(
            data, np.append(bounds[:-1:_WORDS_PER_STRING], len(data)), pa.string()
        )
        flat_ids = self._from_library(joined_words).values
        word_offsets = np.append(
            np.flatnonzero(self._has_space[flat_ids.to_numpy()]), len(flat_ids)
        )
        alpha_ids = pa.ListArray.from_arrays(word_offsets.astype(np.int32), flat_ids)
        ids = pa.concat_arrays([self._from_library(words.filter(~is_alpha)), alpha_ids])
        return ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _from_library(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], ID_LIST)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST)
            )
        return pa.concat_arrays(id_batches)


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], Encoder]:
    """Return a factory that caches one encoder per Python worker for reuse across tasks.

    The tokenizer file is read on the driver. It defaults to ``DEFAULT_TOKENIZER`` in the directory
    set by the ``TOKENIZER_DIR`` environment variable.
    """
    if not tokenizer_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer_path, or a TOKENIZER_DIR with {DEFAULT_TOKENIZER}"
        )
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def checksums(id_lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each id list, encoded as little-endian unsigned 32-bit integers."""
    values = id_lists.flatten().to_numpy().astype("<u4")
    bounds = segment_bounds(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ).tolist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in zip(bounds, bounds[1:])],
        pa.int64(),
    )


def ids_crc32(id_lists: Column | str) -> Column:
    """Apply ``checksums`` to a column as an Arrow UDF."""
    return F.arrow_udf(checksums, "long")(id_lists)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(tokenizer.model, BPE)
        and not tokenizer.model.dropout
        and tokenizer.token_to_id(_SPACE_MARKER) is not None
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )


def _find_word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the byte-level regex starts a word regardless of context."""
    starts = np.zeros(len(data), bool)
    kinds = _BYTE_KINDS[data]
    # Prevent the first byte of a text from affecting splits at the end of the previous text.
    kinds[bounds[bounds < len(data)]] = _MAYBE_SPACE
    starts[:-1] = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & (
        kinds[1:] != _MAYBE_SPACE
    )
    starts[1:] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _PUNCTUATION)
    starts[1:] |= (data[:-1] == 0x0A) & (kinds[1:] != _MAYBE_SPACE)
    return starts


def _classify_byte(byte: int) -> int:
    # In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
    if byte <= 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3):
        return _MAYBE_SPACE
    if chr(byte) in ascii_letters:
        return _LETTER
    return _PUNCTUATION if chr(byte) in punctuation else _OTHER


_MAYBE_SPACE, _LETTER, _PUNCTUATION, _OTHER = range(4)
_BYTE_KINDS = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
