"""Working on many texts at once inside a task, with Arrow and NumPy."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Working arrays take some tens of bytes per character, so texts are handled this many at a time.
CHUNK_BYTES = 1 << 20

# Words up to this long are hashed side by side, eight bytes at a time, and longer ones one by one.
_SHORT_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """The words of several texts, in order, as ``ids`` into their distinct ``spellings``."""

    spellings: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of the text that holds it."""
        return owners(self.counts)


def chunk_bounds(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of about ``chunk_bytes``. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    firsts = np.flatnonzero(
        np.diff(segment_starts(sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """A task's rows in chunks, each with its ``text`` column, in which null has become empty."""
    for batch in batches:
        for bounds in chunk_bounds(batch["text"], chunk_bytes):
            yield batch[bounds], _fill_null_strings(batch["text"][bounds])
        _release_unused_memory()


def iter_text_blocks(
    texts: pa.Array, cut_after: re.Pattern
) -> Iterator[tuple[int, pa.Array]]:
    """A chunk in blocks of consecutive texts, each block with the row of its first.

    A text far longer than a chunk comes alone, in pieces that end with a match of ``cut_after``.
    """
    first = 0
    for row in np.flatnonzero(
        pc.binary_length(texts).to_numpy() > CHUNK_BYTES
    ).tolist():
        if first < row:
            yield first, texts[first:row]
        text = texts[row].as_py()
        start = 0
        first = row + 1
        while start < len(text):
            cut = cut_after.search(text, start + CHUNK_BYTES)
            stop = cut.end() if cut else len(text)
            yield row, pa.array([text[start:stop]], pa.string())
            start = stop
    if first < len(texts):
        yield first, texts[first:]


def transform_texts(
    texts: pa.Array, rewrite: Callable[[pa.Array], pa.Array], cut_after: re.Pattern
) -> pa.Array:
    """The texts after ``rewrite`` has been applied to them ``in_blocks``."""
    blocks = [
        (first, rewrite(some)) for first, some in iter_text_blocks(texts, cut_after)
    ]
    rows = np.concatenate([first + np.arange(len(some)) for first, some in blocks])
    pieces = pa.concat_arrays([some for _, some in blocks])
    return pc.binary_join(to_list_array(pieces, np.bincount(rows)), "")


def merge_counts(
    tallies: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """One tally of ascending, distinct keys and their counts, from several."""

    def add(*both: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*both))
        keys, places = np.unique(keys, return_inverse=True)
        return keys, np.bincount(places, counts).astype(np.int64)

    return reduce(add, tallies)


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that gives ``compute`` chunks of texts, in which null has become empty."""

    def apply(texts: pa.Array) -> pa.Array:
        _release_unused_memory()
        return pa.concat_arrays(
            [
                compute(_fill_null_strings(texts[bounds]))
                for bounds in chunk_bounds(texts)
            ]
        )

    return F.arrow_udf(apply, returns)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.record_batch(fields).to_struct_array()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the bounds between them, from 0 to the end."""
    large = values.cast(pa.large_binary())
    _, offsets, data = large.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large.offset : large.offset + len(large) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The strings or binary values that lie between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end, each followed by a line feed, and their lengths including it."""
    strings = texts.to_pylist()
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return codes, np.fromiter(map(len, strings), np.int64, len(strings)) + 1


def from_code_points(codes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The texts for which ``code_points`` gives these codes and lengths."""
    joined = codes.tobytes().decode("utf-32-le")
    bounds = segment_bounds(lengths).tolist()
    return pa.array(
        [joined[a : b - 1] for a, b in zip(bounds, bounds[1:])], pa.string()
    )


def classify_code_points(
    codes: np.ndarray, classify: Callable[[str], int], dtype: type
) -> np.ndarray:
    """``classify`` applied to every code point, though called only once for each distinct one."""
    present = np.zeros(int(codes.max(initial=0)) + 1, bool)
    present[codes] = True
    table = np.zeros(len(present), dtype)
    table[present] = [classify(chr(code)) for code in np.flatnonzero(present)]
    return table[codes]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or a control character from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of characters between blanks."""
    data, bounds = to_byte_buffer(texts)
    inside = ~is_whitespace(data)
    firsts, sizes = _find_runs(inside, bounds)
    words = from_byte_buffer(
        data[inside], segment_bounds(sizes), pa.string()
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.diff(firsts.searchsorted(bounds))
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run between blanks with A to Z in lower case, and each text's count."""
    data, bounds = to_byte_buffer(pc.ascii_lower(texts))
    firsts, sizes = _find_runs(~is_whitespace(data), bounds)
    eights = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = mix(sizes.astype(np.uint64))
    longer = np.arange(len(sizes))
    for done in range(0, _SHORT_WORD_BYTES, 8):
        left = sizes[longer] - done
        beyond_the_word = (8 * (8 - left).clip(0)).astype(np.uint64)
        hashes[longer] = mix(
            hashes[longer] ^ eights[firsts[longer] + done] << beyond_the_word
        )
        longer = longer[left > 8]
    for word in longer:
        hashes[word] = xxh3_64_intdigest(
            data[firsts[word] : firsts[word] + sizes[word]]
        )
    return hashes, np.diff(firsts.searchsorted(bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers, scrambled one to one by the finaliser of SplitMix64."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_list_array(values: np.ndarray, sizes: Sequence[int]) -> pa.ListArray:
    """Consecutive lists of these sizes."""
    return pa.ListArray.from_arrays(segment_bounds(sizes).astype(np.int32), values)


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node from 0 on, the smallest one that the links between ``a`` and ``b`` lead to."""
    root = np.arange(n_nodes)
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def segment_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin if laid end to end, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_starts(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin if laid end to end."""
    return segment_bounds(sizes)[:-1]


def owners(sizes: np.ndarray) -> np.ndarray:
    """For each element of runs of these sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of whole numbers with these starts and sizes, end to end."""
    return np.repeat(starts - segment_starts(sizes), sizes) + np.arange(sizes.sum())


def segment_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run of ``values``, which is 0 for an empty one."""
    sums = np.zeros(len(sizes), dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, segment_starts(sizes)[sizes > 0], dtype=dtype
    )
    return sums


def _find_runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``inside`` bytes begin, and their sizes. None crosses any of the bounds."""
    # Entry i tells whether bytes i - 1 and i belong to the same run.
    joined = np.concatenate([[False], inside[:-1] & inside[1:], [False]])[
        : len(inside) + 1
    ]
    joined[bounds] = False
    firsts = np.flatnonzero(inside & ~joined[:-1])
    lasts = np.flatnonzero(inside & ~joined[1:])
    return firsts, lasts - firsts + 1


def _release_unused_memory() -> None:
    """A Python worker outlives its task, and would otherwise keep the most that it ever needed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _fill_null_strings(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.string()).fill_null("")
