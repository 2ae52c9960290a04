"""Distributed counts and lookups on integer keys, for tables with one row per word of the corpus.

With one Spark row per key, every shuffle would be several times the size of the corpus, so keys are
batched. A *block* is one Spark row holding half a million keys, and a *packet* is the data a block
sends to one shard. Both store compressed byte planes, at about two bytes per number. Each block
merges duplicate keys first, so even the hottest key is sent to its shard only once per block.

A block sends to at most ``fan_out`` destinations. With more shards than that, packets are routed
over several hops, as in a butterfly network, and are merged and split again at each hop. This keeps
the packet size independent of the number of shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from readloom.functions.frames import repartition_for_fan_out, union_all
from readloom.llm.arrays import segment_bounds, concat_ranges
from readloom.sources.scratch import materialize, release

BLOCK_SCHEMA = "block BIGINT, parts ARRAY<BINARY>"
FAN_OUT = 256

# Blocks are already compressed, and are large enough that Parquet must check sizes after every row.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_PACKET_SCHEMA = "shard BIGINT, data BINARY"

# Prime, so that block ids from different tasks spread across shards for any shard count.
_BLOCKS_PER_TASK = 2**31 - 1

# A table stored as a uint64 array of shape (n_columns, n_rows).
Rows = np.ndarray

# The payload of a block: a list of ``Rows``, each serialized with ``pack``.
Parts = list[bytes]


def pack(rows: Rows) -> bytes:
    """Serialize rows as compressed byte planes, storing each column's shared high bytes once."""
    return _pack_slices(rows, [0, rows.shape[1]])[0]


def unpack(*packed: bytes) -> Rows:
    """Deserialize one or more outputs of ``pack`` and concatenate their rows."""
    buffers = list(map(zstandard.ZstdDecompressor().decompress, packed))
    n_columns = int(np.frombuffer(buffers[0], np.uint64, 1)[0])
    header_size = 16 * (n_columns + 1)
    headers = np.frombuffer(
        b"".join(buffer[:header_size] for buffer in buffers), np.uint64
    )
    headers = headers.reshape(len(buffers), -1)
    sizes = headers[:, -1].astype(np.int64)
    widths = headers[:, 1 : n_columns + 1].astype(np.int64)
    max_widths = widths.max(axis=0)
    bounds = segment_bounds(sizes).tolist()

    column = np.repeat(np.arange(n_columns), max_widths)
    byte = concat_ranges(0 * max_widths, max_widths)
    planes = np.zeros((len(byte), bounds[-1]), np.uint8)
    for buffer, present, (start, stop) in zip(
        buffers, byte < widths[:, column], pairwise(bounds)
    ):
        if len(buffer) > header_size:
            payload = np.frombuffer(buffer, np.uint8, offset=header_size)
            planes[present, start:stop] = payload.reshape(-1, stop - start)

    rows = np.zeros((n_columns, bounds[-1]), np.uint64)
    for plane, col_idx, byte_idx in zip(planes, column, byte):
        rows[col_idx].view(np.uint8)[byte_idx::8] = plane
    for values, bases in zip(rows, headers[:, n_columns + 1 : -1].T):
        if bases.any():
            values += bases[0] if (bases == bases[0]).all() else np.repeat(bases, sizes)
    return rows


def stack_columns(*columns: np.ndarray) -> Rows:
    """Stack columns or ``Rows`` into one ``Rows``. Doubles are bit-cast rather than converted."""
    bits = [
        column.view(np.uint64) if column.dtype == float else column
        for column in columns
    ]
    return np.vstack(bits, dtype=np.uint64, casting="unsafe")


class _SortedRows:
    """The stable lexicographic sort ``order`` of rows, and the ``starts`` of runs of equal rows.

    Random access is much slower than sorting plain integers, so the columns are bit-packed into as
    few 64-bit words as possible. Each pass sorts one word with the row index in its low bits.
    """

    def __init__(self, columns: Sequence[np.ndarray]):
        self._width = len(columns)
        n_rows = len(columns[0])
        index_bits = n_rows.bit_length()
        indices = np.arange(n_rows, dtype=np.uint64)
        words = [np.zeros(n_rows, np.uint64)]
        self._fields = []
        word_shift = index_bits
        for col_idx in reversed(range(self._width)):
            col_shift = 0
            col_bits = int(columns[col_idx].max(initial=0)).bit_length()
            while col_shift < col_bits:
                if word_shift == 64:
                    words = [*words, np.zeros(n_rows, np.uint64)]
                    word_shift = index_bits
                n_bits = min(col_bits - col_shift, 64 - word_shift)
                words[-1] |= (
                    columns[col_idx] >> col_shift if col_shift else columns[col_idx]
                ) << word_shift
                self._fields.append(
                    (col_idx, col_shift, len(words) - 1, word_shift, n_bits)
                )
                col_shift = col_shift + n_bits
                word_shift = word_shift + n_bits

        self._words = []
        index_mask = (1 << index_bits) - 1
        for word in words:
            word = word.take(self.order) if self._words else word
            word |= indices
            word.sort()
            permutation = (word & index_mask).view(np.int64)
            self._words = [
                *(prev_word.take(permutation) for prev_word in self._words),
                word,
            ]
            self.order = (self._words[0] & index_mask).view(np.int64)
        self._is_first = np.arange(n_rows) == 0
        for word in self._words:
            self._is_first[1:] |= (word[1:] ^ word[:-1]) > index_mask
        self.starts = np.flatnonzero(self._is_first)

    def distinct(self, spare_columns: int = 0) -> Rows:
        """Return the distinct rows, with ``spare_columns`` zero-filled columns appended."""
        rows = np.zeros((self._width + spare_columns, len(self.starts)), np.uint64)
        words = [word.take(self.starts) for word in self._words]
        for col_idx, col_shift, word, word_shift, n_bits in self._fields:
            field = words[word] >> word_shift
            field &= (1 << n_bits) - 1
            rows[col_idx] |= field << col_shift if col_shift else field
        return rows

    def places(self) -> np.ndarray:
        """Return each input row's index among the distinct rows (the inverse indices)."""
        inverse = np.empty(len(self.order), np.int32)
        inverse[self.order] = np.cumsum(self._is_first, dtype=np.int32) - 1
        return inverse


def run_starts(rows: Rows) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_first = np.ones(rows.shape[1], bool)
    is_first[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    return np.flatnonzero(is_first)


def distinct(keys: Sequence[np.ndarray]) -> tuple[Rows, np.ndarray]:
    """Return the distinct rows in ascending order, and each input row's index among them."""
    sorted_rows = _SortedRows(keys)
    return sorted_rows.distinct(), sorted_rows.places()


def count_by_key(keys: Sequence[np.ndarray], counts: np.ndarray | None = None) -> Rows:
    """Return the sorted distinct keys plus a column summing their ``counts`` (default 1 per row)."""
    sorted_rows = _SortedRows(keys)
    rows = sorted_rows.distinct(spare_columns=1)
    if counts is None:
        rows[-1] = np.diff(sorted_rows.starts, append=len(sorted_rows.order))
    else:
        rows[-1] = np.add.reduceat(counts.take(sorted_rows.order), sorted_rows.starts)
    return rows


def find_key_indices(
    sorted_keys: Sequence[np.ndarray], keys: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each key's index in the ascending, distinct ``sorted_keys``, or -1 if it is missing."""
    if not (size := len(sorted_keys[0])):
        return np.full(len(keys[0]), -1)
    widths = [
        int(max(a.max(), b.max(initial=0))).bit_length()
        for a, b in zip(sorted_keys, keys)
    ]
    if sum(widths) > 64:
        codes = _SortedRows(np.hstack([sorted_keys, keys])).places()
        sorted_codes = codes[:size]
        query_codes = codes[size:]
    else:
        sorted_codes = sorted_keys[0]
        query_codes = keys[0]
        for width, a, b in zip(widths[1:], sorted_keys[1:], keys[1:]):
            sorted_codes = sorted_codes << width | a
            query_codes = query_codes << width | b
    indices = sorted_codes.searchsorted(query_codes, "right") - 1
    indices[sorted_codes.take(indices) != query_codes] = -1
    return indices


def create_blocks(payloads: Iterable[Parts]) -> Iterator[pa.RecordBatch]:
    """Yield one block per payload, with block ids that are unique across tasks."""
    for block_id, parts in enumerate(
        payloads, TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    ):
        yield _to_record_batch(block_id, parts)


def flat_map_blocks(
    blocks: DataFrame, func: Callable[[int, Parts], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each block's id and parts, and return all resulting rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, parts in zip(batch["block"].to_pylist(), batch["parts"]):
                yield func(block_id, parts.as_py())

    return blocks.mapInArrow(process_batches, schema)


def map_blocks(blocks: DataFrame, func: Callable[[Parts], Parts]) -> DataFrame:
    """Apply ``func`` to each block's parts, preserving block ids."""
    return flat_map_blocks(
        blocks,
        lambda block_id, parts: _to_record_batch(block_id, func(parts)),
        BLOCK_SCHEMA,
    )


class ShardedTable(NamedTuple):
    """A lookup table with one block per shard in each of its ``layers``, sharded by ``hash_of``.

    ``look_up`` returns the values for keys given one shard's parts. An empty shard has no parts.
    """

    layers: list[DataFrame]
    hash_of: Callable[[Rows], np.ndarray]
    look_up: Callable[[Parts, Rows], Rows]


@dataclass(frozen=True)
class ShardRouter:
    """Routes packets to and from tables partitioned into ``size`` shards."""

    size: int
    fan_out: int = FAN_OUT

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the shard for each hash or block id."""
        return _fast_mod(values, self.size)

    def add_up(
        self,
        blocks: DataFrame,
        extract_counts: Callable[[Parts], tuple[Rows, np.ndarray | None]],
        hash_keys: Callable[[Rows], np.ndarray],
    ) -> DataFrame:
        """Sum ``extract_counts`` results by key over all ``blocks``, into one block per shard."""

        def pre_aggregate(block_id: int, parts: Parts) -> pa.RecordBatch:
            keys, counts = extract_counts(parts)
            return self.packets(
                count_by_key([self.of(hash_keys(keys)), *keys], counts), block_id
            )

        def merge_counts(packets: pa.Table) -> pa.Table:
            rows = unpack(*packets["data"].to_pylist())
            return pa.table(
                _to_record_batch(
                    int(rows[0, 0]), [pack(count_by_key(rows[1:-1], rows[-1]))]
                )
            )

        return self._delivered(
            flat_map_blocks(blocks, pre_aggregate, _PACKET_SCHEMA)
        ).applyInArrow(merge_counts, BLOCK_SCHEMA)

    def consult(
        self,
        blocks: DataFrame,
        extract_keys: Callable[[Parts], Rows],
        table: ShardedTable,
        apply_values: Callable[[Parts, Rows], Parts],
        n_passes: int = 1,
    ) -> Iterator[DataFrame]:
        """Look up each block's keys in ``table`` and update the block with ``apply_values``.

        Keys from ``extract_keys`` are deduplicated and sent to their shards, and only values are
        sent back. The work is split into ``n_passes``, each shuffling only its share of the data.
        Materialize each yielded DataFrame before requesting the next.
        """
        layers, hash_keys, look_up = table

        def serve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
            if not requests.num_rows:
                return requests
            rows = unpack(*requests["data"].to_pylist())
            parts = sum(shard.sort_by("layer")["parts"].to_pylist(), [])
            values = look_up(parts, rows[2:])
            shard_id = int(rows[0, 0])
            rows = stack_columns(self.of(rows[1]), rows[1], rows[0], values)
            return pa.table(self.packets(rows, shard_id))

        def fetch_replies(pass_idx: int) -> DataFrame:
            def build_requests(block_id: int, parts: Parts) -> pa.RecordBatch:
                shards = self.of(hash_keys(keys := extract_keys(parts)))
                if n_passes > 1:
                    selected = np.flatnonzero(_fast_mod(shards, n_passes) == pass_idx)
                    shards = shards.take(selected)
                    keys = keys.take(selected, axis=1)
                sender = np.broadcast_to(np.uint64(0), len(shards))
                rows = _SortedRows([shards, sender, *keys]).distinct()
                rows[1] = block_id
                return self.packets(rows, block_id)

            table_blocks = union_all(
                layer.withColumn("layer", F.lit(n)) for n, layer in enumerate(layers)
            )
            requests = self._delivered(
                flat_map_blocks(blocks, build_requests, _PACKET_SCHEMA)
            )
            cogrouped = requests.cogroup(
                self._at_home(table_blocks, pass_idx, n_passes)
            )
            return cogrouped.applyInArrow(serve_requests, _PACKET_SCHEMA)

        def apply_replies(shard_blocks: pa.Table, packets: pa.Table) -> pa.Table:
            batches = []
            replies = packets.num_rows and unpack(*packets["data"].to_pylist())
            for block_id, parts in zip(
                shard_blocks["block"].to_pylist(), shard_blocks["parts"]
            ):
                keys = extract_keys(parts := parts.as_py())
                inverse = _SortedRows([self.of(hash_keys(keys)), *keys]).places()
                values = (
                    _gather_replies(block_id, replies)
                    if len(inverse)
                    else look_up([], keys)
                )
                batches.append(
                    _to_record_batch(
                        block_id, apply_values(parts, values.take(inverse, axis=1))
                    )
                )
            return pa.Table.from_batches(batches)

        replies = [
            self._forwarded(fetch_replies(pass_idx)) for pass_idx in range(n_passes)
        ]
        replies = (
            [materialize(df, **BLOCK_WRITE_OPTIONS) for df in replies]
            if n_passes > 1
            else replies
        )
        for pass_idx in range(n_passes):
            pass_replies = _group_by_shard(
                union_all(replies).filter(F.col("shard") % n_passes == pass_idx)
            )
            yield self._at_home(blocks, pass_idx, n_passes).cogroup(
                pass_replies
            ).applyInArrow(apply_replies, BLOCK_SCHEMA)
        release(*replies)

    def packets(self, rows: Rows, sender: int, hop: int = 0) -> pa.RecordBatch:
        """Split rows into packets for one hop, preserving order. Column 0 is the target shard."""
        span = self._spans[hop]
        next_shards = rows[0] // span * span + sender % span if span > 1 else rows[0]
        # Replies already form one run per request packet, so only sort when there are many runs.
        if len(starts := run_starts(next_shards[None])) > 2 * self.fan_out:
            order = _SortedRows([next_shards]).order
            rows = rows.take(order, axis=1)
            next_shards = next_shards.take(order)
            starts = run_starts(next_shards[None])
        data = pa.array(
            _pack_slices(rows, [*starts.tolist(), len(next_shards)]), pa.binary()
        )
        return pa.record_batch(
            {"shard": next_shards[starts].astype(np.int64), "data": data}
        )

    @property
    def _spans(self) -> list[int]:
        """For each hop, the size of the contiguous shard range that a row is routed into."""
        spans = [1]
        while spans[0] * self.fan_out < self.size:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _forwarded(self, packets: DataFrame, hop: int = 1) -> DataFrame:
        """Route first-hop packets through the intermediate hops, up to the final shuffle."""

        def forward(incoming: pa.Table) -> pa.Table:
            rows = unpack(*incoming["data"].to_pylist())
            return pa.table(self.packets(rows, incoming["shard"][0].as_py(), hop))

        if hop == len(self._spans):
            return packets
        return self._forwarded(
            _group_by_shard(packets).applyInArrow(forward, _PACKET_SCHEMA), hop + 1
        )

    def _delivered(self, packets: DataFrame) -> GroupedData:
        return _group_by_shard(self._forwarded(packets))

    def _at_home(self, blocks: DataFrame, pass_idx: int, n_passes: int) -> GroupedData:
        sharded = blocks.withColumn("shard", F.col("block") % self.size)
        return _group_by_shard(sharded.filter(F.col("shard") % n_passes == pass_idx))


def _pack_slices(rows: Rows, bounds: list[int]) -> list[bytes]:
    """Serialize each slice between consecutive ``bounds`` like ``pack``, in a single pass."""
    lows, highs = (
        rows.min(axis=1, initial=2**64 - 1).tolist(),
        rows.max(axis=1, initial=0).tolist(),
    )
    # High-order bytes shared by all values in a column are stored once, in the header.
    widths = [((low ^ high).bit_length() + 7) // 8 for low, high in zip(lows, highs)]
    lows = [low >> 8 * width << 8 * width for low, width in zip(lows, widths)]
    planes = np.empty((sum(widths), rows.shape[1]), np.uint8)
    contiguous = np.ascontiguousarray(rows)
    sources = (
        (column, byte)
        for column, width in zip(contiguous, widths)
        for byte in range(width)
    )
    for plane, (column, byte) in zip(planes, sources):
        plane[:] = column.view(np.uint8)[byte::8]
    # Byte planes benefit from entropy coding and long runs, so skip searching for short matches.
    params = zstandard.ZstdCompressionParameters.from_level(1, hash_log=8, min_match=7)
    compress = zstandard.ZstdCompressor(compression_params=params).compress
    header = np.array([len(rows), *widths, *lows], np.uint64).tobytes()
    return [
        compress(
            header
            + (stop - start).to_bytes(8, "little")
            + planes[:, start:stop].tobytes()
        )
        for start, stop in pairwise(bounds)
    ]


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using scalar division, which is several times faster in NumPy."""
    return values - values // divisor * divisor


def _group_by_shard(df: DataFrame) -> GroupedData:
    # The two sides of a cogroup need distinct column references, even if they share a source table.
    return repartition_for_fan_out(df.toDF(*df.columns), "shard").groupBy("shard")


def _to_record_batch(block_id: int, parts: Parts) -> pa.RecordBatch:
    return pa.record_batch({"block": [block_id], "parts": [parts]})


def _gather_replies(block_id: int, replies: Rows) -> Rows:
    """Return the values sent to one block, ordered by shard to align with its distinct keys."""
    starts = run_starts(replies[1:3])
    sizes = np.diff(starts, append=replies.shape[1])
    in_block = replies[1, starts] == block_id
    order = np.argsort(replies[2, starts[in_block]])
    return replies[3:].take(
        concat_ranges(starts[in_block][order], sizes[in_block][order]), axis=1
    )
