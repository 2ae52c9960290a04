"""Pack documents into as few fixed-length training sequences as possible.

Pieces shorter than a full sequence are sorted by length and assigned round-robin to pools of
bounded size, so every pool has the corpus's length distribution. Each pool is packed by several
islands of a grouping genetic algorithm. An epoch is one Spark stage with one group per island. In
the shuffle between epochs, each island's best packing migrates to the next island in a ring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readloom.algorithms.numbering import add_row_numbers
from readloom.functions.arguments import require_positive
from readloom.functions.frames import repartition_for_fan_out, top_k, union_all
from readloom.llm.arrays import segment_bounds, iter_chunks, owners, concat_ranges
from readloom.llm.frames import hint_hash_join_if_small
from readloom.llm.genetic_packing import Island
from readloom.llm.tokenizing import ID_LIST, checksums, make_encoder_factory
from readloom.sources.scratch import materialize, materialize_with_metrics

_PIECE_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)
_POPULATION_SCHEMA = "pool BIGINT, island INT, lengths ARRAY<INT>, packing ARRAY<INT>, bins BIGINT, evenness BIGINT"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings. Each island keeps ``population`` packings and breeds ``children`` per epoch."""

    pool_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 60


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    eos_id: int,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of at most ``capacity``.

    Only documents over ``capacity`` tokens are split, and only the first piece may be short. Returns
    doc_id, piece, start, length, ids_crc32 and, if ``with_ids`` is set, token_ids. A null or empty
    text yields just ``eos_id``. Every row gets its own pieces, even if its ``doc_id`` is null or
    duplicated.
    """
    require_positive(capacity=capacity)
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_chunks(batches):
            ids = get_encoder().encode(texts, eos_id)
            doc_lengths = pc.list_value_length(ids).to_numpy().astype(np.int64)
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = owners(n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            stop = (doc_lengths - (n_pieces - 1) * capacity)[
                doc_idx
            ] + piece_idx * capacity
            length = np.minimum(stop, capacity)
            token_ids = pa.ListArray.from_arrays(
                segment_bounds(length).astype(np.int32), ids.values
            )
            columns = {
                "doc_id": rows["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": stop - length,
                "length": length,
                "ids_crc32": checksums(token_ids),
            }
            yield pa.record_batch(
                {**columns, "token_ids": token_ids} if with_ids else columns
            )

    schema = f"{_PIECE_SCHEMA}, token_ids ARRAY<INT>" if with_ids else _PIECE_SCHEMA
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. The search uses only
    the lengths. Other columns are preserved, but an existing ``sequence_id`` or ``offset`` is
    replaced. Duplicate rows are placed separately, and empty input gives empty output. The grouping
    of pieces into sequences is deterministic.
    """
    require_positive(capacity=capacity, **asdict(config))
    length = F.col("row.length")
    rows, n_short, n_invalid = materialize_with_metrics(
        pieces.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        ),
        F.count_if(length < capacity),
        F.count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    key_cols = [
        F.col("row")[name] for name in ("doc_id", "piece") if name in pieces.columns
    ]
    tiebreaker = F.xxhash64(*key_cols) if key_cols else F.col("id")
    short_pieces = rows.filter(length < capacity)
    sort_keys = short_pieces.select(
        "id",
        length.cast("int").alias("length"),
        tiebreaker.alias("tie"),
        F.lit(0).alias("corpus"),
    )
    ranked = materialize(
        add_row_numbers(sort_keys, "corpus", ["length", "tie", "id"], "rank")
    )
    placements = ranked.select("id", "rank").join(
        _compute_placements(ranked, n_short, capacity, config), "rank"
    )
    # A full-length piece is its own sequence, so it skips the shuffle.
    placement_cols = {"sequence_id": n_short + 1 + F.col("id"), "offset": F.lit(0)}
    full_pieces = rows.filter(length == capacity).withColumns(placement_cols)
    packed = union_all(
        [
            short_pieces.join(hint_hash_join_if_small(placements, n_short), "id"),
            full_pieces,
        ]
    )
    passthrough = F.col("row").dropFields(*placement_cols).alias("row")
    return packed.select(passthrough, *placement_cols).select("row.*", *placement_cols)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.flatten("parts.token_ids").alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _compute_placements(
    ranked: DataFrame, n_pieces: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the ``offset`` and ``sequence_id`` (the highest rank in its bin) for each ``rank``."""
    n_pools = max(1, -(-n_pieces // config.pool_size))
    slots = F.posexplode(F.arrays_zip("packing", "lengths")).alias("slot", "piece")
    rank = F.col("slot").cast("long") * n_pools + F.col("pool") + 1
    bin_window = Window.partitionBy("pool", "packing").orderBy(F.desc("rank"))
    return (
        _run_genetic_search(ranked, n_pools, capacity, config)
        .select("pool", slots)
        .select("pool", "piece.*", rank.alias("rank"))
        .select(
            "rank",
            F.first("rank").over(bin_window).alias("sequence_id"),
            (F.sum("lengths").over(bin_window) - F.col("lengths")).alias("offset"),
        )
    )


def _run_genetic_search(
    ranked: DataFrame, n_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each pool's ascending ``lengths`` and the best ``packing`` found by any island."""
    population = (
        ranked.groupBy(((F.col("rank") - 1) % n_pools).alias("pool"))
        .agg(F.sort_array(F.collect_list("length")).alias("lengths"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
        )
    )
    for epoch in range(config.epochs):
        islands = repartition_for_fan_out(population, "pool", "island").groupBy(
            "pool", "island"
        )
        population = islands.applyInArrow(
            _make_epoch_runner(epoch, capacity, config), _POPULATION_SCHEMA
        )
    return top_k(population, "pool", ["bins", "evenness", "packing"], 1)


def _make_epoch_runner(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def run_epoch(rows: pa.Table) -> pa.Table:
        pool_id = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        # Fix the seed and input order so that task retries are deterministic.
        island = Island(lengths, capacity, seed=[pool_id, island_id, epoch])
        if epoch:
            incoming = (
                packing.values.to_numpy().astype(np.int64)
                for packing in rows["packing"]
            )
            packings = sorted(incoming, key=np.ndarray.tobytes)
        else:
            packings = island.founders(config.population)
        survivors = island.evolve(packings, config.population, config.children)
        packings = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.islands
        ]
        bins, evenness = zip(*map(island.cost, packings))
        return pa.table(
            {
                "pool": [pool_id] * len(packings),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": pa.array([lengths] * len(packings), ID_LIST),
                "packing": pa.array(
                    [packing.astype(np.int32) for packing in packings], ID_LIST
                ),
                "bins": bins,
                "evenness": evenness,
            }
        )

    return run_epoch
