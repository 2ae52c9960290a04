"""Store a tokenized corpus as Parquet files that support selective reads.

``documents/`` holds shards of consecutive documents in ascending ``doc_id`` order, with each
document's token ids in one list column. Small pages and page indexes let a filter on ``doc_id`` or
token position skip nearly all of a shard, and column pruning skips ``token_ids`` when a query does
not select it. ``shards/`` has one row per shard with its global token offset. It is written last,
so a directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.llm.arrays import iter_chunks, segment_starts
from readloom.llm.tokenizing import make_encoder_factory

_ENCODED_SCHEMA = (
    "doc_id BIGINT, shard_start BIGINT, shard_end BIGINT, token_ids ARRAY<INT>"
)
_SHARDS_SCHEMA = (
    "shard INT, first_doc_id BIGINT, last_doc_id BIGINT, n_tokens BIGINT, start BIGINT"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings for token files.

    ``encoding`` applies to the token ids: "dictionary" is smallest when a row group uses only part
    of the vocabulary, while "delta" can decode a single page without a dictionary page. The other
    columns are ascending and always delta-encoded. ``shards`` defaults to Spark's number of
    shuffle partitions.

    Parquet writers in one JVM share their encoding settings, so a row group may get the encoding of
    another job writing concurrently on the same executor. The data reads back the same.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    shards: int | None = None

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )
        require_positive(
            row_group_bytes=self.row_group_bytes,
            page_bytes=self.page_bytes,
            page_rows=self.page_rows,
        )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary widely, so page sizes must be checked often.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to the new directory ``path``.

    A null or empty text produces only the end id. Every row is written: null ``doc_id`` values sort
    first, and rows with the same ``doc_id`` are ordered by text. Empty input writes an empty dataset.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    get_encoder = make_encoder_factory(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for rows, texts in iter_chunks(batches):
            token_ids = get_encoder().encode(texts, end_id)
            sizes = pc.list_value_length(token_ids).to_numpy()
            starts = offset + segment_starts(sizes)
            offset += int(sizes.sum())
            yield pa.record_batch(
                [rows["doc_id"], starts, starts + sizes, token_ids],
                ["doc_id", "shard_start", "shard_end", "token_ids"],
            )

    # Sort before tokenizing, because texts are smaller to shuffle than their token ids.
    shard_count = [layout.shards] if layout.shards else []
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*shard_count, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_shard, _ENCODED_SCHEMA)
        .withColumn("shard", F.spark_partition_id())
        .write.options(**options)
        .parquet(f"{path}/documents")
    )
    shards = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.max("shard_end").alias("n_tokens"),
        )
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{path}/shards")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per shard file, with its document id range, token count and global offset."""
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``token_ids``."""
    return _with_global_offsets(_read_documents(spark, path), read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read like ``read_token_files``, clipped to the global token positions ``[start, stop)``.

    Only the pages that contain those positions are read.
    """
    shards = read_shards(spark, path)
    row_start = F.col("start")
    row_end = F.col("start") + F.col("n_tokens")
    overlapping = shards.filter((row_start < stop) & (row_end > start))
    shard_offset = F.struct("shard", "start")
    first, last = overlapping.agg(F.min(shard_offset), F.max(shard_offset)).first()
    in_range = F.lit(False)
    if first and start < stop:
        shard = F.col("shard")
        in_range = (
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (F.col("shard_end") > start - first.start))
            & ((shard < last.shard) | (F.col("shard_start") < stop - last.start))
        )
    clip_start = F.greatest(row_start, F.lit(start))
    clip_end = F.least(row_end, F.lit(stop))
    return _with_global_offsets(
        _read_documents(spark, path).filter(in_range), shards
    ).select(
        "doc_id",
        clip_start.alias("start"),
        (clip_end - clip_start).alias("n_tokens"),
        F.slice("token_ids", clip_start - row_start + 1, clip_end - clip_start).alias(
            "token_ids"
        ),
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard INT").parquet(
        f"{path}/documents"
    )


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per file is smaller than Spark's own file listing.
    return documents.join(F.broadcast(shards.select("shard", "start")), "shard").select(
        "doc_id",
        (F.col("start") + F.col("shard_start")).alias("start"),
        (F.col("shard_end") - F.col("shard_start")).alias("n_tokens"),
        "token_ids",
    )
