"""Streaming checksums for texts that are too large to concatenate."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def joined_sha256(chunks: DataFrame, separator: str = "") -> DataFrame:
    """Return the ``sha256`` per ``key`` of its non-null ``text`` values, joined in ``step`` order.

    SHA-256 cannot be parallelized, so all chunks for a key are streamed through one task, which
    holds only one batch in memory at a time.
    """
    schema = StructType([chunks.schema["key"]]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(hashers: list[tuple]) -> pa.RecordBatch:
        rows = [{"key": key, "sha256": hasher.hexdigest()} for key, hasher in hashers]
        return pa.RecordBatch.from_pylist(rows, arrow_schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = []
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for key, text in zip(batch["key"].to_pylist(), texts):
                if hashers and hashers[-1][0] == key:
                    hashers[-1][1].update(separator.encode() + text)
                else:
                    hashers.append((key, sha256(text)))
            yield to_record_batch(hashers[:-1])
            hashers = hashers[-1:]
        yield to_record_batch(hashers)

    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "step")
    return sorted_chunks.select("key", "text").mapInArrow(hash_partition, schema)
