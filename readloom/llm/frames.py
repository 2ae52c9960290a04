"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.session import apply_defaults
from readloom.sources.scratch import materialize_with_metrics

WHITESPACE = " \t\n\x0b\x0c\r"

# Broadcast a table only if its measured size is at most this many small, fixed-size entries.
MAX_BROADCAST_ENTRIES = 500_000

# Maximum entries per task on the build side of a hash join, since hash tables cannot spill.
MAX_HASHED_ENTRIES = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return apply_defaults(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("row_key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a ``row_key`` and a ``row`` struct to avoid column name conflicts."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` appears in ``keys``."""
    keys_to_drop = pin_for_join(keys.select("row_key"))
    return (
        to_keyed_rows(docs).join(keys_to_drop, "row_key", "left_anti").select("row.*")
    )


def pin_for_join(df: DataFrame, entries_per_row: Column | None = None) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is small; otherwise joins shuffle it.

    For variable-size rows, ``entries_per_row`` gives each row's size in fixed-size entries.
    """
    materialized, n_entries = materialize_with_metrics(
        df, F.count("*") if entries_per_row is None else F.sum(entries_per_row)
    )
    return (
        F.broadcast(materialized)
        if (n_entries or 0) <= MAX_BROADCAST_ENTRIES
        else materialized
    )


def hint_hash_join_if_small(df: DataFrame, n_entries: int) -> DataFrame:
    """Add a shuffle hash join hint if the average entry count per partition is within the limit.

    This avoids sorting wide rows on the other side. The keys of ``df`` must be evenly distributed.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.hint("shuffle_hash")
        if n_entries <= MAX_HASHED_ENTRIES * n_partitions
        else df
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    # On ASCII-only text, ``lower`` gives the same result as ``translate`` and is much faster.
    is_ascii = F.octet_length(text) == F.char_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
