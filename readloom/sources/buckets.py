"""Bucket shelf entries and bookcases so that they can be joined without a shuffle.

A third of the jobs start by joining each entry to its owner, and at scale neither side of that
join can be broadcast. Bucketing pays the shuffle cost once when several jobs read the same data.
Buckets cannot be split at runtime, so avoid bucketing if the data is skewed toward one bookcase.
"""

from __future__ import annotations

from readloom.functions.arguments import require_positive
from readloom.sources.platform import Platform

_BUCKETED_TABLES = ("shelf_entries", "bookcases")


def write_buckets(platform: Platform, namespace: str, buckets: int) -> None:
    """Write bucketed copies of both tables to a catalog namespace. They must not already exist."""
    require_positive(buckets=buckets)
    for name in _BUCKETED_TABLES:
        # Use one task per bucket so that each bucket is written as a single sorted file.
        df = platform.read(name).repartition(buckets, "bookcase_id")
        writer = (
            df.write.format("parquet")
            .bucketBy(buckets, "bookcase_id")
            .sortBy("bookcase_id")
        )
        writer.saveAsTable(f"{namespace}.{name}")


def with_buckets(platform: Platform, namespace: str) -> Platform:
    """Return a ``Platform`` that reads the tables from ``write_buckets``, for use with any job."""
    bucketed_dfs = {
        name: platform.spark.table(f"{namespace}.{name}") for name in _BUCKETED_TABLES
    }
    return Platform(platform.spark, platform, **bucketed_dfs)
