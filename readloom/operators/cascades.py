"""Trace how books spread by word of mouth through the follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.forests import find_roots
from readloom.functions.columns import or_zero
from readloom.functions.frames import attach, salted_join
from readloom.sources.scratch import materialize

_FOLLOWS_PER_TASK = 10_000


def build_reading_cascades(readings: DataFrame, follows: DataFrame) -> DataFrame:
    """Return each user's first reading of each book, with its source and cascade origin.

    The source is the followed user with the most recent first reading on an earlier day, with ties
    broken by smallest id. A reading with no source is its own origin and has 0 ``hops``.
    ``cascade_size`` counts the readings of the book that share the same origin.
    """
    first_reads = materialize(
        readings.groupBy("isbn", "user_id").agg(F.min("added_on").alias("read_on"))
    )
    cascades = find_roots(
        find_reading_sources(first_reads, follows).toDF("forest", "node", "parent")
    )
    cascades = cascades.withColumnsRenamed(
        {
            "forest": "isbn",
            "node": "user_id",
            "parent": "source_id",
            "root": "origin_id",
        }
    )
    descendant_counts = cascades.groupBy("isbn", "origin_id").agg(
        F.count("*").alias("reached")
    )
    attributed_reads = first_reads.join(cascades, ["isbn", "user_id"], "left")
    attributed_reads = attributed_reads.withColumn(
        "origin_id", F.coalesce("origin_id", "user_id")
    )
    return attach(
        attributed_reads, descendant_counts, ["isbn", "origin_id"], "left"
    ).select(
        *first_reads.columns,
        "source_id",
        "origin_id",
        or_zero("hops"),
        (or_zero("reached") + 1).alias("cascade_size"),
    )


def find_reading_sources(first_reads: DataFrame, follows: DataFrame) -> DataFrame:
    """Return ``isbn``, ``user_id`` and ``source_id`` for first readings that have a source.

    Each follow edge is expanded by the books of the user who has read fewer, then joined to the
    other user's readings. This avoids replicating a popular user's shelf for every follower or
    generating all pairs of a bestseller's readers.
    """
    book_counts = materialize(first_reads.groupBy("user_id").count())
    edges = follows.filter(F.col("follower_id") != F.col("followed_id")).distinct()
    for side in ("follower", "followed"):
        edges = edges.join(
            book_counts.toDF(f"{side}_id", f"{side}_books"), f"{side}_id"
        )
    is_follower = F.col("follower_books") <= F.col("followed_books")
    oriented_edges = edges.select(
        is_follower.alias("is_follower"),
        F.when(is_follower, F.col("follower_id"))
        .otherwise(F.col("followed_id"))
        .alias("user_id"),
        F.when(is_follower, F.col("followed_id"))
        .otherwise(F.col("follower_id"))
        .alias("other"),
    )
    shared_reads = salted_join(
        materialize(oriented_edges), first_reads, ["user_id"], _FOLLOWS_PER_TASK
    ).join(first_reads.toDF("isbn", "other", "other_read_on"), ["isbn", "other"])
    user_read = F.struct("user_id", "read_on")
    other_read = F.struct(
        F.col("other").alias("user_id"), F.col("other_read_on").alias("read_on")
    )
    reader = F.when(F.col("is_follower"), user_read).otherwise(other_read)
    source = F.when(F.col("is_follower"), other_read).otherwise(user_read)
    lag_days = F.datediff(reader["read_on"], source["read_on"])
    return (
        shared_reads.filter(lag_days > 0)
        .groupBy("isbn", reader["user_id"].alias("user_id"))
        .agg(
            F.min(F.struct(lag_days, source["user_id"].alias("id")))["id"].alias(
                "source_id"
            )
        )
    )
