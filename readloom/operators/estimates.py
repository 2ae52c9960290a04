"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readloom.operators import facts

# 2**14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Pre-merge sketches in this many groups so that no single task has to merge all of them.
_MERGE_GROUPS = 256


def approx_genre_readers(readings: DataFrame, books: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct readers per genre."""
    cumulative_window = Window.partitionBy("genre").orderBy("read_year")
    return (
        facts.explode_genres(readings.join(books, "isbn"))
        .groupBy("genre", F.year("added_on").alias("read_year"))
        .agg(F.hll_sketch_agg("user_id", _HLL_REGISTER_BITS).alias("sketch"))
        .select(
            "genre",
            "read_year",
            F.hll_sketch_estimate("sketch").alias("readers"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("readers_to_date"),
        )
    )


def approx_reading_quantiles(readings: DataFrame) -> DataFrame:
    """Return each year's reader count and approximate quantiles of distinct books per reader."""
    quantiles = F.percentile_approx(
        "books", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        readings.groupBy("user_id", F.year("added_on").alias("read_year"))
        .agg(F.count_distinct("isbn").alias("books"))
        .groupBy("read_year")
        .agg(F.count("*").alias("readers"), quantiles.alias("quantiles"))
        .select(
            "read_year",
            "readers",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def approx_most_shelved_books(
    shelf_entries: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequently shelved books (heavy hitters) in a single pass.

    Returns every book with at least ``min_share`` of all entries and none with less than half
    that share. The count error is at most ``min_share / 2``, as a fraction of all entries.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.00001 and 1, not {min_share}")
    # A frequent-items sketch has an error below 3.5 / capacity, as a fraction of its input.
    capacity = F.lit(math.ceil(7 / min_share))
    total = F.sum("total").alias("total")
    return (
        shelf_entries.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("isbn"), capacity).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        # Grouping yields no rows for an empty table, whereas merging zero sketches would fail.
        .groupBy(F.col("total") > 0)
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), capacity).alias(
                "sketch"
            ),
            total,
        )
        .select(
            "total",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), capacity)
            ),
        )
        # The sketch never underestimates, so this filter has no false negatives.
        .filter(F.col("count") / F.col("total") >= min_share)
        .select(F.col("item").alias("isbn"), F.col("count").alias("entries"))
    )
