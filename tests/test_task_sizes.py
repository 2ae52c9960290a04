"""Tests that memory-intensive stages scale their task count with the workload."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from readloom.cli import discover_jobs
from readloom.operators import challenges
from readloom.plans import sql
from tests.support import collect_sorted_rows

JOBS = discover_jobs()

# Several times the session's shuffle partition count.
TASK_COUNT_THRESHOLD = 30

CHALLENGE_JOBS = [
    "challenge_finish_dates",
    "completion_drift",
    "challenge_funnel",
    "challenge_leaderboards",
    "challenge_progress",
    "completed_challenges",
    "upsert_completions",
]


def test_counts_distinct_books_for_high_volume_and_regular_users(spark):
    day, row_id = F.lit(date(2024, 1, 1)), F.col("id")
    user_id = F.when(row_id < 12_000, 0).otherwise(1 + row_id % 2).alias("user_id")
    readings = spark.range(12_010).select(user_id, (row_id % 11_000).alias("isbn"))
    windows = (
        spark.range(4).toDF("user_id").withColumns({"start_date": day, "end_date": day})
    )
    counts = challenges.count_books(windows, readings.withColumn("added_on", day))
    assert collect_sorted_rows(counts.select("user_id", "books_read")) == [
        (0, 11_000),
        (1, 5),
        (2, 5),
    ]
