"""Tests that a pre-filtered sparse join returns the same rows as a regular join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from readloom.functions.sieves import sparse_join
from tests.support import collect_sorted_rows, work_done

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_with_null_and_duplicate_keys(spark, how):
    row_id = F.col("id")
    large_df = spark.range(100_000).select(
        F.nullif(row_id % 99_000, F.lit(7)).alias("key"), "id"
    )
    join_key = F.nullif(row_id % 11_000, F.lit(9)).cast("int").alias("key")
    small_df = spark.range(12_000).select(join_key, row_id.alias("other"))
    with work_done(spark) as metrics:
        result = collect_sorted_rows(sparse_join(large_df, small_df, ["key"], how))
    assert result == collect_sorted_rows(large_df.join(small_df, "key", how))
    assert metrics["shuffled"] < 60_000
