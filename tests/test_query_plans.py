"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from readloom import Platform
from readloom.cli import discover_jobs
from readloom.functions.frames import attach
from readloom.operators import challenges
from readloom.plans import sql
from readloom.session import RUNTIME_DEFAULTS, apply_defaults
from readloom.sources.buckets import with_buckets, write_buckets
from tests.support import assert_matches_sql, settings

JOBS = discover_jobs()

# Make Spark plan kilobyte-sized test data as it would gigabyte-sized tables.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_lookups_push_down_filters(spark, small_data, plan_of):
    assert "EqualTo(user_id,3)" in plan_of(
        JOBS["user_completions"](spark, small_data, user_id=3)
    )
    (filters,) = re.findall(
        "PushedFilters: .*", plan_of(JOBS["user_read_books"](spark, small_data))
    )
    assert (
        re.search(r"(In|EqualTo)\(bookcase_id", filters)
        and "EqualTo(shelf,Lidos)" in filters
    )


def test_reports_prune_unused_columns(spark, small_data, plan_of):
    plan = plan_of(JOBS["top_buyers"](spark, small_data))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<user_id:bigint,line_items:array<struct<quantity:int>>>",
        "struct<user_id:bigint,user_name:string>",
    }


@pytest.mark.parametrize("name", ["challenge_leaderboards", "top_rated_books_by_genre"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_data, plan_of, name
):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(JOBS[name](spark, small_data), "simple")
    )


def test_bucketed_join_avoids_shuffle_on_bookcase_id(spark, awkward_data, plan_of):
    platform = Platform(spark, awkward_data)
    spark.sql("CREATE NAMESPACE bucketed")
    write_buckets(platform, "bucketed", buckets=4)
    with settings(spark, LARGE_SCALE_CONF):
        assert "hashpartitioning(bookcase_id" in plan_of(
            JOBS["reading_streaks"](spark, platform)
        )
        streaks = JOBS["reading_streaks"](spark, with_buckets(platform, "bucketed"))
        assert "hashpartitioning(bookcase_id" not in plan_of(streaks)
        assert_matches_sql(streaks, sql.get_statement("reading_streaks"), awkward_data)


def create_skewed_df(spark, key_column):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).otherwise(row_id % 2000)
    return spark.range(90_000, numPartitions=8).withColumn(key_column, key)


def test_join_to_own_aggregate_splits_skewed_partition(spark, plan_of):
    skewed_df = create_skewed_df(spark, "key")
    with settings(spark, LARGE_SCALE_CONF):
        joined = attach(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
            F.max("id"), F.max("count")
        )
        assert joined.collect()[0][1] > 30_000
    assert "skew=true" in plan_of(joined, "simple")


def test_count_books_splits_skewed_user_partition(spark, plan_of):
    day = F.make_date(F.lit(2024), F.lit(1), F.lit(1))
    readings = create_skewed_df(spark, "user_id").withColumns(
        {"isbn": F.col("id"), "added_on": day}
    )
    windows = spark.range(2000).select(
        F.col("id").cast("int").cast("long").alias("user_id")
    )
    windows = windows.withColumns({"start_date": day, "end_date": day})
    with settings(spark, LARGE_SCALE_CONF):
        total = challenges.count_books(windows, readings).agg(F.sum("books_read"))
        assert total.collect()[0][0] == 90_000
    assert "skew=true" in plan_of(total, "simple")


def test_two_hop_paths_use_salted_join(spark, small_data, plan_of):
    with settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(JOBS["follow_suggestions"](spark, small_data), "simple")
    assert re.search(r"Join \[source#\w+, _salt#", plan)


def test_most_favorited_books_collects_names_after_last_shuffle(
    spark, small_data, plan_of
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(JOBS["most_favorited_books"](spark, small_data), "simple")
    last_stage = plan.partition("Exchange")[0]
    assert "partial_collect_list" in last_stage and "Join" not in last_stage


def test_apply_defaults_preserves_caller_settings(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {conf_key: "false"}):
        assert (
            apply_defaults(spark).conf.get(conf_key)
            == "false"
            != RUNTIME_DEFAULTS[conf_key]
        )
