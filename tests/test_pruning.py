"""Test key-based pruning with IN lists, broadcast joins and Bloom filters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from readloom import TableStore
from readloom.sources import pruning
from readloom.sources.pruning import MAX_IN_LIST_KEYS, filter_by_keys
from readloom.sources.scratch import materialize
from readloom.sources.store import Replace
from tests.support import (
    create_df,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    work_done,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "n_keys", [0, 2, MAX_IN_LIST_KEYS, MAX_IN_LIST_KEYS + 1, 10_000]
)
def test_filter_by_keys_returns_each_match_once_for_any_key_count(spark, n_keys):
    rows = [(0, None), *((-key, key) for key in range(2 * n_keys + 3))]
    keys_df = create_df(
        spark, "key BIGINT", [(None,), *[(2 * n,) for n in range(n_keys)] * 2]
    )
    result_df = filter_by_keys(
        create_df(spark, "value BIGINT, key BIGINT", rows), keys_df, "key"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (-2 * n, 2 * n) for n in range(n_keys)
    )
    assert result_df.sparkSession is spark


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "key", ["timestamp_seconds(3600 * id - 99999)", "concat('😀', id)"]
)
@pytest.mark.parametrize("n_keys", [3, MAX_IN_LIST_KEYS + 1])
def test_filter_by_keys_supports_timestamp_and_string_keys(spark, key, n_keys):
    df = spark.range(3 * n_keys).selectExpr("id", f"{key} AS key")
    result_df = filter_by_keys(df, df.filter("id % 3 = 1"), "key")
    assert collect_sorted_rows(result_df.select("id")) == [
        (n,) for n in range(1, 3 * n_keys, 3)
    ]


def test_keys_exceeding_in_list_limit_prune_buckets_dynamically(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit({"numbers": Replace(spark.range(80_000), ["id"])})
    bucket_keys_df = materialize(
        spark.range(80_000).filter(F.pmod(F.xxhash64("id"), F.lit(8)) == 3)
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        result_df = store.read_matching("numbers", bucket_keys_df)
        assert MAX_IN_LIST_KEYS < len(result_df.collect()) == bucket_keys_df.count()
    assert (
        count_scanned_rows(result_df) == 2 * bucket_keys_df.count()
    ), "the keys, and one bucket of eight"


def test_keys_exceeding_broadcast_limit_use_bloom_filter_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_BYTES", 0)
    df = materialize(spark.range(400_000))
    keys_df = spark.range(0, 400_000, 200)
    force_bloom_filter_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | force_bloom_filter_conf), work_done(
        spark
    ) as metrics:
        assert len(filter_by_keys(df, keys_df, "id").collect()) == 2000
    assert metrics["shuffled"] < 20_000
