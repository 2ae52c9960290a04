"""Tests for the table store and scratch space."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from readloom.sources import store as store_module
from readloom.sources.files import Folder
from readloom.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    new_scratch_path,
    scratch_scope,
)
from readloom.sources.store import REMOVED, Append, Replace, TableStore, Upsert
from tests.support import create_df, collect_sorted_rows


def create_id_value_df(spark, *rows):
    return create_df(spark, "id BIGINT, value STRING", rows)


def make_upsert(spark, *rows):
    return Upsert(
        create_df(spark, f"id BIGINT, value STRING, {REMOVED} BOOLEAN", rows), ["id"]
    )


@pytest.mark.parametrize("rewrites", [True, False])
def test_patches_are_compacted_when_limit_is_exceeded(
    spark, tmp_path, monkeypatch, rewrites
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    monkeypatch.setattr(store_module, "REWRITE_SHARE", 0.25 if rewrites else 100)
    store = TableStore(spark, tmp_path)
    store.commit(
        {"t": Replace(create_id_value_df(spark, (1, "a"), (2, "b"), (3, "c")))}
    )
    base_dirs = store.folders("t")
    store.commit({"t": make_upsert(spark, (1, None, True), (2, "B", False))})
    store.commit(
        {"t": make_upsert(spark, (1, "back", False), (2, None, True), (4, None, False))}
    )
    assert store.folders("t")[:1] == base_dirs and len(store.folders("t")) == 3
    assert collect_sorted_rows(TableStore(spark, tmp_path).read("t")) == [
        (1, "back"),
        (3, "c"),
        (4, None),
    ]

    store.commit({"t": make_upsert(spark, (3, None, True))})
    assert len(store.folders("t")) == (1 if rewrites else 2)
    assert (store.folders("t")[:1] != base_dirs) == rewrites
    assert collect_sorted_rows(store.read("t")) == [(1, "back"), (4, None)]
    with pytest.raises(ValueError, match="kept by key"):
        store.commit({"t": Append(create_id_value_df(spark, (1, "twice")))})


def test_small_appends_are_compacted_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 1)
    store = TableStore(spark, tmp_path)
    store.commit({"log": Append(spark.range(50_000))})
    base_dir = store.folders("log")[0]
    for _ in range(3):
        store.commit({"log": Append(spark.range(1))})
    assert store.folders("log")[0] == base_dir and len(store.folders("log")) == 2
    assert store.read("log").filter("id = 0").count() == 4


def test_failed_write_aborts_entire_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit({"log": Append(create_id_value_df(spark, (1, "a")))})
    failing_df = spark.range(1).select(
        F.raise_error("no").cast("string").alias("value")
    )
    with pytest.raises(Exception, match="no"):
        store.commit(
            {
                "log": Append(create_id_value_df(spark, (2, "b"))),
                "other": Replace(failing_df),
            }
        )
    store.commit({"log": Append(create_id_value_df(spark, (3, "c")))})
    reopened = TableStore(spark, tmp_path)
    assert "other" not in reopened
    assert collect_sorted_rows(reopened.read("log")) == [(1, "a"), (3, "c")]


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    writer.commit({"t": Replace(create_id_value_df(spark, (1, "old")))})
    stale_store = TableStore(spark, tmp_path)
    writer.commit({"t": Replace(create_id_value_df(spark, (1, "new")))})
    assert collect_sorted_rows(stale_store.read("t")) == [(1, "old")]
    with pytest.raises(FileExistsError):
        stale_store.commit({"t": Replace(create_id_value_df(spark, (1, "lost")))})
    assert collect_sorted_rows(TableStore(spark, tmp_path).read("t")) == [(1, "new")]


def test_materialized_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    unscoped_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope(spark):
        scoped_df, row_count = materialize_with_count(spark.range(5))
        scratch_dir = scoped_df.inputFiles()[0].rpartition("/")[0]
        assert row_count == 5 and checkpoint_dir.removeprefix("file:") in scratch_dir
        assert Folder(spark, scratch_dir).names()
    assert Folder(spark, scratch_dir).names() == []
    assert unscoped_df.count() == 3


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    materialized_df = materialize(spark.range(3))
    scratch_dir = Folder(spark, materialized_df.inputFiles()[0].rpartition("/")[0])
    release(external_df, materialized_df, materialized_df)
    assert external_df.count() == 3 and scratch_dir.names() == []


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
