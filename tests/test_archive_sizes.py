"""Test that account exports limit disk usage and produce the same documents on every code path."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from readloom import Platform
from readloom.operators import archives
from readloom.plans import accounts, sql
from tests.support import assert_matches_sql, create_df, settings, work_done


def read_sorted_lines(output_dir, pattern, opener=open):
    lines = []
    for path in Path(output_dir, accounts.ARCHIVES).glob(pattern):
        with opener(path, "rb") as file:
            lines += [line.strip() for line in file]
    return sorted(lines)


def test_large_export_is_compressed_and_shuffles_follows_once(
    spark, empty_data, tmp_path
):
    ids = range(1001)
    num_pairs = len(ids) ** 2
    follows_df = spark.range(num_pairs).selectExpr(
        "id % 1001 follower_id", "id div 1001 followed_id"
    )
    users_df = create_df(spark, "users", [(n,) for n in ids])
    platform = Platform(spark, empty_data, users=users_df, follows=follows_df)
    with work_done(spark) as metrics:
        accounts.export_account_archives(spark, platform, tmp_path)
    documents = [
        json.loads(line) for line in read_sorted_lines(tmp_path, "part-*.gz", gzip.open)
    ]
    assert sorted(document["user"]["user_id"] for document in documents) == list(ids)
    assert all(sorted(document["followed"]) == list(ids) for document in documents)
    assert metrics["shuffled"] < 1.1 * num_pairs


def test_title_join_does_not_shuffle_entries_of_popular_books(spark, empty_data):
    ids = range(200)
    tables = {
        "users": [(n,) for n in ids],
        "books": [(f"b{n}", f"title {n}") for n in ids],
        "bookcases": [(n, n) for n in ids],
        "shelf_entries": [
            (bookcase_id, f"b{n}", "shelf") for bookcase_id in ids for n in ids
        ],
    }
    dfs = {name: create_df(spark, name, rows) for name, rows in tables.items()}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        summary_df = accounts.export_account_archives(
            spark, Platform(spark, empty_data, **dfs)
        )
    assert [row.titled_entries for row in summary_df.collect()] == [len(ids)] * len(ids)
    assert metrics["shuffled"] < 2.2 * len(tables["shelf_entries"])


@pytest.mark.parametrize(
    ("limit", "value"),
    [("_POPULAR_BOOKS", 3), ("MAX_BROADCAST_BYTES", 0), ("_ROWS_PER_TASK", 50)],
)
def test_compressed_export_matches_uncompressed_on_every_code_path(
    spark, awkward_data, tmp_path, monkeypatch, limit, value
):
    uncompressed_dir = tmp_path / "plain"
    compressed_dir = tmp_path / "packed"
    with monkeypatch.context() as patch:
        patch.setattr(archives, "MOST_UNCOMPRESSED_ROWS", 0)
        accounts.export_account_archives(
            spark, awkward_data, uncompressed_dir, compress=False
        )
    monkeypatch.setattr(archives, limit, value)
    summary_df = accounts.export_account_archives(
        spark, awkward_data, compressed_dir, compress=True
    )
    assert_matches_sql(
        summary_df, sql.get_statement("export_account_archives"), awkward_data
    )
    assert (
        read_sorted_lines(compressed_dir, "part-*.gz", gzip.open)
        == read_sorted_lines(uncompressed_dir, "part-*.txt")
        != []
    )
