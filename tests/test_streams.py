"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import os
import random
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from readloom import Platform, TableStore
from readloom.plans import sql, streams
from readloom.sources.files import Folder
from readloom.sources.scratch import new_scratch_path
from readloom.streaming import shelves
from readloom.streaming.runner import WAITING
from tests.awkward import BATCHES, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    settings,
    work_done,
    write_tables,
)

FEEDS = {
    "completions_stream": "shelf_changes",
    "completion_notices_stream": "shelf_changes",
    "shelf_activity_stream": "shelf_changes",
    "trending_books_stream": "shelf_changes",
    "shelving_sessions_stream": "shelf_changes",
    "poll_turnout_stream": "poll_votes",
    "user_stats_stream": "posts",
    "book_ratings_stream": "posts",
}

NOON = datetime(2025, 7, 1, 12)


def split_into_three_deliveries(job_name: str, rows: list[tuple]) -> list[list[tuple]]:
    if job_name.startswith("completion"):
        # Order changes by daily batch, then by descending id, and split in the middle of a batch.
        # The first delivery is duplicated in the third.
        rows = sorted(rows, key=lambda row: (row[1], -row[0]))
        offsets = [
            [row[1] for row in rows].index(batch) + 9 for batch in BATCHES[1:4:2]
        ]
        return [
            rows[: offsets[0]],
            rows[offsets[0] : offsets[1]],
            rows[offsets[1] :] + rows[: offsets[0]],
        ]
    shuffled = random.Random(1).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def remove_last_checkpoint_commit(out_dir: Path) -> None:
    """Simulate a crash between the store commit and Spark's checkpoint commit."""
    commits_dir = out_dir / "_stream" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", FEEDS)
def test_output_is_unaffected_by_splits_restarts_and_replays(spark, tmp_path, name):
    job = getattr(streams, name)
    tables = generate_edge_case_tables()
    out_dir = tmp_path / "out"
    first_delivery, *later_deliveries = split_into_three_deliveries(
        name, tables[FEEDS[name]]
    )
    data_dir = write_tables(
        tmp_path / "data", **{**tables, FEEDS[name]: first_delivery}
    )
    job(spark, data_dir, out_dir)
    remove_last_checkpoint_commit(out_dir)
    for index, rows in enumerate(later_deliveries, start=1):
        write_tables(tmp_path / "data", f"part-{index}", **{FEEDS[name]: rows})
        # Backdate these files to decades before the first one, preserving their relative order.
        os.utime(
            Path(data_dir, f"{FEEDS[name]}.parquet", f"part-{index}.parquet"),
            (index, index),
        )
    result = job(
        spark, data_dir, out_dir, files_per_batch=1, **sql.ARGUMENTS.get(name, {})
    )
    assert_matches_sql(result, sql.get_statement(name), data_dir)
    assert TableStore(spark, out_dir).version == 3


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("name", "lookup"),
    [
        ("trending_books_stream", "books"),
        ("shelving_sessions_stream", "bookcases"),
        ("poll_turnout_stream", "posts"),
        ("user_stats_stream", "users"),
        ("book_ratings_stream", "books"),
    ],
)
def test_unmatched_rows_are_counted_when_lookup_key_arrives(
    spark, tmp_path, name, lookup
):
    job = getattr(streams, name)
    tables = generate_edge_case_tables()
    out_dir = tmp_path / "out"
    feed = tables[FEEDS[name]]
    lookup_rows = tables[lookup]
    data_dir = write_tables(
        tmp_path, **{FEEDS[name]: feed[::2], lookup: lookup_rows[::3]}
    )
    job(spark, data_dir, out_dir)
    write_tables(
        tmp_path, "second", **{FEEDS[name]: feed[1::2], lookup: lookup_rows[1::3]}
    )
    job(spark, data_dir, out_dir)
    write_tables(tmp_path, "keys-only", **{lookup: lookup_rows[2::3]})
    assert_matches_sql(job(spark, data_dir, out_dir), sql.get_statement(name), data_dir)


@pytest.mark.parametrize("n_lost", [5, 1500])
def test_new_vote_does_not_shuffle_polls_or_rewrite_pending_votes(
    spark, tmp_path, n_lost
):
    polls = spark.range(200_000).selectExpr("id AS post_id", "'poll' AS kind")
    votes = [(1, 1, 1), *((-i, -i, 1) for i in range(1, n_lost + 1))]
    platform = Platform(spark, write_tables(tmp_path, poll_votes=votes), posts=polls)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        streams.poll_turnout_stream(spark, platform, tmp_path / "out")
        write_tables(tmp_path, "next", poll_votes=[(1, 1, 2)])
        with work_done(spark) as metrics:
            turnout = streams.poll_turnout_stream(spark, platform, tmp_path / "out")
    assert (
        collect_sorted_rows(turnout) == [(1, 2, 1, 1, False)]
        and 0 < metrics["shuffled"] < 100 + 4 * n_lost
    )
    store = TableStore(spark, tmp_path / "out")
    row_counts = [spark.read.parquet(path).count() for path in store.folders(WAITING)]
    assert row_counts == [2 * n_lost, 0]


@pytest.mark.side_by_side
def test_small_micro_batches_do_not_split_daily_batches(spark, tmp_path):
    tables = generate_edge_case_tables()
    feed = tables.pop("shelf_changes")
    data_dir = write_tables(tmp_path, "first", shelf_changes=feed[::2], **tables)
    write_tables(tmp_path, "second", shelf_changes=feed[1::2])
    completions = streams.completions_stream(
        spark, data_dir, files_per_batch=1, end_of_feed=True
    )
    assert_matches_sql(completions, sql.get_statement("completions_stream"), data_dir)


@pytest.mark.side_by_side
def test_supports_feed_partitioned_by_batch(spark, awkward_data, tmp_path):
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name != "shelf_changes"
    }
    platform = Platform(spark, write_tables(tmp_path, **tables))
    feed = Platform(spark, awkward_data).shelf_changes
    feed.write.partitionBy("batch_no").parquet(platform.path("shelf_changes"))
    notices = streams.completion_notices_stream(spark, platform, end_of_feed=True)
    assert_matches_sql(
        notices, sql.get_statement("completion_notices_stream"), awkward_data
    )
    assert platform.shelf_changes.dtypes == feed.dtypes


def make_change_at(change_id: int, minutes: float) -> tuple:
    event_time = (NOON + timedelta(minutes=minutes)).replace(tzinfo=timezone.utc)
    return change_id, 1, event_time, 1, "A", "Lidos"


def test_micro_batch_is_reprocessed_after_failure_before_commit(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", shelf_changes=[make_change_at(1, 0), make_change_at(2, 59)]
    )

    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "publish_text", fail_publish)
        streams.shelf_activity_stream(spark, data_dir, tmp_path / "out")
    result = streams.shelf_activity_stream(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(result) == [(NOON, "Lidos", 2, 0, 0)]


def test_late_change_merges_two_sessions_in_running_stream(spark, tmp_path):
    feed = [make_change_at(1, 0), make_change_at(2, 60), make_change_at(3, 90.001)]
    data_dir = write_tables(tmp_path / "data", bookcases=[(1, 7)], shelf_changes=feed)
    platform = Platform(spark, data_dir)
    store = TableStore(spark, tmp_path / "out")
    scratch_dir = Folder(spark, new_scratch_path(spark).rpartition("/")[0])
    scratch_before = sorted(scratch_dir.names())
    changes = platform.stream("shelf_changes")
    query = shelves.maintain_shelving_sessions(
        changes, platform, store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert store.read(shelves.SESSIONS).count() == 3
        write_tables(tmp_path / "data", "late", shelf_changes=[make_change_at(4, 30)])
        query.processAllAvailable()
    finally:
        query.stop()
    merged_session, separate_session = collect_sorted_rows(
        TableStore(spark, store.root).read(shelves.SESSIONS)
    )
    assert merged_session == (7, NOON, NOON + timedelta(minutes=60), 3, 3)
    assert separate_session[3] == 1
    assert sorted(scratch_dir.names()) == scratch_before


def test_feed_without_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "shelf_changes.parquet").mkdir()
    assert (
        collect_sorted_rows(
            streams.shelf_activity_stream(spark, tmp_path, tmp_path / "out")
        )
        == []
    )
    write_tables(tmp_path, shelf_changes=[make_change_at(1, 0)])
    assert (
        len(
            collect_sorted_rows(
                streams.shelf_activity_stream(spark, tmp_path, tmp_path / "out")
            )
        )
        == 1
    )


def test_stream_rejects_store_with_missing_checkpoint(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", shelf_changes=[make_change_at(1, 0)])
    streams.shelf_activity_stream(spark, data_dir, tmp_path / "out")
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        streams.shelf_activity_stream(spark, data_dir, tmp_path / "copy")
