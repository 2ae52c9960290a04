"""Tests that late-arriving changes produce the same ledger state as on-time delivery."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from readloom import Platform, TableStore
from readloom.operators.changes import replay_changes
from readloom.operators.ledger import CHANGE_LOG, COMPLETIONS, NOTICES, SHELF_ENTRIES
from readloom.operators.revisions import NOTICE_CORRECTIONS, build_revision_writes
from readloom.plans import maintenance, sql, streams
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    work_done,
    write_tables,
)
from tests.test_ledger import (
    FAVORITES,
    READ,
    make_change,
    january,
    write_small_platform,
    write_split_batch,
)

pytestmark = pytest.mark.side_by_side


def ingest_changes(spark, data_dir, out_dir, file_name, changes):
    write_tables(Path(data_dir), file_name, shelf_changes=changes)
    streams.completions_stream(spark, data_dir, out_dir, end_of_feed=True)
    return TableStore(spark, out_dir)


def assert_matches_single_run(store, data_dir):
    statements = {
        SHELF_ENTRIES: "shelves_after_changes",
        COMPLETIONS: "completions_stream",
        NOTICES: "completion_notices_stream",
    }
    for table, statement in statements.items():
        assert_matches_sql(store.read(table), sql.get_statement(statement), data_dir)
    platform = Platform(store.spark, data_dir)
    full_replay = replay_changes(
        platform.shelf_entries,
        platform.shelf_changes,
        platform.bookcases,
        platform.books,
    )
    change_log = store.read(CHANGE_LOG).select(*full_replay.outcomes().columns)
    assert_same_rows(
        collect_sorted_rows(change_log), collect_sorted_rows(full_replay.outcomes())
    )


@pytest.mark.parametrize("late_share", [0.04, 0.4])
def test_out_of_order_delivery_matches_single_run(spark, tmp_path, late_share):
    """Entries move within groups of six bookcases, of which one is unknown and one has no owner."""
    rng, groups = random.Random(7), range(0, 240, 6)

    def random_key(group):
        bookcase_and_isbn = group + rng.randrange(6), rng.choice("AABBCX")
        shelf = rng.choice([READ, READ, FAVORITES])
        return *bookcase_and_isbn, shelf

    def random_date():
        return january(rng.randint(5, 25))

    feed = []
    for change_id, group in enumerate(rng.choices(groups, k=1200)):
        old_key = random_key(group) if rng.random() < 0.6 else (None, None, None)
        feed.append(
            make_change(
                change_id,
                random_key(group),
                random_date(),
                old_key,
                batch=rng.randint(1, 5),
            )
        )
    initial_keys = sorted({random_key(group) for group in groups for _ in range(10)})
    owners = {0: 0, 1: 0, 2: 1, 3: 2}
    bookcases = [
        (g + n, g + owners[n] if n in owners else None)
        for g in groups
        for n in range(5)
    ]
    user_ids = sorted({user_id for _, user_id in bookcases} - {None})
    data_dir = write_tables(
        tmp_path / "data",
        books=[(isbn,) for isbn in "ABC"],
        bookcases=bookcases,
        challenges=[(1, 2, january(20)), (2, 1, january(12))],
        enrollments=[
            (challenge_id, user_id, january(8), rng.choice([None, None, 9]))
            for challenge_id in (1, 2)
            for user_id in user_ids
        ],
        shelf_entries=[(*key, random_date()) for key in initial_keys],
    )
    late_changes = rng.sample(feed, int(late_share * len(feed)))
    ingest_changes(
        spark,
        data_dir,
        tmp_path / "out",
        "first",
        [row for row in feed if row not in late_changes],
    )
    next_batch = [
        make_change(5000 + group, random_key(group), random_date(), batch=6)
        for group in groups
    ]
    store = ingest_changes(
        spark, data_dir, tmp_path / "out", "late", late_changes + feed[:20] + next_batch
    )
    assert_matches_single_run(store, data_dir)
    assert store.read(NOTICE_CORRECTIONS).count() > 0


def test_sample_feed_with_late_batches_matches_single_run(spark, tmp_path, small_data):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    data_dir.mkdir()
    for name in ("books", "bookcases", "challenges", "enrollments", "shelf_entries"):
        (data_dir / f"{name}.parquet").symlink_to(
            Path(small_data, f"{name}.parquet").resolve()
        )
    feed = pq.read_table(f"{small_data}/shelf_changes.parquet").to_pylist()
    ingest_changes(
        spark, data_dir, out_dir, "first", [row for row in feed if row["batch_no"] % 3]
    )
    store = ingest_changes(
        spark,
        data_dir,
        out_dir,
        "late",
        [row for row in feed if not row["batch_no"] % 3],
    )
    assert_matches_single_run(store, str(data_dir))


def test_late_changes_withdraw_issue_and_amend_notice(spark, tmp_path):
    (data_dir, late_changes), out_dir = write_split_batch(tmp_path), tmp_path / "out"
    ingest_changes(
        spark,
        data_dir,
        out_dir,
        "last",
        [make_change(9, (1, "E", FAVORITES), january(20))],
    )
    assert (
        collect_sorted_rows(
            ingest_changes(spark, data_dir, out_dir, "rest", late_changes).read(
                COMPLETIONS
            )
        )
        == []
    )
    ingest_changes(
        spark, data_dir, out_dir, "fifth", [make_change(5, (2, "C", READ), january(20))]
    )
    store = ingest_changes(
        spark,
        data_dir,
        out_dir,
        "fourth",
        [make_change(4, (2, "D", READ), january(20))],
    )
    assert [row[1:] for row in collect_sorted_rows(store.read(NOTICE_CORRECTIONS))] == [
        (9, 1, "withdrawn", None, None),
        (9, 1, "issued", 5, 2),
        (9, 1, "amended", 4, 2),
    ]
    assert_matches_single_run(store, data_dir)


def test_restart_does_not_reapply_committed_revision(spark, tmp_path):
    (data_dir, late_changes), out_dir = write_split_batch(tmp_path), tmp_path / "out"
    store = ingest_changes(spark, data_dir, out_dir, "none", [])
    store.commit(
        build_revision_writes(
            Platform(spark, data_dir),
            store,
            create_df(spark, "shelf_changes", late_changes),
        )
    )
    store = ingest_changes(spark, data_dir, out_dir, "rest", late_changes)
    assert (store.version, store.read(NOTICE_CORRECTIONS).count()) == (3, 1)
    assert_matches_single_run(store, data_dir)


def test_revision_preserves_and_counts_manually_added_book(spark, tmp_path):
    data_dir = write_small_platform(tmp_path, [])
    out_dir = tmp_path / "out"
    ingest_changes(
        spark,
        data_dir,
        out_dir,
        "first",
        [make_change(3, (1, "C", FAVORITES), january(20))],
    )
    maintenance.add_read_books(spark, data_dir, out_dir, january(20), [(2, "B")])
    store = ingest_changes(
        spark, data_dir, out_dir, "late", [make_change(1, (1, "A", READ), january(20))]
    )
    assert (2, "B", READ, january(20)) in collect_sorted_rows(store.read(SHELF_ENTRIES))
    assert collect_sorted_rows(store.read(COMPLETIONS)) == [(9, 1, 2)]


def test_late_change_shuffles_and_writes_only_affected_user_rows(spark, tmp_path):
    ids = range(1, 20_001)
    data_dir = write_tables(
        tmp_path / "data",
        books=[("A",), ("B",)],
        bookcases=[(n, n) for n in ids],
        challenges=[(9, 2, january(31))],
        enrollments=[(9, n, january(10)) for n in ids],
        shelf_entries=[(n, "A", FAVORITES, january(1)) for n in ids],
    )
    feed = [make_change(n, (n, "A", READ), january(20), batch=2) for n in ids]
    store = ingest_changes(spark, data_dir, tmp_path / "out", "first", feed)
    late_changes = create_df(
        spark, "shelf_changes", [make_change(0, (77, "B", READ), january(15), batch=1)]
    )
    with work_done(spark) as metrics:
        store.commit(
            build_revision_writes(Platform(spark, data_dir), store, late_changes)
        )
    assert metrics["shuffled"] < 300 and metrics["wrote"] < 100
    assert collect_sorted_rows(store.read(NOTICES)) == [(9, 77, 2, 2)]
