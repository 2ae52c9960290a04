"""Test shelf change processing and the resulting challenge completions."""

from __future__ import annotations

from datetime import date
from itertools import groupby

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from readloom import Platform, TableStore
from readloom.operators.changes import replay_changes
from readloom.operators.ledger import CHANGE_LOG, COMPLETIONS, NOTICES, SHELF_ENTRIES
from readloom.plans import challenges, maintenance, sql, streams
from readloom.sources.files import Folder
from readloom.sources.schemas import ENTRY_KEY
from readloom.sources.store import Replace
from readloom.streaming.batches import NO_BATCH, get_last_ready_batch
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    count_scanned_rows,
    work_done,
    write_tables,
)

READ, FAVORITES = "Lidos", "Favoritos"


def january(day: int) -> date:
    return date(2024, 1, day)


def make_change(change_id, new, added_on, old=(None, None, None), batch=None):
    return change_id, change_id if batch is None else batch, None, *new, added_on, *old


def write_small_platform(base_dir, changes, recorded=None):
    """Write a test dataset with two users.

    User 1 owns bookcases 1 and 2 and needs two books to complete the challenge. User 2 has already
    read two but has no recorded completion.
    """
    return write_tables(
        base_dir / "data",
        books=[(isbn,) for isbn in "ABCDE"],
        bookcases=[(1, 1), (2, 1), (3, 2)],
        challenges=[(9, 2, january(31))],
        enrollments=[(9, 1, january(10), recorded), (9, 2, january(10))],
        shelf_entries=[(3, "A", READ, january(15)), (3, "B", READ, january(15))],
        shelf_changes=changes,
    )


SCENARIO_CHANGES = [
    make_change(1, (1, "A", READ), january(9)),
    make_change(2, (1, "B", READ), january(10)),
    make_change(3, (2, "B", READ), january(10)),
    make_change(4, (1, "C", FAVORITES), january(20)),
    make_change(5, (2, "D", READ), january(31)),
    make_change(6, (1, "C", READ), january(20), old=(1, "C", FAVORITES)),
    make_change(7, (1, "C", FAVORITES), january(20), old=(1, "C", READ)),
    make_change(8, (1, "E", READ), date(2024, 2, 5)),
    make_change(9, (2, "D", READ), date(2024, 2, 1), old=(2, "D", READ)),
]


@pytest.mark.side_by_side
def test_completions_respect_event_order(spark, tmp_path):
    data_dir = write_small_platform(tmp_path, [])
    output_dir = tmp_path / "out"

    def process_changes(first, last):
        write_tables(
            tmp_path / "data",
            f"part-{first}",
            shelf_changes=SCENARIO_CHANGES[first - 1 : last],
        )
        return collect_sorted_rows(
            streams.completions_stream(spark, data_dir, output_dir, end_of_feed=True)
        )

    assert (
        process_changes(1, 4) == []
    ), "one book in the window, however many bookcases hold it"
    assert process_changes(5, 7) == [
        (9, 1, 3)
    ], "leaving the read shelf causes no recount"
    assert process_changes(8, 9) == [
        (9, 1, 2)
    ], "a recount may lower the count, but never withdraws it"
    assert collect_sorted_rows(TableStore(spark, output_dir).read(NOTICES)) == [
        (9, 1, 5, 2)
    ]
    assert collect_sorted_rows(challenges.completed_challenges(spark, data_dir)) == [
        (9, 2, 2)
    ]


@pytest.mark.side_by_side
def test_added_books_are_stored_dated_and_counted(spark, tmp_path):
    requests = [(1, "A"), (2, "B"), (2, "B"), (3, "A"), (1, ""), (1, " "), (8, "A")]
    feed = [
        make_change(n, (*request, READ), None)
        for n, request in enumerate(requests, start=1)
    ]
    data_dir = write_small_platform(tmp_path, feed + feed[:1])
    output_dir = tmp_path / "out"
    today = january(20)
    results = collect_sorted_rows(
        maintenance.add_read_books(spark, data_dir, output_dir, today)
    )
    assert [row[3:] for row in results] == [
        ("added", today),
        ("added", today),
        ("repeated", None),
        ("already_shelved", None),
        ("empty_isbn", None),
        ("unknown_book", None),
        ("unknown_bookcase", None),
    ]
    assert (
        collect_sorted_rows(
            maintenance.add_read_books(spark, data_dir, output_dir, january(21))
        )
        == results
    )
    store = TableStore(spark, output_dir)
    assert collect_sorted_rows(store.read(SHELF_ENTRIES))[:-2] == [
        (1, "A", READ, today),
        (2, "B", READ, today),
    ]
    assert collect_sorted_rows(store.read(COMPLETIONS)) == [(9, 1, 2)]


def write_split_batch(tmp_path):
    """Write the first file of a two-file batch and return the data directory and remaining changes.

    The lower change ID takes precedence for the duplicate key and is dated outside the challenge window.
    """
    first_part = [
        make_change(n, (1, isbn, READ), january(20), batch=1)
        for n, isbn in ((2, "A"), (3, "B"))
    ]
    return write_small_platform(tmp_path, first_part), [
        make_change(1, (1, "A", READ), january(1), batch=1)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_mid_batch_restart_does_not_emit_false_completion(
    spark, tmp_path, files_per_batch
):
    (data_dir, remaining_changes), output_dir = (
        write_split_batch(tmp_path),
        tmp_path / "out",
    )
    assert (
        collect_sorted_rows(
            streams.completions_stream(spark, data_dir, output_dir, files_per_batch)
        )
        == []
    )
    write_tables(tmp_path / "data", "rest", shelf_changes=remaining_changes)
    assert (
        collect_sorted_rows(
            streams.completions_stream(spark, data_dir, output_dir, files_per_batch)
        )
        == []
    )
    assert (
        collect_sorted_rows(
            streams.completion_notices_stream(
                spark, data_dir, output_dir, end_of_feed=True
            )
        )
        == []
    )
    shelves = collect_sorted_rows(TableStore(spark, output_dir).read(SHELF_ENTRIES))
    assert shelves[:2] == [(1, "A", READ, january(1)), (1, "B", READ, january(20))]


@pytest.mark.side_by_side
def test_late_change_for_closed_batch_can_be_rejected(spark, tmp_path):
    (data_dir, late_changes), output_dir = write_split_batch(tmp_path), tmp_path / "out"
    streams.completions_stream(spark, data_dir, output_dir, end_of_feed=True)
    write_tables(tmp_path / "data", "rest", shelf_changes=late_changes + late_changes)
    assert collect_sorted_rows(
        streams.completions_stream(spark, data_dir, output_dir, refuse_late=True)
    ) == [(9, 1, 2)]
    log_df = (
        TableStore(spark, output_dir).read(CHANGE_LOG).select("change_id", "outcome")
    )
    assert collect_sorted_rows(log_df) == [
        (1, "batch_closed"),
        (2, "added"),
        (3, "added"),
    ]


@pytest.mark.parametrize(
    ("closed", "begun", "due"),
    [
        (NO_BATCH, [], NO_BATCH),
        (NO_BATCH, [7], NO_BATCH),
        (NO_BATCH, [7, 8, 9], 8),
        (NO_BATCH, [1, 3], 1),
        (NO_BATCH, [1, 999], NO_BATCH),
        (1, [], 1),
        (1, [2], 1),
        (1, [2, 3, 999], 2),
        (1, [3, 4, 5], 1),
        (1, [3, 4, 5, 6], 5),
        (1, [3, 4, 6, 7], 4),
        (0, [10, 20, 30, 40, 50], 10),
    ],
)
def test_batch_is_ready_when_complete_and_no_earlier_batch_is_pending(
    closed, begun, due
):
    assert get_last_ready_batch(closed, begun, gap_patience=3) == due


# Book B counts only if batch 2 is applied in full before batch 4 moves book A off the read shelf.
DELIVERIES = {
    "1": make_change(1, (1, "A", READ), january(20)),
    "2a": make_change(22, (1, "B", READ), january(1), batch=2),
    "2b": make_change(21, (1, "B", READ), january(20), batch=2),
    "3": make_change(3, (1, "C", FAVORITES), january(20)),
    "4": make_change(4, (1, "A", FAVORITES), january(20), old=(1, "A", READ)),
    "5": make_change(5, (1, "D", FAVORITES), january(20)),
    "999": make_change(999, (1, "E", FAVORITES), january(20)),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("runs", "files_per_batch"),
    [
        ("1 3, 2b", None),
        ("1 3, 2b", 1),
        ("1 3, 2a, 2b", None),
        ("1 3 4 5, 2a 2b", None),
        ("1 999, 2a, 2b 3, 4", None),
    ],
)
def test_out_of_order_batches_match_single_run(spark, tmp_path, runs, files_per_batch):
    data_dir = write_small_platform(tmp_path, [])
    output_dir = tmp_path / "out"
    runs = runs.split(", ")
    for run in runs:
        for name in run.split():
            write_tables(tmp_path / "data", name, shelf_changes=[DELIVERIES[name]])
        notices_df = streams.completion_notices_stream(
            spark, data_dir, output_dir, files_per_batch, end_of_feed=run == runs[-1]
        )
    store = TableStore(spark, output_dir)
    assert (
        collect_sorted_rows(notices_df),
        collect_sorted_rows(store.read(COMPLETIONS)),
    ) == ([(9, 1, 2, 2)], [(9, 1, 2)])
    assert_matches_sql(
        store.read(SHELF_ENTRIES), sql.get_statement("shelves_after_changes"), data_dir
    )


@pytest.mark.side_by_side
def test_batch_status_reports_pending_and_late_changes(spark, tmp_path):
    data_dir = write_small_platform(tmp_path, [DELIVERIES[name] for name in "13344"])
    output_dir = tmp_path / "out"
    assert collect_sorted_rows(
        streams.feed_batch_status(spark, data_dir, output_dir, gap_patience=1)
    ) == [
        (1, 1, 0, 0, 0),
        (3, 1, 0, 0, 0),
        (4, 0, 0, 0, 1),
    ]
    write_tables(tmp_path / "data", "late", shelf_changes=[DELIVERIES["2a"]])
    status_df = streams.feed_batch_status(spark, data_dir, output_dir, refuse_late=True)
    assert collect_sorted_rows(status_df)[1] == (2, 0, 0, 1, 0)


@pytest.mark.side_by_side
def test_caller_supplied_books_default_to_current_date(spark, tmp_path):
    data_dir = write_small_platform(tmp_path, [])
    start_date = date.today()
    books = [(1, "A"), (1, "A"), (3, "A"), (None, "A")]
    results = collect_sorted_rows(
        maintenance.add_read_books(spark, data_dir, tmp_path / "out", books=books)
    )
    outcomes = [row[3] for row in results]
    assert outcomes == ["added", "repeated", "already_shelved", "unknown_bookcase"]
    assert start_date <= results[0][4] <= date.today()


@pytest.mark.side_by_side
def test_mark_book_read_updates_owner_count_and_rejected_requests_do_not_commit(
    spark, tmp_path
):
    data_dir = write_small_platform(tmp_path, [], recorded=7)
    output_dir = tmp_path / "out"
    day = january(20)

    def mark_read(bookcase_id, isbn):
        return collect_sorted_rows(
            maintenance.mark_book_read(
                spark, data_dir, bookcase_id, isbn, output_dir, day
            )
        )

    assert mark_read(1, "A") == [(1, "A", day, 9, 7, 7)]
    assert mark_read(2, "B") == [(2, "B", day, 9, 7, 2)]
    invalid_requests = [
        (0, "C", "at least 1"),
        (1, "", "empty_isbn"),
        (1, "A", "already_shelved"),
    ]
    for *request, reason in invalid_requests:
        with pytest.raises(ValueError, match=reason):
            mark_read(*request)
    store = TableStore(spark, output_dir)
    assert (store.version, collect_sorted_rows(store.read(COMPLETIONS))) == (
        2,
        [(9, 1, 2)],
    )


@pytest.mark.side_by_side
def test_single_change_prunes_shelf_entries_scan(spark, tmp_path):
    entries_df = spark.range(500_000).selectExpr(
        "id % 5000 AS bookcase_id",
        "string(id) AS isbn",
        f"'{READ}' AS shelf",
        "date(NULL) AS added_on",
    )
    platform = Platform(
        spark, write_small_platform(tmp_path, []), shelf_entries=entries_df
    )
    maintenance.add_read_books(
        spark, platform, tmp_path / "out", january(20), [(1, "A")]
    )
    with work_done(spark) as metrics:
        maintenance.add_read_books(
            spark, platform, tmp_path / "out", january(20), [(2, "B")]
        )
    store = TableStore(spark, tmp_path / "out")
    assert (
        collect_sorted_rows(store.read(COMPLETIONS)) == [(9, 1, 2)]
        and 0 < metrics["read"] < 10_000
    )
    matched_df = store.read_matching(
        SHELF_ENTRIES, create_df(spark, "bookcase_id BIGINT", [(7,), (4000,)])
    )
    assert len(matched_df.collect()) == 200 and count_scanned_rows(matched_df) < 10_000
    many_keys_df = spark.range(3, 2003).toDF("bookcase_id")
    assert store.read_matching(SHELF_ENTRIES, many_keys_df).count() == 200_000


@pytest.mark.side_by_side
def test_single_change_avoids_full_scans_of_other_tables(spark, tmp_path):
    ids = range(1, 100_001)
    tables = {
        "books": ["format_string('%06d', id) AS isbn"],
        "bookcases": ["id AS bookcase_id", "id AS user_id"],
        "challenges": [
            "id AS challenge_id",
            "1 AS goal",
            "DATE '2024-01-31' AS end_date",
        ],
        "enrollments": [
            "id AS challenge_id",
            "id AS user_id",
            "DATE '2024-01-01' AS start_date",
        ],
    }
    data_dir = write_tables(tmp_path / "data", shelf_entries=[])
    output_dir = tmp_path / "out"
    for name, columns in tables.items():
        writer = spark.range(ids.start, ids.stop, 1, 2).selectExpr(*columns).write
        writer.option("parquet.page.row.count.limit", 1000).parquet(
            f"{data_dir}/{name}.parquet"
        )
    maintenance.add_read_books(
        spark, data_dir, output_dir, january(20), [(1, "000001")]
    )
    with work_done(spark) as metrics:
        result_df = maintenance.add_read_books(
            spark, data_dir, output_dir, january(20), [(70_000, "000002")]
        )
    assert 0 < metrics["shuffled"] < 200 and metrics["read"] < len(ids) / 10
    assert result_df.sparkSession is spark
    assert collect_sorted_rows(TableStore(spark, output_dir).read(COMPLETIONS)) == [
        (1, 1, 1),
        (70_000, 70_000, 1),
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("large", ["shelf_entries", "enrollments", "requests"])
def test_incremental_commit_handles_keys_exceeding_in_list_limit(
    spark, tmp_path, large
):
    def get_ids(name):
        return range(10_001 if name == large else 1)

    output_dir, day = tmp_path / "out", january(20)
    data_dir = write_tables(
        tmp_path / "data",
        books=[("A",), *((f"new {n}",) for n in get_ids("requests"))],
        bookcases=[(1, 1), (2, 1), (3, None)],
        challenges=[(n, 2, january(31)) for n in get_ids("enrollments")],
        enrollments=[(n, 1, january(10)) for n in get_ids("enrollments")]
        + [(0, 2, None, 7)],
        shelf_entries=[(2, f"old {n}", READ, day) for n in get_ids("shelf_entries")],
    )
    TableStore(spark, output_dir).commit(
        {SHELF_ENTRIES: Replace(Platform(spark, data_dir).shelf_entries, ENTRY_KEY)}
    )
    requests = [(3, "A"), *((1, f"new {n}") for n in get_ids("requests"))]
    result_df = maintenance.add_read_books(spark, data_dir, output_dir, day, requests)
    assert collect_sorted_rows(result_df.groupBy("outcome").count()) == [
        ("added", len(requests))
    ]
    books_read = len(get_ids("shelf_entries")) + len(get_ids("requests"))
    expected = [(0, 2, 7), *((n, 1, books_read) for n in get_ids("enrollments"))]
    completions_df = TableStore(spark, output_dir).read(COMPLETIONS)
    assert_same_rows(
        collect_sorted_rows(
            completions_df.select("challenge_id", "user_id", "books_read")
        ),
        expected,
    )


def test_failure_before_commit_leaves_shelves_and_completions_unchanged(
    spark, tmp_path, monkeypatch
):
    data_dir = write_small_platform(tmp_path, SCENARIO_CHANGES, recorded=7)
    output_dir = tmp_path / "out"
    expected_backfill = [(9, 1, 7, "kept"), (9, 2, 2, "inserted")]
    assert (
        collect_sorted_rows(maintenance.upsert_completions(spark, data_dir, output_dir))
        == expected_backfill
    )

    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_publish)
        maintenance.completions_after_insert(spark, data_dir, output_dir)
    store = TableStore(spark, output_dir)
    assert SHELF_ENTRIES not in store
    assert collect_sorted_rows(store.read(COMPLETIONS)) == [(9, 1, 7), (9, 2, 2)]

    assert collect_sorted_rows(
        maintenance.completions_after_insert(spark, data_dir, output_dir)
    ) == [(9, 1, 2), (9, 2, 2)]
    expected_rerun = [(9, 1, 2, "updated"), (9, 2, 2, "updated")]
    assert (
        collect_sorted_rows(maintenance.upsert_completions(spark, data_dir, output_dir))
        == expected_rerun
    )
    with pytest.raises(ValueError, match="holds completions"):
        maintenance.shelves_after_changes(spark, data_dir, output_dir)


@pytest.mark.side_by_side
def test_merge_logs_reasons_for_ignored_changes(spark, tmp_path):
    feed = [
        make_change(1, (1, "A", None), None),
        make_change(2, (1, "A", READ), None, old=(1, "E", READ)),
        make_change(3, (3, "B", READ), None, old=(3, "A", READ)),
    ]
    data_dir = write_small_platform(tmp_path, feed)
    output_dir = tmp_path / "out"
    shelves_df = maintenance.shelves_after_changes(spark, data_dir, output_dir)
    assert collect_sorted_rows(shelves_df) == [(3, "B", READ, january(15))]
    log_df = (
        TableStore(spark, output_dir).read(CHANGE_LOG).select("change_id", "outcome")
    )
    assert collect_sorted_rows(log_df) == [
        (1, "no_shelf"),
        (2, "not_stored"),
        (3, "already_shelved"),
    ]


def reference_history(entries, changes):
    """Build the expected history by applying batches sequentially to a dictionary."""
    current = {key: (None, None) for key in entries}
    closed_versions = []
    sorted_changes = sorted(changes, key=lambda row: (row[1], row[0]))
    for batch_no, rows in groupby(sorted_changes, key=lambda row: row[1]):
        batch = [
            row for row in rows if row[7:] == (None, None, None) or row[7:] in current
        ]
        for old_key in {row[7:] for row in batch} & current.keys():
            closed_versions.append((*old_key, *current.pop(old_key), batch_no))
        for row in batch:
            current.setdefault(row[3:6], (row[6], batch_no))
    return closed_versions + [
        (*key, *version, None) for key, version in current.items()
    ]


BOOK_STRATEGY = st.sampled_from("ABCD")
CHANGES_STRATEGY = st.lists(
    st.tuples(
        st.integers(1, 8),
        BOOK_STRATEGY,
        st.one_of(BOOK_STRATEGY, BOOK_STRATEGY, st.none()),
    ),
    min_size=8,
)


@pytest.mark.side_by_side
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sets(BOOK_STRATEGY), CHANGES_STRATEGY), min_size=25, max_size=25
    )
)
def test_bulk_replay_matches_sequential_replay(spark, cases):
    """Each case uses a separate bookcase so that one Spark run can check many cases."""
    entries, changes = [], []
    for bookcase_id, (initial_isbns, steps) in enumerate(cases):
        entries += [(bookcase_id, isbn, READ) for isbn in initial_isbns]
        for batch, new_isbn, old_isbn in steps:
            old_key = (bookcase_id, old_isbn, READ) if old_isbn else (None, None, None)
            day = date.fromordinal(730_000 + len(changes))
            changes.append(
                make_change(
                    len(changes), (bookcase_id, new_isbn, READ), day, old_key, batch
                )
            )
    replay_result = replay_changes(
        create_df(spark, "shelf_entries", entries),
        create_df(spark, "shelf_changes", changes),
        create_df(
            spark, "bookcases", [(bookcase_id, 1) for bookcase_id in range(len(cases))]
        ),
        create_df(spark, "books", [(isbn,) for isbn in "ABCD"]),
    )
    assert_same_rows(
        collect_sorted_rows(replay_result.history()),
        reference_history(entries, changes),
    )
