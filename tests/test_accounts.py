"""Test account export and erasure."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from readloom import Platform
from readloom.operators import erasure
from readloom.plans import accounts
from tests.awkward import generate_edge_case_tables
from tests.support import create_df, collect_sorted_rows, write_tables

pytestmark = pytest.mark.side_by_side


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def to_sorted_json(items):
    return sorted(json.dumps(item, sort_keys=True, default=str) for item in items)


def read_exported_records(output_dir):
    files = Path(output_dir, accounts.ARCHIVES).glob("part-*")
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def test_export_writes_one_lossless_json_line_per_account(
    spark, awkward_data, tmp_path
):
    accounts.export_account_archives(spark, awkward_data, tmp_path)
    tables = {n: read_table_rows(awkward_data, n) for n in generate_edge_case_tables()}
    archives = read_exported_records(tmp_path)
    titles = {book["isbn"]: book["title"] for book in tables["books"]}
    entries = [
        {**row, "title": titles.get(row["isbn"])} for row in tables["shelf_entries"]
    ]
    assert to_sorted_json(archive["user"] for archive in archives) == to_sorted_json(
        tables["users"]
    )
    for archive in archives:
        user_id = archive["user"]["user_id"]
        user_rows = {
            name: to_sorted_json(row for row in rows if row.get("user_id") == user_id)
            for name, rows in tables.items()
        }
        for name in ("posts", "purchases", "enrollments"):
            assert to_sorted_json(archive[name]) == user_rows[name]
        assert to_sorted_json(archive["votes"]) == sorted(set(user_rows["poll_votes"]))
        followed_ids = {
            f["followed_id"] for f in tables["follows"] if f["follower_id"] == user_id
        }
        assert sorted(archive["followed"]) == sorted(followed_ids)
        assert (
            to_sorted_json(bookcase["bookcase"] for bookcase in archive["bookcases"])
            == user_rows["bookcases"]
        )
        for bookcase in archive["bookcases"]:
            expected_entries = [
                e
                for e in entries
                if e["bookcase_id"] == bookcase["bookcase"]["bookcase_id"]
            ]
            assert to_sorted_json(bookcase["entries"]) == to_sorted_json(
                expected_entries
            )


def test_export_overwrites_previous_output(spark, awkward_data, tmp_path):
    accounts.export_account_archives(spark, awkward_data, tmp_path)
    # Use a synthetic name containing the export format's delimiters and escape characters.
    name = '"],[\n\r\t %s\\ ['
    single_user_platform = Platform(
        spark,
        awkward_data,
        users=create_df(spark, "users", [(12345, name, None, False)]),
    )
    summary_rows = collect_sorted_rows(
        accounts.export_account_archives(spark, single_user_platform, tmp_path)
    )
    assert summary_rows == [(12345, name, 0, 0, 0, None, 0, 0, 0, 0, 0, 0)]
    assert [
        archive["user"]["user_name"] for archive in read_exported_records(tmp_path)
    ] == [name]


def test_erasure_preserves_unrelated_rows_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    erased_user_ids = {1, -7, 5, 999}
    source_tables = {
        name: read_table_rows(awkward_data, name) for name in erasure.ERASURE_RULES
    }
    counts = accounts.erase_accounts(
        spark, awkward_data, tmp_path / "once", [*erased_user_ids, 1, None]
    )
    counts = {name: tuple(row_counts) for name, *row_counts in counts.collect()}
    bookcase_ids = {
        row["bookcase_id"]
        for row in source_tables["bookcases"]
        if row["user_id"] in erased_user_ids
    }
    post_ids = {
        row["post_id"]
        for row in source_tables["posts"]
        if row["user_id"] in erased_user_ids
    }
    erasure_keys = dict.fromkeys(
        ["user_id", "follower_id", "followed_id"], erased_user_ids
    )
    erasure_keys |= {
        "bookcase_id": bookcase_ids,
        "old_bookcase_id": bookcase_ids,
        "post_id": post_ids,
    }
    for name, rows in source_tables.items():
        assert read_table_rows(awkward_data, name) == rows
        if name in ("purchases", "poll_votes"):
            rows = [
                {**row, "user_id": None} if row["user_id"] in erased_user_ids else row
                for row in rows
            ]
        retained_rows = [
            row
            for row in rows
            if not any(row.get(key) in ids for key, ids in erasure_keys.items())
        ]
        assert to_sorted_json(
            read_table_rows(tmp_path / "once", name)
        ) == to_sorted_json(retained_rows), name
        anonymized_count = sum(
            new != old and new in retained_rows
            for old, new in zip(source_tables[name], rows)
        )
        assert counts[name] == (
            len(rows) - len(retained_rows),
            anonymized_count,
            len(retained_rows) - anonymized_count,
        ), name

    rerun_df = accounts.erase_accounts(
        spark, tmp_path / "once", tmp_path / "twice", list(erased_user_ids)
    )
    assert [row[1:3] for row in collect_sorted_rows(rerun_df)] == [(0, 0)] * 9


def test_validation_reports_columns_still_containing_erased_keys(spark, tmp_path):
    tables = dict.fromkeys(erasure.ERASURE_RULES, []) | {
        "posts": [(4, 1)],
        "poll_votes": [(1, 4, 2)],
    }
    platform = Platform(spark, write_tables(tmp_path, **tables))
    erasure_keys = erasure.get_erasure_keys(
        platform, create_df(spark, "user_id INT", [(1,)])
    )
    with pytest.raises(
        ValueError, match="in poll_votes.post_id, posts.post_id, posts.user_id$"
    ):
        erasure.validate_erasure(platform, erasure_keys)


def test_erasure_requires_account_selection_and_new_output_dir(spark, awkward_data):
    with pytest.raises(ValueError, match="either accounts or dormant_before"):
        accounts.erase_accounts(spark, awkward_data)
    with pytest.raises(FileExistsError):
        accounts.erase_accounts(spark, awkward_data, awkward_data, [1])
