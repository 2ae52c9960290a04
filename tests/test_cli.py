"""Test the command-line interface."""

from __future__ import annotations

import csv
from datetime import date

import pytest

from readloom.cli import discover_jobs, main
from tests.support import collect_sorted_rows, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, enrollments=[(1, 1, None, 111), (2, 5, None, 555)]
    )
    main(["user_completions", data_dir, "--user-id", "5"], spark)
    stdout = capsys.readouterr().out
    assert "555" in stdout and "111" not in stdout


def test_invalid_option_exits_with_error_message(spark, empty_data, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["top_buyers", empty_data, "--more-than", "0"], spark)
    assert exc_info.value.code == 2 and "at least 1" in capsys.readouterr().err


def test_csv_output_preserves_text(spark, tmp_path):
    title = ' "Padded", quoted\nand broken '
    data_dir = write_tables(tmp_path, books=[("007", title), ("008", "other")])
    (tmp_path / "values.json").write_text('["007"]')
    statement_args = ["--statement", "SELECT isbn, title FROM books WHERE isbn = ?"]
    output_args = ["--save", str(tmp_path / "result"), "--format", "csv"]
    values_arg = f"--values=@{tmp_path}/values.json"
    main(
        ["parameterized_query", data_dir, *statement_args, values_arg, *output_args],
        spark,
    )
    (csv_path,) = (tmp_path / "result").glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["isbn", "title"], ["007", title]]


def test_lookups_read_added_book_and_completed_challenge_from_ledger(spark, tmp_path):
    today = date(2024, 5, 1)
    ledger_dir = str(tmp_path / "ledger")
    data_dir = write_tables(
        tmp_path,
        books=[("A",)],
        bookcases=[(4, 1)],
        shelf_entries=[],
        challenges=[(9, 1, today)],
        enrollments=[(9, 1, today)],
        shelf_changes=[(1, 1, None, 4, "A", "Lidos")],
    )
    main(
        ["add_read_books", data_dir, "--out", ledger_dir, "--today", str(today)], spark
    )
    expected = {
        "user_read_books": [(4, "A", "Lidos", today)],
        "user_completions": [(9, 1)],
    }
    for lookup, rows in expected.items():
        main(
            [
                lookup,
                data_dir,
                "--ledger",
                ledger_dir,
                "--save",
                str(tmp_path / lookup),
            ],
            spark,
        )
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path / lookup))) == rows
