"""Tests for lookups and reports against hand-computed results."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from readloom.operators import lookups, reports
from readloom.plans import lookups as lookup_jobs
from readloom.plans import reports as report_jobs
from readloom.plans import sql
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_rows,
    collect_sorted_rows,
    write_tables,
)


def make_member(user_id, name, *group_ids):
    return {
        "user_id": user_id,
        "user_name": name,
        "is_author": False,
        "group_ids": list(group_ids),
    }


@pytest.mark.parametrize("most_listed", [1, 2])
def test_user_read_books_spans_bookcases_and_sorts_null_dates_last(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(lookups, "MAX_LISTED_BOOKCASES", most_listed)
    day = date(2024, 1, 1)
    entries = [
        (1, "X", "Lidos", None),
        (2, "X", "Lidos", day),
        (1, "Y", "Lidos ", day),
        (3, "Z", "Lidos", day),
    ]
    bookcases = create_df(spark, "bookcases", [(1, 7), (2, 7), (3, 8)])
    result = lookups.user_read_books(
        create_df(spark, "shelf_entries", entries), bookcases, 7
    )
    assert collect_rows(result) == [entries[1], entries[0]]


def test_users_in_all_groups_returns_all_users_for_empty_category(spark):
    users = [
        make_member(1, "A", "g", "h", "i"),
        make_member(2, "B", "g", "g"),
        {"user_id": 3},
    ]
    users = create_df(spark, "users", users)
    groups = create_df(
        spark, "reader_groups", [("g", "", "Fantasia"), ("h", "", "Fantasia")]
    )
    assert collect_sorted_rows(reports.users_in_all_groups(users, groups)) == [(1, "A")]
    result = reports.users_in_all_groups(users, groups, "Terror")
    assert collect_sorted_rows(result) == [(1, "A"), (2, "B"), (3, None)]


def test_prolific_posters_counts_post_once_per_group_and_separates_same_name_users(
    spark,
):
    users = create_df(
        spark,
        "users",
        [
            make_member(1, "A"),
            make_member(2, "B"),
            make_member(3, "C"),
            make_member(4, "C"),
        ],
    )
    posts = [{"post_id": 0, "user_id": 1, "group_ids": ["g", "h", "i", "j", "j", None]}]
    posts += list(enumerate([2, 2, 3, 3, 3, 4, 4, 4], start=1))
    result = reports.prolific_posters(users, create_df(spark, "posts", posts))
    assert collect_rows(result) == [("A", 4, 4), ("C", 3, 0), ("C", 3, 0)]


def test_attainment_is_compared_without_rounding_error(spark):
    result = reports.high_attainment_challenges(
        create_df(spark, "challenges", [(1, 90), (2, 10), (3, None)]),
        create_df(
            spark,
            "enrollments",
            [
                (1, 1, None, 63),
                (2, 1, None, 7),
                (2, 2, None, 8),
                (2, 3),
                (3, 1, None, 5),
            ],
        ),
        create_df(spark, "reader_groups", []),
    )
    assert collect_rows(result) == [(2, None, 10, 2, 7.5)]


def test_popular_polls_counts_distinct_voters_and_deduplicates_group_names(spark):
    polls = [
        {
            "post_id": 1,
            "kind": "poll",
            "question": "six",
            "group_ids": ["g", "h", "i", "gone"],
        },
        {"post_id": 2, "kind": "poll", "question": "five"},
    ]
    votes = [(10, 1, user_id) for user_id in range(6)] + [(11, 1, 0), (12, 1, None)]
    votes += [(20, 2, user_id) for user_id in range(5)] + [(21, 2, 0)]
    result = reports.popular_polls(
        create_df(spark, "posts", polls),
        create_df(spark, "poll_votes", votes),
        create_df(spark, "reader_groups", [("g", "Club"), ("h", "Club"), ("i", "Den")]),
    )
    assert collect_rows(result) == [
        ("six", name, 6, 2) for name in ("Club", "Den", None)
    ]


def test_top_buyers_averages_per_line_item_and_ignores_empty_purchases(spark):
    line_items = [{"isbn": "X", "quantity": 1}, {"isbn": "X", "quantity": 3}]
    purchases = create_df(
        spark, "purchases", [(1, 1, line_items), (2, 1, []), (3, 1, None)]
    )
    result = reports.top_buyers(
        create_df(spark, "users", [make_member(1, "A")]), purchases
    )
    assert collect_rows(result) == [("A", 1, 4, 2.0)]


def test_most_favorited_books_counts_bookcases_and_deduplicates_names(spark):
    names = {1: "Ana", 2: "Ana", 3: "Bia", 4: "", 5: None}
    owners = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 1)]
    favorites = {"X": [1, 2, 3, 4], "Y": [1, 7, 5], "Z": [5, 6], "lone": [1]}
    entries = [
        (bookcase, isbn, "Favoritos")
        for isbn in favorites
        for bookcase in favorites[isbn]
    ]
    result = reports.most_favorited_books(
        create_df(spark, "books", [(isbn, isbn) for isbn in favorites]),
        create_df(spark, "shelf_entries", entries),
        create_df(spark, "bookcases", owners),
        create_df(spark, "users", names.items()),
    )
    assert collect_rows(result) == [
        ("X", 4, ", Ana, Bia"),
        ("Y", 3, "Ana"),
        ("Z", 2, None),
    ]


@pytest.mark.parametrize(
    ("job", "sort_key"),
    [
        (lookup_jobs.list_challenges, lambda row: row.challenge_id),
        (report_jobs.prolific_posters, lambda row: -row.total_posts),
        (
            report_jobs.book_popularity_by_genre,
            lambda row: (row.genre, -row.total_reviews),
        ),
        (report_jobs.high_attainment_challenges, lambda row: -row.avg_books_read),
        (report_jobs.active_users_by_followers, lambda row: -row.followers),
        (report_jobs.popular_polls, lambda row: -row.total_voters),
        (report_jobs.top_buyers, lambda row: -row.total_books),
        (report_jobs.most_favorited_books, lambda row: -row.favorite_bookcases),
        (report_jobs.silent_group_members, lambda row: -row.total_groups),
    ],
)
def test_results_are_sorted(spark, awkward_data, job, sort_key):
    keys = [sort_key(row) for row in job(spark, awkward_data).collect()]
    assert keys and keys == sorted(keys)


@pytest.mark.parametrize("value", [0, -1, 1.5, True, None])
@pytest.mark.parametrize(
    "job",
    [
        lookup_jobs.user_read_books,
        lookup_jobs.user_completions,
        report_jobs.prolific_posters,
        report_jobs.top_buyers,
    ],
)
def test_ids_and_thresholds_must_be_positive_integers(spark, empty_data, job, value):
    with pytest.raises(ValueError, match="at least 1"):
        job(spark, empty_data, value)


def test_republishing_overwrites_only_selected_reports_as_plain_parquet(
    spark, awkward_data, tmp_path
):
    def read_report(name):
        return spark.read.parquet(str(tmp_path / name), recursiveFileLookup=True)

    names = ["top_buyers", "silent_group_members"]
    report_jobs.publish_reports(spark, awkward_data, tmp_path, names)
    report_jobs.publish_reports(spark, awkward_data, tmp_path, names[:1])
    assert_matches_sql(
        read_report("top_buyers"), sql.get_statement("top_buyers"), awkward_data
    )
    no_match_params = {"top_buyers": {"more_than": 2**60}}
    counts = report_jobs.publish_reports(
        spark, awkward_data, tmp_path, names[:1], no_match_params
    )
    assert collect_sorted_rows(counts) == [("top_buyers", 0)]
    assert pq.read_table(tmp_path / "top_buyers").shape == (0, 4)
    assert_matches_sql(read_report(names[1]), sql.get_statement(names[1]), awkward_data)


def test_publish_reports_does_not_overwrite_unmanaged_directory(
    spark, awkward_data, tmp_path
):
    (tmp_path / "top_buyers").mkdir()
    with pytest.raises(FileExistsError, match="top_buyers"):
        report_jobs.publish_reports(spark, awkward_data, tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["top_buyers"]


@pytest.mark.parametrize(
    "arguments",
    [
        {"names": ["top_buyers", "best_sellers"]},
        {"names": []},
        {"parameters": {"top_buyers": {"more_than": 0}}},
        {"parameters": {"best_sellers": {}}},
    ],
)
def test_publish_reports_writes_nothing_on_invalid_arguments(
    spark, awkward_data, tmp_path, arguments
):
    with pytest.raises(ValueError):
        report_jobs.publish_reports(spark, awkward_data, tmp_path, **arguments)
    assert list(tmp_path.iterdir()) == []


def test_bound_parameters_prevent_sql_injection(spark, tmp_path):
    # This shelf name would match every row if it were interpolated into the statement.
    payload = "x' OR '1'='1"
    data_dir = write_tables(
        tmp_path, shelf_entries=[(1, "A", payload), (1, "B", "Lidos")]
    )
    statement = "SELECT isbn AS `Book no.` FROM shelf_entries WHERE shelf = ?"
    result = lookup_jobs.parameterized_query(spark, data_dir, statement, [payload])
    assert (result.columns, collect_sorted_rows(result)) == (["Book no."], [("A",)])


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO follows VALUES (3, 4)",
        "INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT * FROM one",
        "FROM follows INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT 1",
        "CREATE TABLE copied USING parquet LOCATION '{}' AS SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW follows'",
    ],
)
def test_rejects_non_query_statements(spark, tmp_path, statement):
    data_dir = write_tables(tmp_path, follows=[(1, 2)])
    with pytest.raises(ValueError, match="only queries"):
        lookup_jobs.parameterized_query(
            spark, data_dir, statement.format(tmp_path / "out"), []
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("naming", "statement"),
    [
        (
            "relations",
            "SELECT challenge_id, books_read FROM completions WHERE user_id = ?",
        ),
        (
            "database",
            "SELECT DID AS challenge_id, Meta_Alcancada AS books_read "
            "FROM EstatisticasUsuario JOIN Concluidos USING (UID) WHERE UID = ?",
        ),
    ],
)
def test_queries_support_relational_schema_names(
    spark, awkward_data, naming, statement
):
    result = lookup_jobs.parameterized_query(
        spark, awkward_data, statement, [1], naming
    )
    assert_matches_sql(result, sql.get_statement("user_completions"), awkward_data)
