"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from readloom.operators import estimates
from readloom.plans import reading, sql
from tests.support import connect_duckdb, collect_sorted_rows

READINGS_SQL = sql.get_statement("_readings")

parametrize_datasets = pytest.mark.parametrize("data", ["medium", "awkward", "empty"])


@pytest.mark.side_by_side
@parametrize_datasets
def test_genre_readers(spark, data_dirs, data):
    data_dir = data_dirs[data]
    exact = connect_duckdb(data_dir).sql(f"""
        WITH r AS (
            SELECT genre, year(added_on) AS read_year, user_id
            FROM ({READINGS_SQL}) JOIN ({sql.get_statement("_book_genres")}) USING (isbn)
        )
        SELECT y.genre, y.read_year, count(DISTINCT user_id) FILTER (r.read_year = y.read_year),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT genre, read_year FROM r) y
        JOIN r ON r.genre = y.genre AND r.read_year <= y.read_year
        GROUP BY ALL ORDER BY ALL
    """)
    actual = collect_sorted_rows(reading.approx_genre_readers(spark, data_dir))
    for estimate, expected in zip(actual, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


@pytest.mark.side_by_side
@parametrize_datasets
def test_reading_quantiles(spark, data_dirs, data):
    data_dir = data_dirs[data]
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT read_year, list(books)
        FROM (
            SELECT user_id, year(added_on) AS read_year, count(DISTINCT isbn) AS books
            FROM ({READINGS_SQL}) GROUP BY ALL
        )
        GROUP BY ALL ORDER BY ALL
    """)
    actual = collect_sorted_rows(reading.approx_reading_quantiles(spark, data_dir))
    for row, (year, counts) in zip(actual, exact.fetchall(), strict=True):
        assert row[:2] == (year, len(counts))
        for value, quantile in zip(row[2:], (0.5, 0.9, 0.99), strict=True):
            assert value in counts
            assert (
                sum(count < value for count in counts) / len(counts) <= quantile + 0.001
            )
            assert (
                sum(count <= value for count in counts) / len(counts)
                >= quantile - 0.001
            )


def assert_finds_heavy_hitters(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        isbn for isbn, count in exact_counts.items() if count * 1000 >= total
    } <= set(estimated_counts)
    for isbn, estimate in estimated_counts.items():
        assert exact_counts[isbn] * 2000 >= total
        assert abs(estimate - exact_counts[isbn]) * 2000 <= total


@pytest.mark.side_by_side
@parametrize_datasets
def test_most_shelved_books(spark, data_dirs, data):
    data_dir = data_dirs[data]
    exact = (
        connect_duckdb(data_dir)
        .sql("SELECT isbn, count(*) FROM shelf_entries GROUP BY ALL")
        .fetchall()
    )
    actual = collect_sorted_rows(reading.approx_most_shelved_books(spark, data_dir))
    assert_finds_heavy_hitters(dict(actual), dict(exact))


@pytest.mark.side_by_side
def test_finds_heavy_hitters_at_threshold_with_long_tail(spark):
    row_id = F.col("id")
    isbn = (
        F.when(row_id % 1000 < 20, row_id % 1000)
        .otherwise(row_id + 1000)
        .cast("string")
    )
    entries_df = spark.range(300_000, numPartitions=12).select(isbn.alias("isbn"))
    exact = {str(book): 300 for book in range(20)} | {
        f"rare {n}": 1 for n in range(294_000)
    }
    assert_finds_heavy_hitters(
        dict(collect_sorted_rows(estimates.approx_most_shelved_books(entries_df))),
        exact,
    )
