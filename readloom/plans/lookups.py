"""Jobs for table scans, lookups and user-supplied SQL."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readloom.labels import FAVORITES_SHELF
from readloom.operators import lookups
from readloom.operators.statements import run_statement
from readloom.sources.platform import DataDir, Platform

RECENT_ENTRIES_PER_BOOK = """
    SELECT isbn, count(*) AS entries
    FROM shelf_entries
    WHERE shelf IN (?, ?) AND added_on >= ?
    GROUP BY isbn
"""

# The second shelf name is a SQL injection payload. Parameter binding treats it as a plain string.
EXAMPLE_VALUES = (FAVORITES_SHELF, "x' OR '1'='1", date(2025, 1, 1))


def scan_table(
    spark: SparkSession, data_dir: DataDir, table: str = "shelf_entries"
) -> DataFrame:
    """Read a table after validating its files against the declared schema."""
    platform = Platform(spark, data_dir)
    platform.verify([table])
    return platform.read(table)


def parameterized_query(
    spark: SparkSession,
    data_dir: DataDir,
    statement: str = RECENT_ENTRIES_PER_BOOK,
    values: Sequence[object] = EXAMPLE_VALUES,
    naming: str = "tables",
) -> DataFrame:
    """Run a SQL query against the tables, binding a value to each ``?`` placeholder."""
    return run_statement(Platform(spark, data_dir), statement, values, naming)


def list_challenges(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List all reading challenges."""
    return lookups.list_challenges(Platform(spark, data_dir).challenges)


def user_read_books(
    spark: SparkSession, data_dir: DataDir, user_id: int = 1
) -> DataFrame:
    """Look up the books that a user has marked as read."""
    platform = Platform(spark, data_dir)
    return lookups.user_read_books(platform.shelf_entries, platform.bookcases, user_id)


def user_completions(
    spark: SparkSession, data_dir: DataDir, user_id: int = 1
) -> DataFrame:
    """Look up a user's recorded challenge completions."""
    return lookups.user_completions(Platform(spark, data_dir).enrollments, user_id)
