"""Reading activity over time. ``readings`` is always the output of ``facts.get_readings``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readloom.algorithms.numbering import add_row_numbers
from readloom.algorithms.similar_sets import find_similar_sets
from readloom.functions.columns import distinct_elements
from readloom.functions.dates import month_index, month_start
from readloom.operators import facts


def reading_histories(
    shelf_entries: DataFrame, bookcases: DataFrame, books: DataFrame
) -> DataFrame:
    """Return each user's read entries with titles, numbered by date with nulls last.

    The output is sorted by user, so lookups in the written files can skip other users' pages.
    """
    entries = facts.with_owner(facts.filter_by_shelf(shelf_entries), bookcases).join(
        books, "isbn", "left"
    )
    detail_cols = ["bookcase_id", "isbn", "title", "added_on"]
    sort_cols = [F.asc_nulls_last("added_on"), "isbn", "bookcase_id"]
    numbered = add_row_numbers(
        entries.select("user_id", *detail_cols), "user_id", sort_cols, "entry_no"
    )
    return numbered.select("user_id", F.col("entry_no").cast("int"), *detail_cols)


def reading_year_summary(readings: DataFrame, books: DataFrame) -> DataFrame:
    """Return the distinct book count, active month count and top genre per user and year.

    Ties for the top genre go to the genre that sorts first.
    """
    month_bit = F.call_function("shiftleft", F.lit(1), F.month("added_on"))
    genres = F.posexplode_outer(distinct_elements("genres")).alias("position", "genre")
    genre_sort_key = F.when(
        F.col("genre").isNotNull(), F.struct(-F.col("genre_books"), "genre")
    )
    return (
        readings.groupBy("user_id", F.year("added_on").alias("read_year"), "isbn")
        .agg(F.bit_or(month_bit).alias("months"))
        .join(books, "isbn", "left")
        .select("user_id", "read_year", "months", genres)
        .groupBy("user_id", "read_year", "genre")
        .agg(
            F.count("*").alias("genre_books"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("books"),
            F.bit_or("months").alias("months"),
        )
        .groupBy("user_id", "read_year")
        .agg(
            F.sum("books").alias("books_read"),
            F.bit_count(F.bit_or("months")).cast("long").alias("active_months"),
            F.min(genre_sort_key)["genre"].alias("top_genre"),
        )
    )


def _reading_months(readings: DataFrame) -> DataFrame:
    """Return distinct user and ``month`` pairs. One row per month keeps per-user windows small."""
    return readings.select("user_id", month_start("added_on").alias("month")).distinct()


def reading_streaks(readings: DataFrame) -> DataFrame:
    """Return each user's longest streak of consecutive reading months and their streak count.

    Ties go to the earliest streak.
    """
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("month"))
    return (
        _reading_months(readings)
        .withColumn("streak", month_index("month") - row_number)
        .groupBy("user_id", "streak")
        .agg(F.count("*").alias("months"), F.min("month").alias("start"))
        .groupBy("user_id")
        .agg(
            F.max("months").alias("longest_months"),
            F.min(F.struct(-F.col("months"), "start"))["start"].alias("first_month"),
            F.count("*").alias("streaks"),
        )
    )


def reader_retention(readings: DataFrame) -> DataFrame:
    """Compute monthly retention, with readers assigned to cohorts by their first reading month."""
    months_since = month_index("month") - month_index("cohort_month")
    return (
        _reading_months(readings)
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_readers"))
        .withColumn(
            "cohort_size",
            F.max("active_readers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_readers") / F.col("cohort_size"))
    )


def genre_monthly_trends(shelf_entries: DataFrame, books: DataFrame) -> DataFrame:
    """Count read entries per genre and month, with the monthly share and previous month's count."""
    monthly_book_counts = (
        facts.filter_by_shelf(shelf_entries)
        .filter(F.col("added_on").isNotNull())
        .groupBy("isbn", month_start("added_on").alias("month_start"))
        .count()
    )
    month_window = Window.partitionBy("month_start")
    prev_month_window = (
        Window.partitionBy("genre")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    return (
        facts.explode_genres(monthly_book_counts.join(books, "isbn"))
        .groupBy("genre", "month_start")
        .agg(F.sum("count").alias("read_entries"))
        .withColumn(
            "share", F.col("read_entries") / F.sum("read_entries").over(month_window)
        )
        .withColumn(
            "previous_entries",
            F.coalesce(F.sum("read_entries").over(prev_month_window), F.lit(0)),
        )
    )


def similar_readers(
    shelf_entries: DataFrame,
    bookcases: DataFrame,
    min_books: int = 10,
    min_similarity: Decimal = Decimal("0.6"),
) -> DataFrame:
    """Find all user pairs whose read books meet a Jaccard threshold, with no false negatives."""
    read_books = facts.get_user_books(
        facts.filter_by_shelf(shelf_entries), bookcases
    ).toDF("owner", "token")
    pairs = find_similar_sets(read_books, min_similarity, min_books)
    return pairs.toDF("user_a", "user_b", "shared_books", "similarity")
