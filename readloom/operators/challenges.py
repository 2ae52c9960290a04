"""Reading challenge progress and completion metrics.

An enrollment's window runs from its own ``start_date`` to its challenge's ``end_date``,
inclusive. A book counts once if the user added it to the read shelf of any of their bookcases
within the window. Null dates never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.functions.columns import or_zero, int_div, ceil_div
from readloom.functions.frames import repartition_for_fan_out, top_k, union_all
from readloom.functions.sieves import sparse_join
from readloom.sources.schemas import ENROLLMENT_KEY
from readloom.sources.scratch import materialize, materialize_with_metrics

# Maximum windows per reader for a direct join, which bounds the fan-out of each reading.
MAX_DIRECT_WINDOWS = 64

_WINDOWS_PER_TASK = 512
_COMPARISONS_PER_TASK = 1_000_000

# A reader with more readings than this is skewed and may need to be split across tasks.
_READER_SKEW_THRESHOLD = 10_000


def get_stored_completions(enrollments: DataFrame) -> DataFrame:
    """Return the stored completions, which may be out of sync with the current shelves."""
    recorded = enrollments.filter(F.col("recorded_books").isNotNull())
    return recorded.select(*ENROLLMENT_KEY, F.col("recorded_books").alias("books_read"))


def build_enrollment_windows(
    enrollments: DataFrame, challenges: DataFrame
) -> DataFrame:
    """Add the challenge's ``goal`` and ``end_date`` to each enrollment, or nulls if unmatched."""
    return enrollments.join(challenges.drop("group_id"), "challenge_id", "left")


def reaches_goal(count_column: str = "books_read") -> Column:
    """Check whether a count meets the goal. A goal of 0 needs one book; null is never met."""
    return F.col("goal").isNotNull() & (
        F.col(count_column) >= F.greatest("goal", F.lit(1))
    )


def get_first_reads(
    windows: DataFrame, readings: DataFrame, reader_keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return counts of ``books`` first read within each window, dated by ``added_on``.

    A window can have several rows for one day. ``reader_keys`` are the join keys between windows
    and readings. Most readers have few windows and are joined directly. For readers with many,
    that would cost windows times readings, so their readings are pre-aggregated by day.

    Regular readers are repartitioned based on a precomputed comparison count. Spark cannot split
    those partitions, so skewed readers go through a separate join whose partitions it can split.
    """
    keys = list(reader_keys)
    n_windows = F.col("windows")
    n_readings = F.col("readings")
    sides = [windows.select(*keys, F.lit(1).alias("window")), readings.select(*keys)]
    counts = [
        F.count("window").alias("windows"),
        F.count_if(F.isnull("window")).alias("readings"),
    ]
    is_high_fanout = n_windows > MAX_DIRECT_WINDOWS
    is_skewed = ~is_high_fanout & (n_readings > _READER_SKEW_THRESHOLD)
    join_cost = F.greatest(n_windows * n_readings, n_windows, n_readings)
    reader_stats, n_high_fanout, n_skewed, n_comparisons = materialize_with_metrics(
        union_all(sides).groupBy(*keys).agg(*counts),
        F.count_if(is_high_fanout),
        F.count_if(is_skewed),
        F.sum(F.when(~is_high_fanout & ~is_skewed, join_cost)),
    )

    def filter_by_readers(condition: Column, how: str) -> list[DataFrame]:
        matching_readers = reader_stats.filter(condition).select(*keys)
        return [
            sparse_join(side, matching_readers, keys, how)
            for side in (windows, readings)
        ]

    regular_sides = [windows, readings]
    if n_high_fanout or n_skewed:
        regular_sides = filter_by_readers(is_high_fanout | is_skewed, "left_anti")
    if tasks := (n_comparisons or 0) // _COMPARISONS_PER_TASK:
        regular_sides = [
            repartition_for_fan_out(side, *keys, tasks=tasks) for side in regular_sides
        ]
    results = [_first_reads_by_book(*regular_sides, keys)]
    if n_skewed:
        results.append(
            _first_reads_by_book(*filter_by_readers(is_skewed, "left_semi"), keys)
        )
    if n_high_fanout:
        high_fanout_readers = materialize(
            reader_stats.filter(is_high_fanout).drop("readings")
        )
        results.append(
            _first_reads_by_day(windows, readings, high_fanout_readers, keys)
        )
    return union_all(results)


def _in_window() -> Column:
    return F.col("added_on").between(F.col("start_date"), F.col("end_date"))


def _first_reads_by_book(
    windows: DataFrame, readings: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        windows.join(readings, keys)
        .filter(_in_window())
        .groupBy(*windows.columns, "isbn")
        .agg(F.min("added_on").alias("added_on"), F.lit(1).cast("long").alias("books"))
        .drop("isbn")
    )


def _first_reads_by_day(
    windows: DataFrame, readings: DataFrame, readers: DataFrame, keys: list[str]
) -> DataFrame:
    """Count first reads for high-fan-out ``readers`` using daily aggregates and a salted join.

    A reading is a book's first in a window if and only if any previous one precedes the window.
    It is therefore enough to count readings by date and previous date, so the rows per reader
    are bounded by the number of date pairs regardless of how many books they read.
    """
    read_dates = (
        readings.join(readers, keys)
        .groupBy(*keys, "windows", "isbn")
        .agg(F.sort_array(F.collect_set("added_on")).alias("dates"))
    )
    previous_date = F.get("dates", F.col("position") - 1).alias("previous_on")
    n_salts = ceil_div(F.col("windows"), _WINDOWS_PER_TASK)
    salted_keys = [*keys, "salt"]
    daily_counts = (
        read_dates.select("*", F.posexplode("dates").alias("position", "added_on"))
        .groupBy(*keys, "windows", "added_on", previous_date)
        .agg(F.count("*").alias("books"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    salted_windows = windows.join(readers, keys).withColumn(
        "salt", F.pmod(F.hash(*windows.columns), n_salts)
    )
    is_first_read = F.col("previous_on").isNull() | (
        F.col("previous_on") < F.col("start_date")
    )
    return (
        repartition_for_fan_out(salted_windows, *salted_keys)
        .join(repartition_for_fan_out(daily_counts, *salted_keys), salted_keys)
        .filter(_in_window() & is_first_read)
        .select(*windows.columns, "added_on", "books")
    )


def count_books(
    windows: DataFrame,
    readings: DataFrame,
    reader_keys: Sequence[str] = ("user_id",),
    keep_zeros: bool = False,
) -> DataFrame:
    """Add ``books_read`` to each window, dropping zero counts unless ``keep_zeros`` is set."""
    counts = get_first_reads(windows, readings, reader_keys)
    if keep_zeros:
        counts = union_all([counts, windows.withColumn("books", F.lit(0))])
    return counts.groupBy(*windows.columns).agg(F.sum("books").alias("books_read"))


def challenge_progress(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Return ``books_read`` for each enrollment with at least one book read."""
    bounds = windows.select(*ENROLLMENT_KEY, "start_date", "end_date")
    return count_books(bounds, readings).select(*ENROLLMENT_KEY, "books_read")


def completed_challenges(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the enrollments that reach their goal, with their book counts."""
    completed = count_books(windows.drop("recorded_books"), readings).filter(
        reaches_goal()
    )
    return completed.select(*ENROLLMENT_KEY, "books_read")


def merge_completions(stored: DataFrame, recounts: DataFrame) -> DataFrame:
    """Upsert recounts into stored completions, with an ``action`` of inserted, updated or kept.

    A recount overwrites the stored count even if it is lower. Completions are never deleted.
    """
    action = (
        F.when(F.col("recounted").isNull(), "kept")
        .when(F.col("books_read").isNull(), "inserted")
        .otherwise("updated")
    )
    recounts = recounts.withColumnRenamed("books_read", "recounted")
    return stored.join(recounts, ENROLLMENT_KEY, "full").select(
        *ENROLLMENT_KEY,
        F.coalesce("recounted", "books_read").alias("books_read"),
        action.alias("action"),
    )


def completion_drift(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile completions against the shelves and return the missing, stale or unearned ones."""
    recorded = F.col("recorded_books")
    finding = (
        F.when(reaches_goal() & recorded.isNull(), "missing")
        .when(reaches_goal() & (recorded != F.col("books_read")), "stale")
        .when(~reaches_goal() & recorded.isNotNull(), "unearned")
    )
    return (
        count_books(windows, readings, keep_zeros=True)
        .select(
            *ENROLLMENT_KEY, "recorded_books", "books_read", finding.alias("finding")
        )
        .filter(F.col("finding").isNotNull())
    )


def challenge_finish_dates(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the date each enrollment reached its goal and the number of days it took."""
    cumulative_window = Window.partitionBy(*ENROLLMENT_KEY).orderBy("added_on")
    return (
        get_first_reads(windows.drop("recorded_books"), readings, ["user_id"])
        .groupBy(*ENROLLMENT_KEY, "start_date", "goal", "added_on")
        .agg(F.sum("books").alias("books"))
        .withColumn("books_read", F.sum("books").over(cumulative_window))
        .filter(reaches_goal())
        .groupBy(*ENROLLMENT_KEY, "start_date")
        .agg(F.min("added_on").alias("finished_on"))
        .withColumn("days_taken", F.datediff("finished_on", "start_date"))
        .drop("start_date")
    )


def challenge_leaderboards(
    progress: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the top readers per challenge in ``challenge_progress``, breaking ties by lower ID."""
    require_positive(places=top_n)
    leaders = top_k(progress, "challenge_id", [F.desc("books_read"), "user_id"], top_n)
    return leaders.join(users, "user_id", "left").select(
        "challenge_id", "place", "user_id", "user_name", "books_read"
    )


def challenge_funnel(
    challenges: DataFrame, windows: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return enrolled, started and finished counts and mean goal attainment per challenge."""
    stages = (
        count_books(windows.drop("recorded_books"), readings, keep_zeros=True)
        .groupBy("challenge_id")
        .agg(
            F.count("*").alias("enrolled"),
            F.count_if(F.col("books_read") > 0).alias("started"),
            F.count_if(reaches_goal()).alias("finished"),
            F.avg("books_read").alias("mean_books"),
        )
    )
    return challenges.join(stages, "challenge_id", "left").select(
        "challenge_id",
        or_zero("enrolled"),
        or_zero("started"),
        or_zero("finished"),
        F.when(F.col("goal") > 0, F.try_divide("mean_books", "goal")).alias(
            "mean_attainment"
        ),
    )


def challenge_pace(
    windows: DataFrame, readings: DataFrame, as_of_date: date
) -> DataFrame:
    """Return books read, books due and status for each enrollment active on ``as_of_date``.

    The number of books due grows linearly over the window.
    """
    as_of = F.lit(as_of_date)
    elapsed_days = F.datediff(as_of, "start_date").cast("long") + 1
    total_days = F.datediff("end_date", "start_date") + 1
    active_windows = (
        windows.filter(
            (F.col("goal") > 0) & as_of.between(F.col("start_date"), F.col("end_date"))
        )
        .withColumn("books_due", int_div(F.col("goal") * elapsed_days, total_days))
        .withColumn("end_date", as_of)
    )
    status = (
        F.when(reaches_goal(), "done")
        .when(F.col("books_read") >= F.col("books_due"), "on_track")
        .otherwise("behind")
    )
    return count_books(
        active_windows.drop("recorded_books"), readings, keep_zeros=True
    ).select(*ENROLLMENT_KEY, "books_read", "books_due", status.alias("status"))
