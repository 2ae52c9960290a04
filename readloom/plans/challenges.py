"""Jobs for reading challenge progress and results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import challenges, facts
from readloom.sources.platform import DataDir, Platform


def _load_windows_and_readings(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    platform = Platform(spark, data_dir)
    return (
        challenges.build_enrollment_windows(platform.enrollments, platform.challenges),
        facts.get_readings(platform.shelf_entries, platform.bookcases),
    )


def challenge_progress(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the books that each enrolled user has read within their enrollment window."""
    return challenges.challenge_progress(*_load_windows_and_readings(spark, data_dir))


def completed_challenges(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the enrollments that meet their goal, based on the current shelf entries."""
    return challenges.completed_challenges(*_load_windows_and_readings(spark, data_dir))


def completion_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the completion records that are missing, stale or no longer valid."""
    return challenges.completion_drift(*_load_windows_and_readings(spark, data_dir))


def challenge_finish_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the date on which each user reached a challenge's goal."""
    return challenges.challenge_finish_dates(
        *_load_windows_and_readings(spark, data_dir)
    )


def challenge_leaderboards(
    spark: SparkSession, data_dir: DataDir, places: int = 10
) -> DataFrame:
    """Rank the top readers in each challenge."""
    users = Platform(spark, data_dir).users
    return challenges.challenge_leaderboards(
        challenge_progress(spark, data_dir), users, places
    )


def challenge_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the users who enrolled in, started and finished each challenge."""
    challenges_df = Platform(spark, data_dir).challenges
    return challenges.challenge_funnel(
        challenges_df, *_load_windows_and_readings(spark, data_dir)
    )


def challenge_pace(
    spark: SparkSession, data_dir: DataDir, day: date | None = None
) -> DataFrame:
    """Classify each enrollment as done, on track or behind as of ``day`` (default: today)."""
    return challenges.challenge_pace(
        *_load_windows_and_readings(spark, data_dir), day or date.today()
    )
