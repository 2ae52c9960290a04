"""Forecasts trained on historical snapshots whose outcomes were known by the cutoff date.

Each forecast computes point-in-time features for several ``as_of`` dates. Earlier snapshots are
labeled with their outcomes and used for training; the snapshot at the cutoff is scored. Entries
dated after the cutoff are filtered out first to prevent data leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.functions.columns import round_estimate
from readloom.functions.frames import attach, repartition_for_fan_out, union_all
from readloom.operators.challenges import get_first_reads
from readloom.sources.schemas import ENROLLMENT_KEY
from readloom.sources.scratch import materialize, materialize_with_count, release

# If either class has fewer examples than this, fall back to the base rate.
_MIN_EXAMPLES = 5

# Lookback windows for recent activity counts, in days up to ``as_of``.
_RECENT_DAYS = (30, 91, 182, 365, 730)

# Training snapshot dates for the challenge forecast, in months before the cutoff.
_CHALLENGE_LOOKBACK_MONTHS = (3, 6, 9, 12, 18, 24)

_ENTRIES_PER_TASK = 500_000


def fit_logistic_regression(df: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a logistic regression on rows with a ``label`` and return a probability expression."""
    train_df = df.filter(F.col("label").isNotNull()).select(
        F.col("label").cast("double"),
        array_to_vector(
            F.array(*(feature.cast("double") for feature in features))
        ).alias("features"),
    )
    num_examples, num_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if min(num_positive, num_examples - num_positive) < _MIN_EXAMPLES:
        return F.lit((num_positive + 1) / (num_examples + 2))
    # With so few features, reweighted least squares needs far fewer passes than gradient descent.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1 / num_examples, tol=1e-3
    )
    model = regression.fit(train_df)
    log_odds = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients.toArray(), features)
        ),
        start=F.lit(model.intercept),
    )
    return round_estimate(1 / (1 + F.exp(-log_odds)))


def _explode_as_of_dates(cutoff: date, lookback_months: Sequence[int]) -> Column:
    """Generate a row for the cutoff and for each lookback date. Month ends map to month ends."""
    next_day = F.date_add(F.lit(cutoff), 1)
    dates = [
        F.date_sub(F.add_months(next_day, -months), 1)
        for months in (0, *lookback_months)
    ]
    return F.explode(F.array(*dates))


def _sum_if(value_col: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def challenge_success_forecast(
    windows_df: DataFrame, readings_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the completion probability of each active enrollment that is below its goal."""
    as_of = F.col("as_of")
    start = F.col("start_date")
    end = F.col("end_date")
    readings_df = readings_df.filter(F.col("added_on") <= cutoff)
    active_df = materialize(
        windows_df.drop("recorded_books")
        .withColumn("as_of", _explode_as_of_dates(cutoff, _CHALLENGE_LOOKBACK_MONTHS))
        .filter(
            (start <= as_of) & (end > as_of) & ((as_of == cutoff) | (end <= cutoff))
        )
    )
    progress_df = (
        union_all([get_first_reads(active_df, readings_df), active_df])
        .groupBy(*active_df.columns)
        .agg(
            _sum_if("books", F.col("added_on") <= as_of).alias("books_so_far"),
            _sum_if("books", F.col("added_on") <= end).alias("books_in_all"),
        )
        .filter(F.col("books_so_far") < F.col("goal"))
    )
    age_days = F.datediff(as_of, "added_on")
    recent_counts = {
        f"last_{days}": F.count_if(age_days.between(0, days - 1))
        for days in _RECENT_DAYS
    }
    activity_df = (
        readings_df.join(active_df.select("user_id", "as_of").distinct(), "user_id")
        .groupBy("user_id", "as_of")
        .agg(*(count.alias(name) for name, count in recent_counts.items()))
    )
    snapshots_df = materialize(
        attach(progress_df, activity_df, ["user_id", "as_of"], "left")
        .fillna(0, list(recent_counts))
        .withColumn(
            "label", F.when(as_of < cutoff, F.col("books_in_all") >= F.col("goal"))
        )
    )
    days_left = F.datediff(end, as_of)
    days_elapsed = F.datediff(as_of, start) + 1
    features = [
        F.log(F.col("goal") - F.col("books_so_far")),
        F.log("goal"),
        F.log(days_left),
        F.log(days_elapsed),
        F.col("books_so_far") / F.col("goal"),
        # Projected additional books at the user's reading rate in each lookback window.
        *(F.log1p(F.col(f"last_{days}") / days * days_left) for days in _RECENT_DAYS),
    ]
    probability = fit_logistic_regression(snapshots_df, features).alias("probability")
    return snapshots_df.filter(as_of == cutoff).select(
        *ENROLLMENT_KEY, "books_so_far", probability
    )


def reader_lapse_forecast(
    entries_df: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Predict the churn probability of each user with an entry in the year up to the cutoff.

    A user churns (lapses) if they add no shelf entries in the next ``months``. ``entries_df`` must
    have ``user_id`` and ``added_on`` columns.
    """
    require_positive(months=months)
    as_of = F.col("as_of")
    added_on = F.col("added_on")
    next_day = F.date_add(as_of, 1)
    age_days = F.when(added_on <= as_of, F.datediff(as_of, added_on))
    in_last_year = (added_on <= as_of) & (added_on >= F.add_months(next_day, -12))
    in_horizon = (added_on > as_of) & (added_on < F.add_months(next_day, months))
    # Set one bit for each of the last twelve 31-day periods that has an entry.
    period_bit = F.when(
        in_last_year,
        F.call_function("shiftleft", F.lit(1), (age_days / 31).cast("int")),
    )
    entries_df, num_entries = materialize_with_count(
        entries_df.filter(added_on <= cutoff).select("user_id", "added_on")
    )
    num_tasks = num_entries // _ENTRIES_PER_TASK
    daily_counts_df = (
        repartition_for_fan_out(entries_df, "user_id", "added_on", tasks=num_tasks)
        .groupBy("user_id", "added_on")
        .agg(F.count("*").alias("entries"))
    )
    # Repartition by user so that each task does not hold aggregation state for every user.
    # Skew is bounded because a user has at most one row per day.
    snapshots_df = materialize(
        repartition_for_fan_out(daily_counts_df, "user_id", tasks=num_tasks)
        .withColumn("as_of", _explode_as_of_dates(cutoff, (months, 2 * months)))
        .groupBy("user_id", "as_of")
        .agg(
            _sum_if("entries", in_last_year).alias("recent_entries"),
            _sum_if("entries", in_horizon).alias("next_entries"),
            *(
                _sum_if("entries", age_days < days).alias(f"last_{days}")
                for days in _RECENT_DAYS
            ),
            F.min(age_days).alias("days_idle"),
            F.max(age_days).alias("days_known"),
            F.bit_count(F.bit_or(period_bit)).alias("active_spans"),
        )
        .filter(F.col("recent_entries") > 0)
        .withColumn("label", F.when(as_of < cutoff, F.col("next_entries") == 0))
    )
    release(entries_df)
    features = [
        F.log1p("days_idle"),
        F.col("days_idle") / 365,
        F.log1p("days_known"),
        F.log("active_spans"),
        # Expected number of entries during the idle period at the user's average rate.
        F.log1p(F.col("recent_entries") * F.col("days_idle") / 365),
        *(F.log1p(f"last_{days}") for days in _RECENT_DAYS),
    ]
    probability = fit_logistic_regression(snapshots_df, features).alias("probability")
    return snapshots_df.filter(as_of == cutoff).select(
        "user_id", "recent_entries", probability
    )
