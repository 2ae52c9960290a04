"""Baseline rating prediction from user and book biases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.functions.columns import or_zero, round_estimate
from readloom.functions.frames import attach
from readloom.labels import HIGHEST_RATING, LOWEST_RATING
from readloom.sources.scratch import materialize


@dataclass(frozen=True)
class RatingModel:
    """Baseline model that predicts a rating as global ``mean + user_bias + book_bias``."""

    mean: float
    users: DataFrame
    books: DataFrame

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` for each ``user_id`` and ``isbn``. Unseen IDs get zero bias."""
        rating = self.mean + or_zero("user_bias") + or_zero("book_bias")
        clipped_rating = F.greatest(
            F.least(rating, F.lit(HIGHEST_RATING)), F.lit(LOWEST_RATING)
        )
        return (
            pairs_df.transform(attach, self.users, "user_id", "left")
            .transform(attach, self.books, "isbn", "left")
            .select(
                *pairs_df.columns,
                round_estimate(clipped_rating).alias("predicted_rating"),
            )
        )


def fit_ratings(
    ratings_df: DataFrame, shrinkage: float = 2.0, sweeps: int = 2
) -> RatingModel:
    """Fit the biases to ``user_id``, ``isbn`` and ``rating`` by alternating ridge regression.

    ``shrinkage`` is the regularization strength, equivalent to adding that many zero-residual
    ratings for every user and book.
    """
    require_positive(sweeps=sweeps)
    mean = (
        ratings_df.agg(F.avg("rating")).first()[0]
        or (LOWEST_RATING + HIGHEST_RATING) / 2
    )
    ratings_df = materialize(ratings_df.select("user_id", "isbn", "rating"))

    def fit_bias(
        df: DataFrame, key_col: str, bias_col: str, fixed_bias_col: str
    ) -> DataFrame:
        residual_sum = F.sum(F.col("rating") - mean - F.col(fixed_bias_col))
        return df.groupBy(key_col).agg(
            (residual_sum / (F.count("*") + shrinkage)).alias(bias_col)
        )

    with_user_bias_df = ratings_df.withColumn("user_bias", F.lit(0.0))
    for _ in range(sweeps):
        book_bias_df = materialize(
            fit_bias(with_user_bias_df, "isbn", "book_bias", "user_bias")
        )
        user_bias_df = fit_bias(
            ratings_df.join(book_bias_df, "isbn"), "user_id", "user_bias", "book_bias"
        )
        with_user_bias_df = attach(ratings_df, user_bias_df, "user_id")
    return RatingModel(mean, user_bias_df, book_bias_df)
