"""Genre prediction from the words in a book's title.

The model is a table of word-genre weights that is built and applied with joins, so it scales to
any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions.columns import distinct_elements
from readloom.functions.frames import attach
from readloom.operators import facts

# Smoothing pseudo-count added to a word's title count when computing its genre confidence.
_VOTE_SMOOTHING = 2

# Votes are fixed-point integers, so identical titles get equal totals in any summation order.
_VOTE_SCALE = 1_000_000


def _title_words() -> Column:
    words = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def fit_word_votes(labeled_df: DataFrame) -> DataFrame:
    """Compute a ``vote`` weight for each observed ``word`` and ``genre`` pair.

    The weight is the squared fraction of titles containing the word that have the genre. Squaring
    lets one discriminative word outweigh several common ones.
    """
    genres = F.posexplode(distinct_elements("genres")).alias("position", "genre")
    pair_counts_df = (
        labeled_df.select(_title_words(), "genres")
        .select("word", genres)
        .groupBy("word", "genre")
        .agg(
            F.count("*").alias("titles"),
            F.count_if(F.col("position") == 0).alias("firsts"),
        )
    )
    word_counts_df = pair_counts_df.groupBy("word").agg(
        F.sum("firsts").alias("all_titles")
    )
    confidence = F.col("titles") / (F.col("all_titles") + _VOTE_SMOOTHING)
    vote = (confidence * confidence * _VOTE_SCALE).cast("long")
    return attach(pair_counts_df, word_counts_df, "word").select(
        "word", "genre", vote.alias("vote")
    )


def suggest_genres(labeled_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add a ``suggested_genre`` to ``target_df`` using a model trained on ``labeled_df``.

    Titles with no known words fall back to the most common genre.
    """
    top_genre = F.min(F.struct(-F.col("votes"), "genre"))["genre"].alias("genre")
    genre_counts_df = (
        facts.explode_genres(labeled_df)
        .groupBy("genre")
        .agg(F.count("*").alias("votes"))
    )
    predictions_df = (
        target_df.select("isbn", _title_words())
        .transform(attach, fit_word_votes(labeled_df), "word")
        .groupBy("isbn", "genre")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("isbn")
        .agg(top_genre)
    )
    suggestion = F.coalesce("genre", genre_counts_df.agg(top_genre).scalar())
    return target_df.join(predictions_df, "isbn", "left").select(
        *target_df.columns, suggestion.alias("suggested_genre")
    )
