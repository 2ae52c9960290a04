"""Detect review rings: connected users who together inflate one author's ratings.

A *booster* is a user whose mean rating across an author's books is well above everyone else's. A
booster is *persistent* if they rated the author repeatedly, on one book or several. A booster is
*close-knit* if they belong to a dense group of boosters with mutual follows, even if each rated
only once. Two boosters of the same author share an edge if one follows the other and at least one
is persistent or close-knit, which avoids grouping a bestseller's many loosely connected fans. A
ring is a connected component of boosters whose ratings exceed non-members' by a statistically
significant margin. Its persistent and close-knit subsets are also tested separately, so that linked
one-time raters cannot dilute the signal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.components import connected_components
from readloom.algorithms.dense_groups import find_dense_groups
from readloom.functions.arguments import require_positive
from readloom.functions.columns import or_zero
from readloom.functions.frames import attach, union_all
from readloom.labels import HIGHEST_RATING
from readloom.operators import facts
from readloom.operators.catalog import split_author_books
from readloom.sources.scratch import materialize, materialize_with_metrics

PERSISTENT_RATINGS = 2

# Smooth the baseline with a prior of this many ratings at the global mean, so that it stays
# meaningful for authors with few ratings from non-members.
PRIOR_RATINGS = 5

_AUTHOR_USER_KEY = ["author_id", "user_id"]


def detect_review_rings(
    posts: DataFrame,
    follows: DataFrame,
    users: DataFrame,
    min_members: int = 3,
    min_inflation: float = 0.75,
    min_deviations: float = 3.5,
) -> DataFrame:
    """Return one row per member of each suspected ring, with the ring's supporting metrics.

    A group is reported if it has at least ``min_members`` members, including two persistent ones,
    and averages at least ``PERSISTENT_RATINGS`` ratings per member. Its mean must exceed
    ``outside_rating`` by ``min_inflation`` and by ``min_deviations`` standard errors. A group also
    qualifies if its persistent members pass these tests alone, or if its close-knit members do,
    with only one rating each required. In all cases the rows and metrics cover the whole group,
    where one-time raters have a ``member_ratings`` of 1. ``ring_id`` is the group's smallest user
    id and is unique per author.
    """
    require_positive(min_members=min_members)
    rating = F.col("rating")
    user_book_ratings, count, rating_sum, sum_of_squares = materialize_with_metrics(
        facts.get_valid_ratings(posts)
        .groupBy("user_id", "isbn")
        .agg(
            F.count("*").alias("ratings"),
            F.sum(rating).alias("stars"),
            F.sum(rating * rating).alias("squares"),
        ),
        *map(F.sum, ("ratings", "stars", "squares")),
    )
    global_mean = rating_sum / count if count else 0
    global_stddev = (
        math.sqrt(sum_of_squares * count - rating_sum**2) / count if count else 0
    )
    book_totals = user_book_ratings.groupBy("isbn").agg(*_rating_sums())
    smoothed_sums = [
        (F.sum("ratings") + PRIOR_RATINGS).alias("all_ratings"),
        (F.sum("stars") + PRIOR_RATINGS * global_mean).alias("all_stars"),
    ]
    author_totals = attach(facts.get_author_books(users), book_totals, "isbn").groupBy(
        "author_id"
    )
    author_totals = materialize(author_totals.agg(*smoothed_sums))
    book_totals = book_totals.groupBy("isbn").agg(*smoothed_sums)
    boosters, edges = _find_linked_boosters(
        user_book_ratings, book_totals, author_totals, follows, users, min_inflation
    )
    components = connected_components(boosters, edges, ordered_passes=2)
    members = materialize(
        boosters.join(components.filter(F.col("size") >= min_members), "node")
    )

    def is_suspicious(
        size_col: str, ratings_col: str, stars_col: str, min_ratings_per_member: int
    ) -> Column:
        threshold = F.greatest(
            F.lit(min_inflation),
            F.try_divide(F.lit(min_deviations * global_stddev), F.sqrt(ratings_col)),
        )
        return (
            (F.col(size_col) >= min_members)
            & (F.col(ratings_col) >= min_ratings_per_member * F.col(size_col))
            & (
                F.try_divide(stars_col, ratings_col) - F.col("outside_rating")
                >= threshold
            )
        )

    metric_cols = ["ring_size", "ring_ratings", "outside_rating", "inflation"]
    rings = (
        members.groupBy("author_id", "smallest")
        .agg(
            F.min("user_id").alias("ring_id"),
            F.count("*").alias("ring_size"),
            *_conditional_rating_sums("persistent", _is_persistent()),
            *_conditional_rating_sums("knit", F.col("is_knit")),
            *_rating_sums(),
        )
        .transform(attach, author_totals, "author_id")
        .withColumns(
            {"ring_ratings": F.col("ratings"), "outside_rating": _baseline_rating()}
        )
        .withColumn("inflation", _excess_rating())
        .filter(
            is_suspicious(
                "persistent_members", "persistent_ratings", "persistent_stars", 1
            )
            | is_suspicious("knit_members", "knit_ratings", "knit_stars", 1)
            | is_suspicious("ring_size", "ratings", "stars", PERSISTENT_RATINGS)
            & (F.col("persistent_members") >= 2)
        )
        .select("smallest", "ring_id", *metric_cols)
    )
    return attach(members, rings, "smallest").select(
        "author_id",
        "ring_id",
        "user_id",
        F.col("ratings").alias("member_ratings"),
        *metric_cols,
    )


def _rating_sums() -> list[Column]:
    return [F.sum("ratings").alias("ratings"), F.sum("stars").alias("stars")]


def _conditional_rating_sums(prefix: str, condition: Column) -> list[Column]:
    metrics = {
        "members": F.lit(1),
        "ratings": F.col("ratings"),
        "stars": F.col("stars"),
    }
    return [
        F.sum(F.when(condition, value).otherwise(0)).alias(f"{prefix}_{name}")
        for name, value in metrics.items()
    ]


def _is_persistent() -> Column:
    return F.col("ratings") >= PERSISTENT_RATINGS


def _baseline_rating() -> Column:
    """Return an author's mean, excluding the current user's or group's ``ratings`` and ``stars``."""
    return (F.col("all_stars") - F.col("stars")) / (
        F.col("all_ratings") - F.col("ratings")
    )


def _excess_rating() -> Column:
    return F.try_divide("stars", "ratings") - _baseline_rating()


def _find_linked_boosters(
    user_book_ratings: DataFrame,
    book_totals: DataFrame,
    author_totals: DataFrame,
    follows: DataFrame,
    users: DataFrame,
    min_excess: float,
) -> tuple[DataFrame, DataFrame]:
    """Return boosters with ``node`` ids and their edges, seeded by persistent and close-knit ones.

    A persistent booster has either rated the author's most rated book repeatedly or rated another
    of their books. One-time raters of that top book are therefore only looked up, not expanded for
    each of its authors, and their dense groups are computed once per book.
    """
    top_books, other_books = split_author_books(users, user_book_ratings)
    other_ratings = materialize(
        other_books.join(user_book_ratings, "isbn")
        .groupBy(*_AUTHOR_USER_KEY)
        .agg(*_rating_sums())
    )
    rating_lookup = user_book_ratings.select("user_id", "isbn", "ratings", "stars")
    rating_lookup = rating_lookup.withColumnsRenamed(
        {"ratings": "lead_ratings", "stars": "lead_stars"}
    )
    # Other ring members may push the baseline near the maximum, so require at most half the gap.
    threshold = F.least(F.lit(min_excess), (HIGHEST_RATING - _baseline_rating()) / 2)

    def filter_boosters(pairs: DataFrame) -> DataFrame:
        totals = [
            (or_zero(name) + or_zero(f"lead_{name}")).alias(name)
            for name in ("ratings", "stars")
        ]
        return (
            pairs.distinct()
            .join(other_ratings, _AUTHOR_USER_KEY, "left")
            .join(top_books, "author_id")
            .join(rating_lookup, ["user_id", "isbn"], "left")
            .select(*_AUTHOR_USER_KEY, *totals)
            .join(author_totals, "author_id")
            .filter(_excess_rating() >= threshold)
            .select(*_AUTHOR_USER_KEY, "ratings", "stars")
        )

    follows = follows.select("follower_id", "followed_id")
    neighbors = follows.toDF("user_id", "other").unionByName(
        follows.toDF("other", "user_id")
    )
    neighbors = attach(
        neighbors, user_book_ratings.select("user_id").distinct().toDF("other"), "other"
    )
    repeat_raters = top_books.join(user_book_ratings.filter(_is_persistent()), "isbn")
    initial_boosters = materialize(
        filter_boosters(
            other_ratings.select(*_AUTHOR_USER_KEY).union(
                repeat_raters.select(*_AUTHOR_USER_KEY)
            )
        )
    )
    book_boosters = attach(
        user_book_ratings.join(top_books, "isbn", "left_semi"), book_totals, "isbn"
    )
    book_boosters = book_boosters.filter(_excess_rating() >= threshold).select(
        "isbn", "user_id"
    )
    dense_members = _find_dense_group_members(
        union_all([initial_boosters.select(*_AUTHOR_USER_KEY), book_boosters]), follows
    )
    book_members = top_books.join(dense_members.drop("author_id"), "isbn")
    dense_members = materialize(
        union_all([dense_members, book_members])
        .select(*_AUTHOR_USER_KEY)
        .dropna()
        .distinct()
    )
    edges = materialize(
        initial_boosters.filter(_is_persistent())
        .select(*_AUTHOR_USER_KEY)
        .union(dense_members)
        .join(neighbors, "user_id")
        .select(
            "author_id",
            F.col("user_id").alias("user_a"),
            F.col("other").alias("user_b"),
        )
    )
    candidates = edges.select(
        "author_id", F.explode(F.array("user_a", "user_b")).alias("user_id")
    )
    boosters = filter_boosters(candidates).join(
        dense_members.withColumn("is_knit", F.lit(True)), _AUTHOR_USER_KEY, "left"
    )
    boosters = materialize(boosters.withColumn("node", F.monotonically_increasing_id()))
    for endpoint in ("a", "b"):
        nodes = boosters.select(*_AUTHOR_USER_KEY, "node").toDF(
            "author_id", f"user_{endpoint}", endpoint
        )
        edges = edges.join(nodes, ["author_id", f"user_{endpoint}"])
    return boosters, edges.select("a", "b")


def _find_dense_group_members(boosters: DataFrame, follows: DataFrame) -> DataFrame:
    """Return boosters in a dense mutual-follow group for the same author or ``isbn``."""
    subject = F.struct("author_id", "isbn").alias("subject")
    nodes = materialize(
        boosters.select(
            subject, "user_id", F.monotonically_increasing_id().alias("node")
        )
    )
    mutual_follows = follows.join(
        follows.toDF(*reversed(follows.columns)), follows.columns, "left_semi"
    )
    mutual_follows = mutual_follows.distinct().toDF("user_a", "user_b")
    subject_counts = nodes.groupBy("user_id").count()
    for endpoint in "ab":
        mutual_follows = attach(
            mutual_follows,
            subject_counts.toDF(f"user_{endpoint}", f"count_{endpoint}"),
            f"user_{endpoint}",
        )
    # Traverse each mutual follow once, from the user with fewer subjects, to limit join fan-out.
    edges = (
        mutual_follows.filter(
            F.array("count_a", "user_a") < F.array("count_b", "user_b")
        )
        .join(nodes.toDF("subject", "user_a", "a"), "user_a")
        .join(nodes.toDF("subject", "user_b", "b"), ["subject", "user_b"])
    )
    return nodes.join(find_dense_groups(edges.select("a", "b")), "node").select(
        "subject.*", "user_id"
    )
