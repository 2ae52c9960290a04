"""Exact set similarity join using Jaccard similarity.

Tokens are ordered by ascending frequency. Two sets can be similar only if their sizes are close and
they share two of their rarest tokens, so frequent tokens generate no candidates and are used only
for verification. These are the length, prefix and position filters of Xiao, Wang, Lin and Yu
(WWW 2008), with the extended prefix of Wang, Li and Feng (SIGMOD 2012).
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.numbering import add_row_numbers
from readloom.functions.arguments import require_positive
from readloom.functions.columns import ceil_div
from readloom.functions.frames import attach
from readloom.sources.scratch import materialize

_MIN_PREFIX_MATCHES = 2
_SETS_PER_SALT = 1024


def find_similar_sets(
    memberships: DataFrame, threshold: Decimal, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with at least ``min_size`` tokens and similarity >= ``threshold``.

    ``memberships`` must contain distinct, non-null (``owner``, ``token``) pairs. The output has
    ``owner_a`` < ``owner_b``, the ``shared`` token count and the ``similarity``.
    """
    require_positive(min_size=min_size)
    min_similarity = Fraction(str(threshold))
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    sizes = memberships.groupBy("owner").agg(F.count("*").alias("size"))
    memberships = materialize(
        attach(memberships, sizes.filter(F.col("size") >= min_size), "owner")
    )

    required_overlap = _min_overlap(min_similarity, F.col("size_a"), F.col("size_b"))
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        _generate_candidate_pairs(memberships, min_similarity)
        .join(memberships.select(F.col("owner").alias("a"), "token"), "a")
        .join(
            memberships.select(F.col("owner").alias("b"), "token"),
            ["b", "token"],
            "left_semi",
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= required_overlap)
        .select(
            F.least("a", "b").alias("owner_a"),
            F.greatest("a", "b").alias("owner_b"),
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def _min_overlap(min_similarity: Fraction, size_a: Column, size_b: Column) -> Column:
    """Return how many tokens two sets of these sizes must share to reach ``min_similarity``."""
    return ceil_div(
        (size_a + size_b) * min_similarity.numerator,
        min_similarity.numerator + min_similarity.denominator,
    )


def _is_in_prefix(position_col: str, size_col: str, required_overlap: Column) -> Column:
    """Check whether a token falls within its set's prefix for the given ``required_overlap``."""
    return (
        F.col(position_col) <= F.col(size_col) - required_overlap + _MIN_PREFIX_MATCHES
    )


def _generate_candidate_pairs(
    memberships: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return a superset of the similar pairs (``a``, ``b``), with the smaller set first."""
    with_frequency = attach(
        memberships,
        memberships.groupBy("token").agg(F.count("*").alias("sets")),
        "token",
    )
    ranked = add_row_numbers(with_frequency, "owner", ["sets", "token"], "position")
    size = F.col("size")
    overlap_lower_bound = ceil_div(
        size * min_similarity.numerator, min_similarity.denominator
    )
    prefix_tokens = materialize(
        ranked.filter(_is_in_prefix("position", "size", overlap_lower_bound))
    )

    # A prefix token can still appear in many sets, so salt the join key to reduce skew.
    salt_count = ceil_div(F.col("sets"), _SETS_PER_SALT)
    smaller_sets = (
        prefix_tokens.filter(
            _is_in_prefix("position", "size", _min_overlap(min_similarity, size, size))
        )
        .select(
            "token",
            F.pmod(F.xxhash64("owner"), salt_count),
            "owner",
            "size",
            "position",
        )
        .toDF("token", "salt", "a", "size_a", "position_a")
    )
    larger_sets = prefix_tokens.select(
        "token",
        F.explode(F.sequence(F.lit(0), salt_count - 1)),
        "owner",
        "size",
        "position",
    ).toDF("token", "salt", "b", "size_b", "position_b")

    required_overlap = _min_overlap(min_similarity, F.col("size_a"), F.col("size_b"))
    return (
        smaller_sets.join(larger_sets, ["token", "salt"])
        .filter(F.struct("size_a", "a") < F.struct("size_b", "b"))
        .filter(F.col("size_a") >= required_overlap)
        .filter(_is_in_prefix("position_a", "size_a", required_overlap))
        .filter(_is_in_prefix("position_b", "size_b", required_overlap))
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("matches"))
        .filter(
            F.col("matches") >= F.least(required_overlap, F.lit(_MIN_PREFIX_MATCHES))
        )
        .drop("matches")
    )
