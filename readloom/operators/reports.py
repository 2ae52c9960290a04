"""The platform's ten standard reports and the per-user aggregates they use.

All thresholds are exclusive. Reports that show a name, title or question group by the underlying
id, so entities with the same name are not merged and results may contain duplicate rows.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.functions.columns import distinct_elements, or_zero
from readloom.functions.frames import attach, row_count
from readloom.labels import DISCUSSION, FANTASY_CATEGORY, FAVORITES_SHELF, REVIEW
from readloom.operators import facts

NAME_SEPARATOR = ", "


def post_totals() -> list[Column]:
    """Return aggregate expressions that count reviews, discussions and all posts."""
    return [
        F.count_if(F.col("kind") == REVIEW).alias("total_reviews"),
        F.count_if(F.col("kind") == DISCUSSION).alias("total_discussions"),
        F.count("*").alias("total_posts"),
    ]


def _total_groups() -> Column:
    return F.size(distinct_elements("group_ids")).cast("long").alias("total_groups")


def user_stats(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Count each user's reviews, discussions, posts and group memberships, defaulting to 0."""
    post_counts = posts.groupBy("user_id").agg(*post_totals())
    return users.join(post_counts, "user_id", "left").select(
        "user_id",
        "user_name",
        or_zero("total_reviews"),
        or_zero("total_discussions"),
        or_zero("total_posts"),
        _total_groups(),
    )


def users_in_all_groups(
    users: DataFrame, reader_groups: DataFrame, category: str = FANTASY_CATEGORY
) -> DataFrame:
    """Return users who belong to every group in ``category``, or all users if it has no groups."""
    required_groups = reader_groups.filter(F.col("category") == category).select(
        "group_id", "category"
    )
    required_count = row_count(required_groups)
    group_ids = distinct_elements("group_ids")
    return (
        users.filter(F.size(group_ids) >= required_count)
        .select("user_id", "user_name", F.explode_outer(group_ids).alias("group_id"))
        .join(required_groups, "group_id", "left")
        .groupBy("user_id", "user_name")
        .agg(F.count("category").alias("held"))
        .filter(F.col("held") == required_count)
        .drop("held")
    )


def multi_genre_authors(
    users: DataFrame, books: DataFrame, more_than: int = 1
) -> DataFrame:
    """Return authors whose distinct genre count across all their books exceeds ``more_than``."""
    require_positive(more_than=more_than)
    genre_counts = (
        facts.explode_genres(facts.get_author_books(users).join(books, "isbn"))
        .groupBy(F.col("author_id").alias("user_id"))
        .agg(F.count_distinct("genre").alias("distinct_genres"))
        .filter(F.col("distinct_genres") > more_than)
    )
    return (
        users.filter("is_author")
        .join(genre_counts, "user_id")
        .select(
            F.col("user_name").alias("author_name"), "nationality", "distinct_genres"
        )
    )


def prolific_posters(
    users: DataFrame, posts: DataFrame, more_than: int = 2
) -> DataFrame:
    """Return users whose post count exceeds ``more_than``, highest count first.

    A post counts once for each group it appears in, or once if it has no group.
    """
    require_positive(more_than=more_than)
    return (
        posts.select(
            "user_id", F.explode_outer(distinct_elements("group_ids")).alias("group_id")
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_posts"),
            F.count_distinct("group_id").alias("groups_posted_in"),
        )
        .filter(F.col("total_posts") > more_than)
        .join(users, "user_id")
        .orderBy(F.desc("total_posts"), "user_id")
        .select("user_name", "total_posts", "groups_posted_in")
    )


def book_popularity_by_genre(books: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each book's review count and mean rating by genre, most reviewed first."""
    review_stats = (
        facts.get_reviews(posts)
        .groupBy("isbn")
        .agg(F.count("*").alias("total_reviews"), F.avg("rating").alias("avg_rating"))
    )
    return (
        facts.explode_genres(books.join(review_stats, "isbn", "left"))
        .withColumn("total_reviews", or_zero("total_reviews"))
        .orderBy("genre", F.desc("total_reviews"), "isbn")
        .select("genre", "title", "total_reviews", "avg_rating")
    )


def high_attainment_challenges(
    challenges: DataFrame,
    enrollments: DataFrame,
    reader_groups: DataFrame,
    ratio: Decimal = Decimal("0.7"),
) -> DataFrame:
    """Return challenges whose recorded finishers average more than ``ratio`` times the goal."""
    exact_ratio = Fraction(str(ratio))
    finisher_stats = (
        enrollments.filter(F.col("recorded_books").isNotNull())
        .groupBy("challenge_id")
        .agg(
            F.count("*").alias("total_participants"),
            F.avg("recorded_books").alias("avg_books_read"),
            F.sum(F.col("recorded_books").cast("decimal(19, 0)")).alias("books"),
        )
    )
    # Compare as integers to avoid rounding errors: in floating point, 63 > 0.7 * 90 is true.
    total_goal = F.col("goal").cast("decimal(10, 0)") * F.col("total_participants")
    return (
        challenges.join(finisher_stats, "challenge_id")
        .filter(
            F.col("books") * exact_ratio.denominator
            > total_goal * exact_ratio.numerator
        )
        .join(reader_groups, "group_id", "left")
        .select(
            "challenge_id", "group_name", "goal", "total_participants", "avg_books_read"
        )
        .orderBy(F.desc("avg_books_read"), "challenge_id")
    )


def active_users_by_followers(
    stats: DataFrame, follows: DataFrame, more_than: int = 1
) -> DataFrame:
    """Return followed users whose post count exceeds ``more_than``, most followed first.

    ``stats`` has the schema returned by ``user_stats``.
    """
    require_positive(more_than=more_than)
    follower_counts = follows.groupBy(F.col("followed_id").alias("user_id")).agg(
        F.count_distinct("follower_id").alias("followers")
    )
    return (
        stats.filter(F.col("total_posts") > more_than)
        .join(follower_counts, "user_id")
        .orderBy(F.desc("followers"), "user_id")
        .drop("user_id")
    )


def popular_polls(
    posts: DataFrame,
    poll_votes: DataFrame,
    reader_groups: DataFrame,
    more_than: int = 5,
) -> DataFrame:
    """Return polls whose voter count exceeds ``more_than``, one row per poll and group name.

    Unknown groups, unnamed groups and the absence of a group collapse to a single null name.
    """
    require_positive(more_than=more_than)
    vote_counts = (
        facts.get_cast_votes(poll_votes)
        .groupBy("post_id")
        .agg(
            F.count_distinct("user_id").alias("total_voters"),
            F.count_distinct("option_id").alias("options_voted"),
        )
        .filter(F.col("total_voters") > more_than)
    )
    return (
        facts.get_polls(posts)
        .join(vote_counts, "post_id")
        .withColumn("group_id", F.explode_outer(distinct_elements("group_ids")))
        .join(reader_groups, "group_id", "left")
        .select("post_id", "question", "group_name", "total_voters", "options_voted")
        .distinct()
        .orderBy(F.desc("total_voters"), "post_id", F.asc_nulls_last("group_name"))
        .drop("post_id")
    )


def top_buyers(users: DataFrame, purchases: DataFrame, more_than: int = 2) -> DataFrame:
    """Return users whose total of purchased books exceeds ``more_than``, highest total first.

    Quantity is averaged per line item. Purchases without line items are excluded.
    """
    require_positive(more_than=more_than)
    return (
        facts.explode_purchase_lines(purchases)
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("line_no") == 0).alias("total_purchases"),
            F.sum("quantity").alias("total_books"),
            F.avg("quantity").alias("avg_quantity_per_line"),
        )
        .filter(F.col("total_books") > more_than)
        .join(users, "user_id")
        .orderBy(F.desc("total_books"), "user_id")
        .select("user_name", "total_purchases", "total_books", "avg_quantity_per_line")
    )


def favorite_owners(
    shelf_entries: DataFrame, bookcases: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the bookcases in which a book is a favourite, per ``isbn`` and owner ``user_name``."""
    owners = bookcases.join(users, "user_id")
    return (
        facts.filter_by_shelf(shelf_entries, FAVORITES_SHELF)
        .join(owners, "bookcase_id")
        .groupBy("isbn", "user_name")
        .agg(F.count("*").alias("favorite_bookcases"))
    )


def most_favorited_books(
    books: DataFrame,
    shelf_entries: DataFrame,
    bookcases: DataFrame,
    users: DataFrame,
    more_than: int = 1,
) -> DataFrame:
    """Return books that are favourites in over ``more_than`` bookcases, with all owner names.

    The title join, threshold and sort order use only the aggregated counts. To limit skew from
    popular books, names are first concatenated per two-character prefix, and those chunks are
    combined only in the row's final partition. The list is still a single value, which Spark limits
    to 2 GB; ``favorite_owners`` returns the same data as rows, without that limit.
    """
    require_positive(more_than=more_than)
    owners = favorite_owners(shelf_entries, bookcases, users)
    book_cols = ["favorite_bookcases", "isbn", "title"]
    popular_books = (
        owners.groupBy("isbn")
        .agg(F.sum("favorite_bookcases").alias("favorite_bookcases"))
        .filter(F.col("favorite_bookcases") > more_than)
        .join(books, "isbn")
    )
    names = F.array_join(F.sort_array(F.collect_list("user_name")), NAME_SEPARATOR)
    name_chunk = F.when(F.col("initials").isNotNull(), F.struct("initials", "names"))
    all_names = F.array_join(
        F.sort_array(F.collect_list(name_chunk))["names"], NAME_SEPARATOR
    )
    sort_cols = [F.desc("favorite_bookcases"), "isbn"]
    return (
        attach(
            owners.select("isbn", "user_name"), popular_books.select(*book_cols), "isbn"
        )
        .groupBy(*book_cols, F.substring("user_name", 1, 2).alias("initials"))
        .agg(names.alias("names"))
        .repartitionByRange(*sort_cols)
        .groupBy(*book_cols)
        .agg(F.when(F.count("initials") > 0, all_names).alias("favorited_by"))
        .sortWithinPartitions(*sort_cols)
        .select("title", "favorite_bookcases", "favorited_by")
    )


def silent_group_members(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return group members who have never posted anywhere, highest group count first."""
    return (
        users.select("user_id", "user_name", "email", _total_groups())
        .filter(F.col("total_groups") > 0)
        .join(posts.select("user_id").distinct(), "user_id", "left_anti")
        .orderBy(F.desc("total_groups"), "user_id")
    )
