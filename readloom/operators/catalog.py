"""Readership and sales metrics for books and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.algorithms.nearest import find_nearest_items
from readloom.algorithms.overlap import both_directions, shared_baskets
from readloom.functions.arguments import require_positive
from readloom.functions.columns import distinct_elements, or_zero
from readloom.functions.frames import attach, row_count, top_k, union_all
from readloom.labels import FAVORITES_SHELF, READ_SHELF
from readloom.operators import facts
from readloom.sources.scratch import materialize


def book_scorecard(
    books: DataFrame,
    shelf_entries: DataFrame,
    bookcases: DataFrame,
    posts: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Return distinct reader and fan counts, review statistics and net units sold per book."""
    shelf = F.col("shelf")
    shelf_stats = (
        facts.with_owner(
            shelf_entries.filter(shelf.isin(READ_SHELF, FAVORITES_SHELF)), bookcases
        )
        .select("isbn", "user_id", (shelf == READ_SHELF).alias("is_read"))
        .distinct()
        .groupBy("isbn")
        .agg(
            F.count_if("is_read").alias("readers"),
            F.count_if(~F.col("is_read")).alias("fans"),
        )
    )
    # The median aggregate stores one count per distinct rating rather than every value.
    review_stats = (
        facts.get_reviews(posts)
        .groupBy("isbn")
        .agg(
            F.count("*").alias("total_reviews"),
            F.avg("rating").alias("avg_rating"),
            F.median("rating").alias("median_rating"),
        )
    )
    line_items = facts.explode_purchase_lines(purchases)
    sales = line_items.groupBy("isbn").agg(F.sum("quantity").alias("units_sold"))
    return (
        books.join(shelf_stats, "isbn", "left")
        .join(review_stats, "isbn", "left")
        .join(sales, "isbn", "left")
        .select(
            "isbn",
            "title",
            or_zero("readers"),
            or_zero("fans"),
            or_zero("total_reviews"),
            "avg_rating",
            "median_rating",
            or_zero("units_sold"),
        )
    )


def top_rated_books_by_genre(
    books: DataFrame, posts: DataFrame, min_ratings: int = 5, places: int = 10
) -> DataFrame:
    """Return the top books in each genre by average rating.

    Ties are broken by higher rating count, then lower ISBN.
    """
    require_positive(min_ratings=min_ratings, places=places)
    rating_stats = (
        facts.get_reviews(posts)
        .groupBy("isbn")
        .agg(F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"))
        .filter(F.col("ratings") >= min_ratings)
    )
    sort_keys = [F.desc("avg_rating"), F.desc("ratings"), "isbn"]
    ranked_books = top_k(
        facts.explode_genres(books.join(rating_stats, "isbn")),
        "genre",
        sort_keys,
        places,
    )
    return ranked_books.select(
        "genre", "place", "isbn", "title", "ratings", "avg_rating"
    )


def split_author_books(
    users: DataFrame, activity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each author's top book with its ``activity`` row ``count``, and their other books.

    Callers can join only the other books to the activity and look up the top book as needed, so a
    bestseller with many authors costs no more than one with a single author.
    """
    author_books = facts.get_author_books(users)
    top_books = materialize(
        attach(author_books, activity.groupBy("isbn").count(), "isbn")
        .groupBy("author_id")
        .agg(F.max(F.struct("count", "isbn")).alias("top"))
        .select("author_id", "top.isbn", "top.count")
    )
    return top_books, author_books.join(top_books, ["author_id", "isbn"], "left_anti")


def author_reach(
    users: DataFrame, shelf_entries: DataFrame, bookcases: DataFrame, follows: DataFrame
) -> DataFrame:
    """Count each author's books, distinct readers, followers, and readers who also follow them.

    Readers of an author's most-read book are counted once at the book level. Only followers and
    readers of their other books are expanded per author and checked against that book's readers.
    """
    user_books = materialize(
        facts.get_user_books(facts.filter_by_shelf(shelf_entries), bookcases)
    )
    top_books, other_books = split_author_books(users, user_books)
    other_readers = other_books.join(user_books, "isbn").select(
        "author_id", "user_id", F.lit(True).alias("read_other")
    )
    authors = users.filter("is_author").select(
        F.col("user_id").alias("author_id"),
        F.size(distinct_elements("authored_isbns")).cast("long").alias("total_books"),
    )
    followers = follows.select(
        F.col("followed_id").alias("author_id"),
        F.col("follower_id").alias("user_id"),
        F.lit(True).alias("follows"),
    ).join(authors, "author_id", "left_semi")
    read_other = F.col("read_other")
    read_top = F.col("read_top")
    audience_stats = (
        union_all([other_readers, followers])
        .groupBy("author_id", "user_id")
        .agg(F.max("read_other").alias("read_other"), F.max("follows").alias("follows"))
        .join(top_books, "author_id", "left")
        .join(
            user_books.withColumn("read_top", F.lit(True)), ["user_id", "isbn"], "left"
        )
        .groupBy("author_id")
        .agg(
            F.count_if(read_other & read_top.isNull()).alias("more_readers"),
            F.count("follows").alias("followers"),
            F.count_if(F.col("follows") & (read_other | read_top)).alias(
                "following_readers"
            ),
        )
    )
    return (
        authors.join(top_books, "author_id", "left")
        .join(audience_stats, "author_id", "left")
        .select(
            F.col("author_id").alias("user_id"),
            "total_books",
            (or_zero("count") + or_zero("more_readers")).alias("readers"),
            or_zero("followers"),
            or_zero("following_readers"),
        )
    )


def bought_not_read(
    purchases: DataFrame, shelf_entries: DataFrame, bookcases: DataFrame
) -> DataFrame:
    """Return books users own (net of returns) but have not read, and whether each is shelved."""
    net_purchases = (
        facts.explode_purchase_lines(purchases)
        .dropna(subset=["user_id", "isbn"])
        .groupBy("user_id", "isbn")
        .agg(F.sum("quantity").alias("units"))
        .filter(F.col("units") > 0)
    )
    read_status = (
        facts.with_owner(shelf_entries, bookcases)
        .groupBy("user_id", "isbn")
        .agg(F.bool_or(F.col("shelf") == READ_SHELF).alias("is_read"))
    )
    return (
        net_purchases.join(read_status, ["user_id", "isbn"], "left")
        .filter(F.col("is_read").isNull() | ~F.col("is_read"))
        .select(
            "user_id", "isbn", "units", F.col("is_read").isNotNull().alias("shelved")
        )
    )


def books_bought_together(purchases: DataFrame, min_support: int = 3) -> DataFrame:
    """Return book pairs that co-occur in at least ``min_support`` purchases, with their lift."""
    baskets = purchases.select(
        F.col("purchase_id").alias("basket"),
        distinct_elements("line_items.isbn").alias("isbns"),
    ).filter(F.size("isbns") > 0)
    pairs = shared_baskets(
        baskets.select("basket", F.explode("isbns").alias("item")), min_support
    )
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        both_directions(pairs)
        .filter(F.col("item_a") < F.col("item_b"))
        .toDF("isbn_a", "isbn_b", "together", "baskets_a", "baskets_b")
        .withColumn(
            "lift",
            F.col("together").cast("double") * row_count(baskets) / support_product,
        )
    )


def readers_also_read(
    shelf_entries: DataFrame,
    bookcases: DataFrame,
    min_shared: int = 3,
    places: int = 10,
) -> DataFrame:
    """Return each book's nearest neighbours by readership similarity."""
    user_books = facts.get_user_books(
        facts.filter_by_shelf(shelf_entries), bookcases
    ).toDF("basket", "item")
    similar_books = find_nearest_items(user_books, min_shared, places)
    return similar_books.toDF(
        "isbn", "place", "other_isbn", "shared_readers", "similarity"
    )
