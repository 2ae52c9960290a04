"""K-means clustering of readers by genre distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readloom.algorithms.numbering import add_row_numbers
from readloom.functions.arguments import require_positive
from readloom.functions.columns import distinct_elements
from readloom.operators import facts
from readloom.sources.scratch import materialize_with_count, materialize_with_metrics


def build_taste_profiles(
    reads_df: DataFrame, books_df: DataFrame, min_books: int
) -> DataFrame:
    """Build sparse genre-share ``features`` for users with at least ``min_books`` tagged books."""
    genres_df = (
        facts.explode_genres(books_df)
        .select("genre", F.lit(0).alias("catalogue"))
        .distinct()
    )
    genre_index_df, num_genres = materialize_with_count(
        add_row_numbers(genres_df, "catalogue", ["genre"], "number")
    )
    exploded_genres = F.posexplode(distinct_elements("genres")).alias(
        "position", "genre"
    )
    book_genres_df = books_df.select("isbn", exploded_genres).join(
        genre_index_df, "genre"
    )
    # Spark has no column function to build a sparse vector, so round-trip its fields through JSON.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(num_genres).alias("size"),
        F.col("counts.dimension").alias("indices"),
        F.transform("counts.tags", lambda count: count / F.col("all_tags")).alias(
            "values"
        ),
    )
    wrapper_schema = StructType().add("it", VectorUDT())
    wrapped_vector = F.from_json(
        F.to_json(F.struct(vector_struct.alias("it"))), wrapper_schema
    )
    return (
        reads_df.join(book_genres_df, "isbn")
        .groupBy("user_id", (F.col("number") - 1).alias("dimension"))
        .agg(
            F.count("*").alias("tags"),
            F.count_if(F.col("position") == 0).alias("books"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("books").alias("books_read"),
            F.sum("tags").alias("all_tags"),
            F.sort_array(F.collect_list(F.struct("dimension", "tags"))).alias("counts"),
        )
        .filter(F.col("books_read") >= min_books)
        .select("user_id", "books_read", wrapped_vector["it"].alias("features"))
    )


def taste_segments(
    reads_df: DataFrame,
    books_df: DataFrame,
    segments: int = 8,
    min_books: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign a 0-based ``segment`` to each user who read at least ``min_books`` books with a genre.

    ``reads_df`` must contain distinct ``user_id`` and ``isbn`` pairs.
    """
    require_positive(segments=segments, min_books=min_books)
    features_hash = F.xxhash64("features")
    profiles_df, has_distinct_profiles = materialize_with_metrics(
        build_taste_profiles(reads_df, books_df, min_books),
        F.min(features_hash) != F.max(features_hash),
    )
    # Spark's k-means requires at least two clusters and two distinct points.
    if segments == 1 or not has_distinct_profiles:
        return profiles_df.select("user_id", "books_read", F.lit(0).alias("segment"))
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
    )
    return (
        kmeans.fit(profiles_df)
        .transform(profiles_df)
        .select("user_id", "books_read", "segment")
    )
