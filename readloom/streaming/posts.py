"""Streaming jobs for posts and votes.

A post or vote that arrives before its user, book or poll is deferred until that record exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readloom.functions.arguments import require_positive
from readloom.functions.columns import distinct_elements
from readloom.functions.frames import top_k
from readloom.operators import facts
from readloom.operators.reports import post_totals
from readloom.sources.platform import Platform
from readloom.sources.scratch import materialize
from readloom.sources.store import TableStore, Upsert, Write
from readloom.streaming.runner import (
    deduplicate_stream,
    join_or_defer,
    start_store_query,
    running_totals,
    read_matching_rows,
)

BOOK_RATINGS = "book_ratings"
POSTING_TOTALS = "posting_totals"
POLL_TALLIES = "poll_tallies"
POLL_TURNOUT = "poll_turnout"


def maintain_book_ratings(
    posts: DataFrame,
    platform: Platform,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each book's review counts and average rating, with one state row per book."""
    rating_stats = (
        facts.get_reviews(posts)
        .groupBy("isbn")
        .agg(
            F.count("*").alias("total_reviews"),
            F.count("rating").alias("rated_reviews"),
            F.avg("rating").alias("avg_rating"),
        )
    )

    def process_batch(batch_df: DataFrame) -> dict[str, Write]:
        enriched_df, pending_writes = join_or_defer(
            store, batch_df, platform.books.select("isbn", "title"), "isbn"
        )
        latest_df = top_k(enriched_df, "isbn", [F.desc("total_reviews")], 1)
        latest_df = latest_df.select("isbn", "title", *rating_stats.columns[1:])
        return {BOOK_RATINGS: Upsert(latest_df, ["isbn"]), **pending_writes}

    return start_store_query(rating_stats, store, process_batch, trigger_interval)


def maintain_posting_totals(
    posts: DataFrame,
    platform: Platform,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each user's post counts by kind and the exact number of groups they have posted in.

    The streaming state has one row per user, with a null group, that holds the user's totals. It
    also has one row per user and group, which increments the group count when first seen.
    """
    key = ["user_id"]
    is_overall = F.col("group_id").isNull()
    group_id = F.explode(F.array_append(distinct_elements("group_ids"), None))
    exploded_posts = posts.dropna(subset=key).withColumn("group_id", group_id)

    count_columns = ["total_posts", "total_reviews", "total_discussions"]

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        # Max selects the latest overall count, which no per-group or stored count can exceed.
        return df.groupBy(*key).agg(
            *(F.max(column).alias(column) for column in count_columns),
            F.sum("groups_posted_in").alias("groups_posted_in"),
        )

    def process_batch(batch_df: DataFrame) -> dict[str, Write]:
        new_groups = (
            (~is_overall & F.col("is_new")).cast("long").alias("groups_posted_in")
        )
        updates = aggregate_by_user(batch_df.select(*key, *count_columns, new_groups))
        updates, pending_writes = join_or_defer(
            store, updates, platform.users.select(*key), "user_id"
        )
        totals = aggregate_by_user(
            updates.union(read_matching_rows(store, POSTING_TOTALS, updates, key))
        )
        return {POSTING_TOTALS: Upsert(totals, key), **pending_writes}

    return start_store_query(
        running_totals(exploded_posts, [*key, "group_id"], *post_totals()),
        store,
        process_batch,
        trigger_interval,
    )


def maintain_poll_turnout(
    poll_votes: DataFrame,
    platform: Platform,
    store: TableStore,
    popular_above: int = 5,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each poll's exact voter count, number of options with votes, and leading option.

    Ties go to the lowest option ID. Each vote is counted twice: for its option, and for the poll
    ``overall``, where multiple choices by the same voter are deduplicated.
    """
    require_positive(popular_above=popular_above)
    key = ["post_id", "overall", "option_id"]
    is_overall = F.col("overall")
    exploded_votes = (
        facts.get_cast_votes(poll_votes)
        .withColumn("overall", F.explode(F.lit([False, True])))
        .withColumn("option_id", F.when(is_overall, 0).otherwise(F.col("option_id")))
    )
    option_sort_key = F.when(~is_overall, F.struct(-F.col("voters"), "option_id"))

    def process_batch(batch_df: DataFrame) -> dict[str, Write]:
        increments = batch_df.groupBy(*key).agg(F.count("*").alias("voters"))
        polls = facts.get_polls(platform.posts).select("post_id")
        increments, pending_writes = join_or_defer(store, increments, polls, "post_id")
        voter_counts = materialize(
            increments.union(
                read_matching_rows(store, POLL_TALLIES, increments, ["post_id"])
            )
            .groupBy(*key)
            .agg(F.sum("voters").alias("voters"))
        )
        turnout = voter_counts.groupBy("post_id").agg(
            F.max(F.when(is_overall, F.col("voters"))).alias("total_voters"),
            F.count_if(~is_overall).alias("options_voted"),
            F.min(option_sort_key)["option_id"].alias("leading_option_id"),
        )
        turnout = turnout.withColumn(
            "is_popular", F.col("total_voters") > popular_above
        )
        return {
            POLL_TALLIES: Upsert(voter_counts, key),
            POLL_TURNOUT: Upsert(turnout, ["post_id"]),
            **pending_writes,
        }

    return start_store_query(
        deduplicate_stream(exploded_votes), store, process_batch, trigger_interval
    )
