"""Write a stream to a ``TableStore`` with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readloom.sources.pruning import filter_by_keys
from readloom.sources.scratch import materialize, scratch_scope
from readloom.sources.store import REMOVED, MicroBatch, TableStore, Upsert, Write

Step = Callable[[DataFrame], Mapping[str, Write]]

# Table of pending rows, which have arrived but cannot be applied yet.
WAITING = "waiting"

# Surrogate key of a pending row: the commit version that stored it and its ID within that commit.
_WAITING_KEY = ["waiting_since", "waiting_no"]


def running_totals(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running ``aggregates`` per key, with ``is_new`` set in a key's first micro-batch.

    ``current_timestamp`` is fixed for a micro-batch, even on replay, so a key is new if and only if
    its earliest and latest arrival times are equal.
    """
    is_new = (F.min("_arrived") == F.max("_arrived")).alias("is_new")
    return (
        stream.withColumn("_arrived", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *aggregates)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas an aggregation
    combines duplicates before the shuffle.
    """
    return running_totals(stream, stream.columns).filter("is_new").drop("is_new")


def start_store_query(
    stream: DataFrame,
    store: TableStore,
    process_batch: Step,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the writes returned by ``process_batch`` for each micro-batch.

    The checkpoint is kept in the store, and each commit records its micro-batch. If the query stops
    between the commit and the checkpoint, Spark replays that micro-batch and it is skipped. If a
    run finds no new data while ``WAITING`` has rows, ``process_batch`` is called with an empty
    micro-batch to retry them.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        current_batch = MicroBatch(query_id, batch_id)
        last_committed = store.micro_batch
        if last_committed and last_committed.query_id != query_id:
            raise RuntimeError(
                f"{store.root} lost its checkpoint; rows would be counted again"
            )
        with scratch_scope(store.spark):
            # Even a replayed micro-batch must be computed once for its state to be saved. Read it
            # back in the store's session, since AQE is disabled in a stateful query's session.
            materialized_df = materialize(batch_df, store.spark)
            if current_batch != last_committed:
                store.commit(process_batch(materialized_df), current_batch)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/_stream")
    )
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    start_version = store.version
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    should_retry_pending = (
        store.version == start_version
        and WAITING in store
        and not store.read(WAITING).isEmpty()
    )
    # Create the tables even if no data has ever arrived, so that downstream readers can query them.
    if should_retry_pending or store.micro_batch is None:
        with scratch_scope(store.spark):
            store.commit(
                process_batch(store.spark.createDataFrame([], stream.schema).limit(0))
            )
    return query


def read_waiting_rows(store: TableStore, template_df: DataFrame) -> DataFrame:
    """Return pending rows from earlier micro-batches, which share the schema of ``template_df``."""
    return store.read(WAITING) if WAITING in store else template_df.limit(0)


def join_or_defer(
    store: TableStore, df: DataFrame, lookup_df: DataFrame, join_key: str
) -> tuple[DataFrame, dict[str, Write]]:
    """Join new and pending rows to ``lookup_df`` on ``join_key``, deferring unmatched rows.

    Returns the joined rows and the write that updates the ``WAITING`` table.

    The lookup table, which may be growing, is read once and filtered to the relevant keys before
    any shuffle. Only newly deferred or resolved rows are written. Rows with a null key can never
    match, so they are dropped.
    """
    surrogate_key = [
        F.lit(store.version + 1).cast("long"),
        F.monotonically_increasing_id(),
    ]
    df = materialize(df.dropna(subset=join_key))
    surrogate_key = dict(zip(_WAITING_KEY, surrogate_key))
    pending_df = read_waiting_rows(store, df.withColumns(surrogate_key))
    pruned_lookup_df = materialize(
        filter_by_keys(
            lookup_df, df.select(join_key).union(pending_df.select(join_key)), join_key
        )
    )
    resolved_df = (
        materialize(filter_by_keys(pending_df, pruned_lookup_df, join_key))
        if WAITING in store
        else pending_df
    )
    unmatched_df = df.join(pruned_lookup_df, join_key, "left_anti").withColumns(
        {**surrogate_key, REMOVED: F.lit(False)}
    )
    pending_updates = unmatched_df.unionByName(
        resolved_df.withColumn(REMOVED, F.lit(True))
    )
    joined_df = df.unionByName(resolved_df.drop(*_WAITING_KEY)).join(
        pruned_lookup_df, join_key
    )
    return joined_df, {WAITING: Upsert(pending_updates, [join_key, *_WAITING_KEY])}


def read_matching_rows(
    store: TableStore, name: str, df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the stored rows that match ``df`` on ``join_keys``, projected to its columns."""
    if name not in store:
        return df.limit(0)
    return store.read_matching(
        name, materialize(df.select(*join_keys).distinct())
    ).select(*df.columns)


def increment_stored_totals(
    store: TableStore, name: str, increments: DataFrame, key: list[str]
) -> DataFrame:
    """Return updated totals for only the keys in ``increments``, summing every non-key column."""
    if name not in store:
        return increments
    sums = [
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in key
    ]
    return (
        increments.union(read_matching_rows(store, name, increments, key))
        .groupBy(*key)
        .agg(*sums)
    )
