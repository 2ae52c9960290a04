"""Determine which of a feed's numbered batches are ready to apply.

Batches must be applied in full and in ascending order. Applying one too early can produce a
notification that has to be corrected, so a batch stays pending whenever its readiness is uncertain:

- A batch is complete once a higher-numbered batch starts arriving, at the same time or later. A
  higher batch that arrived earlier does not count, nor does one whose number is far ahead.
- Batches after a sequence gap stay pending until more than ``gap_patience`` of them have started.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.frames import union_all
from readloom.operators.changes import ADDED, BATCH_CLOSED

NO_BATCH = -(2**32)
GAP_TOLERANCE = 3


def get_last_ready_batch(
    last_applied: int, open_batches: Sequence[int], gap_patience: int
) -> int:
    """Return the highest batch number that is ready to apply, or ``last_applied`` if none is.

    ``open_batches`` is in ascending order and ends with the batch that has just started arriving.
    Only its last ``gap_patience + 2`` entries affect the result.
    """
    batch_numbers = [last_applied, *open_batches]
    start_index = max(
        len(batch_numbers) - 1 - gap_patience, int(last_applied == NO_BATCH)
    )
    for index in range(start_index, len(batch_numbers) - 1):
        if gap_size := batch_numbers[index + 1] - batch_numbers[index] - 1:
            return batch_numbers[max(index - (gap_size > gap_patience), 0)]
    return batch_numbers[max(len(batch_numbers) - 2, 0)]


def get_latest_open_batches(
    incoming_df: DataFrame, pending_df: DataFrame, last_applied: int, limit: int
) -> list[int]:
    """Return the last ``limit`` open batch numbers, in ascending order.

    The list ends at the highest batch that first appears in ``incoming_df``.
    """
    combined_df = union_all(
        df.select("batch_no", F.lit(is_new).alias("is_new"))
        for df, is_new in ((incoming_df, True), (pending_df, False))
    )
    batch_no = F.col("batch_no")
    open_batches = (
        combined_df.filter(batch_no > last_applied)
        .groupBy(batch_no)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    max_new_batch = open_batches.filter("is_new").agg(F.max(batch_no)).scalar()
    return sorted(
        row[0]
        for row in open_batches.filter(batch_no <= max_new_batch)
        .sort(batch_no.desc())
        .take(limit)
    )


def batch_status(change_log: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Count distinct changes per batch as ``added``, ``ignored``, ``too_late`` or ``waiting``."""
    outcome = F.col("outcome")
    pending_changes = pending_df.select("batch_no", "change_id").distinct()
    return (
        union_all(
            [
                change_log.select("batch_no", "outcome"),
                pending_changes.drop("change_id"),
            ]
        )
        .groupBy("batch_no")
        .agg(
            F.count_if(outcome == ADDED).alias("added"),
            F.count_if(~outcome.isin(ADDED, BATCH_CLOSED)).alias("ignored"),
            F.count_if(outcome == BATCH_CLOSED).alias("too_late"),
            F.count_if(outcome.isNull()).alias("waiting"),
        )
    )
