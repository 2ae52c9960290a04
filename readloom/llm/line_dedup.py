"""Incremental line deduplication across documents, using only DataFrame operations.

Hashes of previously seen lines are stored in sorted runs. Each new batch is anti-joined against
them with a sort-merge join, and the remaining hashes are written as a new level-0 run. When a level
has too many runs, its two oldest are compacted into one run at the next level, so each batch is
joined against a logarithmic number of runs.
"""

from __future__ import annotations

import json
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.functions.frames import attach, union_all
from readloom.llm.frames import (
    WHITESPACE,
    hint_hash_join_if_small,
    to_keyed_rows,
    let,
    lower_ascii,
    row_key,
)
from readloom.session import apply_defaults
from readloom.sources.files import Folder
from readloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

_HASH_BYTES = 16


class IndexRun(NamedTuple):
    """A directory of distinct line hashes, each with the ``owner`` document that introduced it."""

    level: int
    folder: str


class LineIndex:
    """A single-writer index of line hashes, stored under ``root`` (scratch space by default).

    All runs use the same hash ``buckets``, with one sorted file per bucket, so joins shuffle and
    sort only the incoming batch and compaction needs no shuffle. The bucket count is fixed by the
    first batch and defaults to Spark's shuffle partition count. A batch is committed once the
    manifest of runs is published. Run directories are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        buckets: int | None = None,
        runs_per_level: int = 2,
    ):
        self.spark = apply_defaults(spark)
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs_per_level = runs_per_level
        require_positive(buckets=self.buckets, runs_per_level=runs_per_level)
        self.batches = 0
        self.runs: list[IndexRun] = []
        self._lists = Folder(spark, f"{self.root}/_runs")
        if latest_manifest := self._lists.last_name("*.json"):
            state = json.loads(self._lists.read_text(latest_manifest))
            self.buckets = state["buckets"]
            self.batches = state["batches"]
            self.runs = [IndexRun(*run) for run in state["runs"]]

    def add(self, lines: DataFrame) -> DataFrame:
        """Index a batch of ``hash_lines`` output and return the lines owned by another document.

        A hash is owned by the largest ``doc_id`` containing it in the first batch where it appears.
        """
        self.compact()
        new_run = self._write(self.unseen(lines), level=0)
        state = {
            "buckets": self.buckets,
            "batches": self.batches + 1,
            "runs": [*self.runs, new_run],
        }
        self._lists.publish_text(f"{state['batches']:012d}.json", json.dumps(state))
        self.batches, self.runs = state["batches"], state["runs"]
        owners = self.read(new_run).withColumnRenamed("hash", "owned_hash")
        is_owner = F.col("row_key.doc_id").eqNullSafe(F.col("owner"))
        return lines.join(
            owners, (F.col("hash") == F.col("owned_hash")) & is_owner, "left_anti"
        )

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each unindexed ``hash`` in ``hash_lines`` output and its prospective ``owner``."""
        new_hashes = lines.groupBy("hash").agg(F.max("row_key.doc_id").alias("owner"))
        # Match the bucket count, or Spark would shuffle the runs to the batch's partitioning.
        new_hashes = new_hashes.repartition(self.buckets, "hash")
        for run in self.runs:
            new_hashes = new_hashes.join(
                self.read(run).hint("merge"), "hash", "left_anti"
            )
        return new_hashes

    def read(self, run: IndexRun) -> DataFrame:
        """Read a run as a bucketed table."""
        # Bucketing requires a catalog table. The table is external, so dropping it keeps the files.
        table = f"line_run_{uuid4().hex}"
        location = f"{self.root}/{run.folder}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} (hash BINARY, owner BIGINT) USING parquet CLUSTERED BY (hash)"
            f" SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def compact(self) -> None:
        """Merge the two oldest runs of each level over the limit. The next batch commits this."""
        level = 0
        while (
            len(level_runs := [run for run in self.runs if run.level == level])
            > self.runs_per_level
        ):
            older, newer = map(self.read, level_runs[:2])
            joined = older.hint("merge").join(
                newer.toDF("hash", "newer_owner"), "hash", "full"
            )
            hashes = joined.select(
                "hash", F.coalesce("owner", "newer_owner").alias("owner")
            )
            merged_run = self._write(hashes, level + 1)
            self.runs = [
                *(run for run in self.runs if run not in level_runs[:2]),
                merged_run,
            ]
            level += 1

    def _write(self, df: DataFrame, level: int) -> IndexRun:
        """Write a new run. Each bucket must be in one partition so that it produces one file."""
        table = f"line_run_{uuid4().hex}"
        run = IndexRun(level, f"level-{level}/{table}")
        writer = df.write.bucketBy(self.buckets, "hash").sortBy("hash")
        writer.saveAsTable(table, "parquet", path=f"{self.root}/{run.folder}")
        self.spark.sql(f"DROP TABLE {table}")
        return run


def hash_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return the ``row_key``, ``line_no`` and 128-bit ``hash`` of each sufficiently long line.

    Text is split on line feeds. Lines are trimmed and ASCII-lowercased before hashing, and are
    skipped if they have fewer than ``min_chars`` code points after trimming.
    """
    trimmed_line = F.btrim("line", F.lit(WHITESPACE))
    digest = F.unhex(
        F.substring(F.sha2(lower_ascii(trimmed_line), 256), 1, 2 * _HASH_BYTES)
    )
    return (
        docs.select(
            row_key(),
            F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line"),
        )
        .filter(F.char_length(trimmed_line) >= min_chars)
        .select("row_key", "line_no", digest.alias("hash"))
    )


def find_duplicate_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4
) -> DataFrame:
    """Return the ``hash_lines`` rows for lines that occur in at least ``min_docs`` documents.

    Occurrences in a line's owner document are excluded. The corpus is added to a new index in
    ``batches`` descending ``doc_id`` ranges, so the owner is always the largest ``doc_id``
    containing the line. The result does not depend on the number of batches.
    """
    require_positive(min_docs=min_docs, batches=batches)
    spark = docs.sparkSession
    quantiles = [step / batches for step in range(1, batches + 1)]
    bounds = docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    bounds = sorted(set(bounds[:-1]))
    batch_id = sum(
        (F.when(F.col("row_key.doc_id") > bound, 1).otherwise(0) for bound in bounds),
        F.lit(0),
    )
    lines, path = hash_lines(docs, min_chars).withColumn(
        "batch", batch_id
    ), new_scratch_path(spark)
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    index = LineIndex(spark)
    line_batches = (
        lines.filter(F.col("batch") == n) for n in reversed(range(len(bounds) + 1))
    )
    duplicates = materialize(union_all(map(index.add, line_batches)).drop("batch"))
    doc_counts = (
        duplicates.select("hash", "row_key.doc_id").distinct().groupBy("hash").count()
    )
    return attach(
        duplicates,
        doc_counts.filter(F.col("count") + 1 >= min_docs),
        "hash",
        "left_semi",
    )


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop ``lines``; return ``row``, ``n_lines``, ``n_dropped`` and ``kept_text`` per document."""
    line_numbers = lines.groupBy("row_key").agg(
        F.collect_set("line_no").alias("dropped")
    )
    line_numbers, total_dropped = materialize_with_metrics(
        line_numbers, F.sum(F.size("dropped"))
    )
    text = F.col("row.text")
    dropped = F.col("dropped")

    def rebuild_text(all_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped
        )
        return F.array_join(
            F.transform(kept_indices, lambda line_no: all_lines[line_no]), "\n"
        )

    is_unchanged = dropped.isNull()
    return (
        to_keyed_rows(docs)
        .join(
            hint_hash_join_if_small(line_numbers, total_dropped or 0), "row_key", "left"
        )
        .select(
            "row",
            F.size(_split_lines(text)).cast("long").alias("n_lines"),
            F.when(is_unchanged, 0)
            .otherwise(F.size(dropped))
            .cast("long")
            .alias("n_dropped"),
            F.when(is_unchanged, text)
            .otherwise(let(_split_lines(text), rebuild_text))
            .alias("kept_text"),
        )
    )


def dedup_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from each document's ``text``.

    Every row is returned, even if all its lines are removed. Null or empty text counts as one empty
    line and is unchanged. Rows sharing a ``doc_id`` count as one document, but each is cleaned. A
    null id sorts before all others. Empty input produces empty output.
    """
    deduped = drop_lines(docs, find_duplicate_lines(docs, min_docs, min_chars, batches))
    cleaned_row = F.col("row").withField("text", F.col("kept_text"))
    return deduped.select(cleaned_row.alias("row")).select("row.*")


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")
