"""Shared test helpers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readloom.sources.schemas import TABLES

# Map DuckDB type names to Spark type names where they differ.
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a small DataFrame. ``schema`` is a DDL string or a platform table name."""
    return spark.createDataFrame(create_arrow_table(TABLES.get(schema, schema), rows))


def write_tables(data_dir: Path, part: str = "part-0", **tables: Iterable) -> str:
    """Write one Parquet part file to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write under a name Spark ignores, then rename, so a running stream never sees a partial file.
        pq.write_table(create_arrow_table(TABLES[name], rows), table_dir / "_draft")
        (table_dir / "_draft").rename(table_dir / f"{part}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples without sorting, converting timestamps to naive UTC."""

    def normalize_timestamp(value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    return [tuple(map(normalize_timestamp, row)) for row in df.collect()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, nulls first."""

    def sort_key(value: object) -> tuple:
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    return sort_rows(collect_rows(df))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows match in any order, including duplicates. Floats use a 1e-11 relative tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(query)
    types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(collect_rows(df), expected.fetchall())


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count the rows output by the file scans of an already collected DataFrame."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect Spark metrics for a block: ``jobs`` and the ``read``, ``shuffled`` and ``wrote`` row counts.

    ``most_tasks`` is the maximum number of tasks in any stage.
    """
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        s for job_id in job_ids for s in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        if sc.statusTracker().getStageInfo(stage_id):
            try:
                stage_metrics = jvm_sc.statusStore().lastStageAttempt(stage_id)
            except Py4JJavaError:
                # Spark evicts skipped and old stages asynchronously, even between two calls.
                if sc.statusTracker().getStageInfo(stage_id):
                    raise
                continue
            metrics["read"] += stage_metrics.inputRecords()
            metrics["shuffled"] += stage_metrics.shuffleWriteRecords()
            metrics["wrote"] += stage_metrics.outputRecords()
            metrics["most_tasks"] = max(metrics["most_tasks"], stage_metrics.numTasks())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
