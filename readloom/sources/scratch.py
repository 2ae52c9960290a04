"""Materialize intermediate tables in the cluster's shared checkpoint directory.

The tables survive executor loss. Each process writes to a subdirectory that it creates for itself,
and never deletes anything outside it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from readloom.sources.files import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_process_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)


def materialize(
    df: DataFrame, read_session: SparkSession | None = None, **options: object
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back in ``read_session`` or its own session.

    This truncates the lineage and gives the optimizer the table's actual size. ``options`` are
    passed to the Parquet writer.
    """
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark)
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            folder = Folder(df.sparkSession, path)
            folder.file_system.delete(folder.path, True)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized DataFrame, followed by the metrics observed while writing it."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in named_metrics.items())
        )
    )
    values = observation.get
    return materialized_df, *(values[name] for name in named_metrics)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count."""
    return materialize_with_metrics(df, F.count("*"))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the active scope (or else the process) exits."""
    return f"{_active_scope.get() or _get_process_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so that streams do not leak files."""
    path = new_scratch_path(spark)
    folder = Folder(spark, path)
    folder.file_system.mkdirs(folder.path)
    token = _active_scope.set(path)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.file_system.delete(folder.path, True)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the session already configures it.

    By default, shuffle files remain until garbage collection, so they accumulate in long jobs.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def _get_process_folder(spark: SparkSession) -> str:
    shared_dir = _get_shared_folder(spark)
    if shared_dir not in _process_folders:
        path = f"{shared_dir.rstrip('/')}/readloom-{uuid4().hex}"
        folder = Folder(spark, path)
        folder.file_system.mkdirs(folder.path)
        folder.file_system.deleteOnExit(folder.path)
        _process_folders[shared_dir] = path
    return _process_folders[shared_dir]


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="readloom-"))
    return context.getCheckpointDir()
