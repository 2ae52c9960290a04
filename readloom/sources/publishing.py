"""Publish results to fixed paths, as plain directories that any reader can open."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from readloom.sources.concurrency import run_concurrently
from readloom.sources.files import Folder

_PUBLISHED_MARKER = "_PUBLISHED"


def publish(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table to ``root/NAME`` using ``publish_folders`` and read it back."""
    publish_folders(
        spark, root, {name: df.write.parquet for name, df in tables.items()}
    )
    return {
        name: spark.read.schema(df.schema).parquet(f"{root}/{name}")
        for name, df in tables.items()
    }


def publish_folders(
    spark: SparkSession, root: str, writers: Mapping[str, Callable[[str], None]]
) -> None:
    """Call each writer with a staging path, then move its output to ``root/NAME``.

    All outputs are staged first, so a failed write leaves the previous versions in place. Replaced
    versions are archived under ``root/_earlier`` for rollback. If a target directory exists without
    a publish marker, ``FileExistsError`` is raised before anything is written.
    """
    folder, run_id = Folder(spark, root), uuid4().hex
    existing = set(folder.names()) & set(writers)
    if unmanaged := sorted(
        name for name in existing if not folder.has_file(f"{name}/{_PUBLISHED_MARKER}")
    ):
        raise FileExistsError(
            f"{root} holds {', '.join(unmanaged)}, which something else wrote"
        )

    def stage(name: str) -> None:
        writers[name](f"{root}/_{run_id}-{name}")
        Folder(spark, f"{root}/_{run_id}-{name}").publish_text(
            _PUBLISHED_MARKER, run_id
        )

    run_concurrently(spark, {name: partial(stage, name) for name in writers})
    for name in writers:
        if name in existing:
            folder.move(
                name,
                f"_earlier/{folder.read_text(f'{name}/{_PUBLISHED_MARKER}')}/{name}",
            )
        folder.move(f"_{run_id}-{name}", name)
