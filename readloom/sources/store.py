"""A Parquet table store with atomic multi-table commits.

Writes only ever add directories. They become visible when a small JSON manifest listing them is
published under ``_commits``, so a job that fails partway leaves existing tables unchanged. An
append or upsert writes only its own rows, as a *patch* that is merged with the table's base on read.

The base of a keyed table is hash-partitioned on the first key column and sorted by the full key, so
key lookups read only the matching buckets and, within those, only the matching Parquet pages.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readloom.functions.frames import row_counts, union_all
from readloom.functions.sieves import sparse_join
from readloom.sources.concurrency import run_concurrently
from readloom.sources.files import Folder
from readloom.sources.pruning import make_key_filter
from readloom.sources.scratch import materialize, release, new_scratch_path

REMOVED = "_removed"

# Above MAX_PATCHES, patches are compacted into one, or into the base if their total size is at
# least REWRITE_SHARE of the base size.
MAX_PATCHES = 16
REWRITE_SHARE = 0.25

_BUCKET_COLUMN = "key_bucket"
_ROWS_PER_PAGE = 1000


class Replace(NamedTuple):
    """Overwrite a table with ``rows``, bucketed and sorted by ``key`` if one is given."""

    rows: DataFrame
    key: Sequence[str] = ()


class Append(NamedTuple):
    """Append ``rows`` to a table that has no key."""

    rows: DataFrame


class Upsert(NamedTuple):
    """Insert or replace rows by their non-null ``key``.

    A row whose ``REMOVED`` column is true is a tombstone that deletes its key. If the table does
    not exist yet, it is seeded with the ``initial`` rows.
    """

    rows: DataFrame
    key: list[str]
    initial: DataFrame | None = None


Write = Replace | Append | Upsert


class MicroBatch(NamedTuple):
    """A streaming query's position: its checkpointed query ID and a micro-batch ID."""

    query_id: str
    batch_id: int


@dataclass(frozen=True)
class _Layout:
    schema: dict
    key: list[str]
    base: str
    patches: list[str]
    buckets: int = 0


class TableStore:
    """A snapshot of the tables under ``root``, as of this instance's creation or last commit.

    If ``root`` is omitted, the store uses scratch space. It supports any number of concurrent
    readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.version = 0
        self.micro_batch: MicroBatch | None = None
        self._layouts: dict[str, _Layout] = {}
        self._commits = Folder(spark, f"{self.root}/_commits")
        if latest_manifest := self._commits.last_name("*.json"):
            commit = json.loads(self._commits.read_text(latest_manifest))
            self.version = commit["version"]
            self.micro_batch = commit["micro_batch"] and MicroBatch(
                *commit["micro_batch"]
            )
            self._layouts = {
                name: _Layout(**table) for name, table in commit["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._layouts

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows."""
        if name not in self:
            raise KeyError(f"{self.root} holds no table {name!r}")
        return self._scan(self._layouts[name])

    def read_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, whose columns must be a prefix of the table's key.

        ``keys`` is evaluated up to three times, so it should be materialized.
        """
        layout = self._layouts[name]
        first_key = F.col(keys.columns[0])
        if layout.buckets and keys.columns[0] != layout.key[0]:
            raise ValueError(
                f"{name} is laid out by {layout.key[0]}, not {keys.columns[0]}"
            )
        # Cast to the stored type, because the hash depends on its input's data type.
        cast_key = first_key.cast(
            StructType.fromJson(layout.schema)[keys.columns[0]].dataType
        )
        lookup_df = keys.select(first_key, _hash_bucket(cast_key, layout.buckets or 1))
        df = self._scan(
            layout,
            make_key_filter(
                lookup_df if layout.buckets else lookup_df.drop(_BUCKET_COLUMN)
            ),
        )
        return (
            df if len(keys.columns) == 1 else df.join(keys, keys.columns, "left_semi")
        )

    def commit(
        self, writes: Mapping[str, Write], micro_batch: MicroBatch | None = None
    ) -> None:
        """Atomically apply ``writes``, keyed by table name.

        Streaming queries pass ``micro_batch`` so they can detect a replayed batch after a restart.
        Raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        actions = {
            name: partial(self._write, name, write) for name, write in writes.items()
        }
        layouts = {**self._layouts, **run_concurrently(self.spark, actions)}
        version = self.version + 1
        micro_batch = micro_batch or self.micro_batch
        tables = {name: asdict(layout) for name, layout in layouts.items()}
        commit = {"version": version, "micro_batch": micro_batch, "tables": tables}
        self._commits.publish_text(f"{version:012d}.json", json.dumps(commit))
        self.version, self.micro_batch, self._layouts = version, micro_batch, layouts

    def row_counts(self, names: Iterable[str], label_col: str) -> DataFrame:
        """Return one row per table in ``names``, with its name in ``label_col`` and its ``row_count``."""
        return row_counts({name: self.read(name) for name in names}, label_col)

    def folders(self, name: str) -> list[str]:
        """Return a table's base and patch paths. Sibling directories hold only older versions."""
        layout = self._layouts[name]
        return [f"{self.root}/{folder}" for folder in (layout.base, *layout.patches)]

    def _write(self, name: str, write: Write) -> _Layout:
        if isinstance(write, Replace):
            return self._create(name, write.rows, list(write.key))
        patch_df, key, initial = (
            write if isinstance(write, Upsert) else (write.rows, [], None)
        )
        if REMOVED not in patch_df.columns:
            patch_df = patch_df.withColumn(REMOVED, F.lit(False))
        if name not in self:
            return self._start(name, initial, patch_df, key)
        current_layout = self._layouts[name]
        if current_layout.key and current_layout.key != key:
            raise ValueError(
                f"{name} is kept by key, so it takes only upserts on {current_layout.key}"
            )
        layout = replace(
            current_layout,
            key=key,
            patches=[*current_layout.patches, self._save(name, patch_df)],
        )
        return (
            self._compact(name, layout) if len(layout.patches) > MAX_PATCHES else layout
        )

    def _start(
        self, name: str, initial: DataFrame | None, patch_df: DataFrame, key: list[str]
    ) -> _Layout:
        """Create a table from ``initial`` and a patch, shuffling ``initial`` only once, to bucket it."""
        if initial is None or not key:
            return self._create(name, _apply_patch(initial, patch_df, key), key)
        patch_df = materialize(patch_df)
        unchanged_df = sparse_join(initial, patch_df, key, "left_anti").select(
            *initial.columns
        )
        layout = self._create(
            name, unchanged_df.unionByName(_apply_patch(None, patch_df, key)), key
        )
        release(patch_df)
        return layout

    def _compact(self, name: str, layout: _Layout) -> _Layout:
        size_of = Folder(self.spark, self.root).size_of
        if sum(map(size_of, layout.patches)) >= REWRITE_SHARE * size_of(layout.base):
            return self._create(name, self._scan(layout), layout.key)
        return replace(layout, patches=[self._save(name, self._merged_patches(layout))])

    def _create(self, name: str, df: DataFrame, key: list[str]) -> _Layout:
        schema = df.schema.jsonValue()
        if not key:
            return _Layout(schema, key, self._save(name, df), patches=[])
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # The rebalance hint lets adaptive query execution split buckets skewed by a hot key.
        bucketed_df = df.select("*", _hash_bucket(F.col(key[0]), buckets)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        folder = self._save(
            name, bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *key), _BUCKET_COLUMN
        )
        return _Layout(schema, key, folder, patches=[], buckets=buckets)

    def _save(self, name: str, df: DataFrame, *partition_cols: str) -> str:
        folder = f"{name}/{self.version + 1:012d}-{uuid4().hex[:12]}"
        writer = df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.partitionBy(*partition_cols).parquet(f"{self.root}/{folder}")
        return folder

    def _open(self, schema: StructType, folder: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")

    def _scan(
        self, layout: _Layout, apply_filter: Callable = lambda df: df
    ) -> DataFrame:
        base_df = self._open(
            StructType.fromJson(layout.schema).add(_BUCKET_COLUMN, "integer"),
            layout.base,
        )
        base_df = apply_filter(base_df).drop(_BUCKET_COLUMN)
        if not layout.patches:
            return base_df
        return _apply_patch(
            base_df, apply_filter(self._merged_patches(layout)), layout.key
        )

    def _merged_patches(self, layout: _Layout) -> DataFrame:
        """Union a table's patches, keeping the latest row for each key."""
        schema = StructType.fromJson(layout.schema).add(REMOVED, "boolean")
        patches_df = union_all(
            self._open(schema, folder).withColumn("_order", F.lit(patch_index))
            for patch_index, folder in enumerate(layout.patches)
        )
        if layout.key and len(layout.patches) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*layout.key).orderBy(F.desc("_order"))
            )
            patches_df = patches_df.withColumn("_age", recency_rank).filter(
                F.col("_age") == 1
            )
        return patches_df.select(*schema.names)


def _hash_bucket(value: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(buckets)).cast("int").alias(_BUCKET_COLUMN)


def _apply_patch(
    base_df: DataFrame | None, patch_df: DataFrame, key: list[str]
) -> DataFrame:
    upserts_df = patch_df.filter(~F.col(REMOVED)).drop(REMOVED)
    if base_df is None:
        return upserts_df
    unchanged_df = base_df.join(patch_df, key, "left_anti") if key else base_df
    return unchanged_df.select(*base_df.columns).unionByName(upserts_df)
