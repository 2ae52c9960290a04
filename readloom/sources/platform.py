"""Read the platform's tables from a directory of Parquet data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from readloom.session import apply_defaults
from readloom.sources.concurrency import run_concurrently
from readloom.sources.files import Folder
from readloom.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """Raised when a source is missing a declared column or stores it with a different type."""


class Platform:
    """Reader for the tables in a directory, each a Parquet file or folder named ``NAME.parquet``.

    Every table is exposed as an attribute, such as ``platform.books``. Only the tables a job uses
    have to exist. DataFrames passed as ``overrides`` replace the tables with those names. Here and
    in any job, ``data_dir`` may be another ``Platform``, whose overrides are inherited.
    """

    users: DataFrame
    books: DataFrame
    bookcases: DataFrame
    shelf_entries: DataFrame
    shelf_changes: DataFrame
    challenges: DataFrame
    enrollments: DataFrame
    reader_groups: DataFrame
    posts: DataFrame
    poll_votes: DataFrame
    follows: DataFrame
    purchases: DataFrame

    def __init__(self, spark: SparkSession, data_dir: DataDir, **overrides: DataFrame):
        if isinstance(data_dir, Platform):
            data_dir, overrides = data_dir.data_dir, {**data_dir.replaced, **overrides}
        self.spark = apply_defaults(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self.replaced = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self.read(name)

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        if name not in TABLES:
            raise ValueError(f"unknown table {name!r}; choose from {', '.join(TABLES)}")
        return f"{self.data_dir}/{name}.parquet"

    def names(self) -> list[str]:
        """Return the names of the tables that exist, including overrides."""
        entries = Folder(self.spark, self.data_dir).names()
        return [
            name
            for name in TABLES
            if name in self.replaced or f"{name}.parquet" in entries
        ]

    def require_absent(self, names: Iterable[str]) -> None:
        """Raise ``FileExistsError`` if any of the tables exists."""
        if existing := sorted(set(self.names()) & set(names)):
            raise FileExistsError(
                f"{self.data_dir} already holds {', '.join(existing)}"
            )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids a Spark job for schema inference."""
        if name in self.replaced:
            return self.replaced[name]
        path = self.path(name)
        schema = StructType.fromDDL(TABLES[name])
        # Restore the declared column order, since Spark moves partition columns to the end.
        return self.spark.read.schema(schema).parquet(path).selectExpr(*schema.names)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema, oldest files first."""
        path = self.path(name)
        if Folder(self.spark, self.data_dir).has_file(f"{name}.parquet"):
            # The file source treats a plain path as a directory, so a single file needs a glob.
            path = path.removesuffix("parquet") + "{parquet}"
        # By default, Spark skips files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(TABLES[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    def verify(self, names: Iterable[str]) -> None:
        """Raise ``SchemaMismatch`` if a declared column is missing or stored with the wrong type.

        A plain read would silently fill a missing column with nulls.
        """
        checks = {name: partial(self._schema_faults, name) for name in names}
        errors = [
            error
            for table_errors in run_concurrently(self.spark, checks).values()
            for error in table_errors
        ]
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _schema_faults(self, name: str) -> list[str]:
        actual_types = dict(
            self.spark.read.parquet(self.path(name), mergeSchema=True).dtypes
        )
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.read(name).dtypes
            if actual_types.get(column) != expected_type
        ]


DataDir = str | Platform
