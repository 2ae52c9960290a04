"""Jobs for data subject requests: account data export and erasure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import archives, erasure
from readloom.sources.concurrency import run_concurrently
from readloom.sources.platform import DataDir, Platform
from readloom.sources.publishing import publish_folders
from readloom.sources.scratch import new_scratch_path

ARCHIVES = "account_archives"


def export_account_archives(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    compress: bool | None = None,
) -> DataFrame:
    """Export all data for each account as one JSON line, and return a summary of the contents.

    Files are written to ``OUT/account_archives``. A new export replaces the previous one only once
    it is complete. Exports of over a million rows are gzipped, unless ``compress`` overrides this.
    """
    root = str(out or new_scratch_path(spark)).rstrip("/")
    platform = Platform(spark, data_dir)
    write = partial(archives.write_archives, platform, compress=compress)
    publish_folders(spark, root, {ARCHIVES: write})
    return archives.summarize_archives(
        archives.read_archives(spark, f"{root}/{ARCHIVES}")
    )


def erase_accounts(
    spark: SparkSession,
    data_dir: DataDir,
    out: str | None = None,
    accounts: DataFrame | Sequence[int] | None = None,
    dormant_before: date | None = None,
) -> DataFrame:
    """Copy the tables that reference users to a new data directory, erasing selected accounts.

    Pass either ``accounts``, as IDs or a DataFrame with a ``user_id`` column, or ``dormant_before``
    to select non-authors who last shelved a book before that date. Their purchases and their votes
    in other users' polls are kept but anonymized. The output is checked for remaining references to
    the erased accounts. Returns change counts per table. The input is not modified.
    """
    if (accounts is None) == (dormant_before is None):
        raise ValueError("give either accounts or dormant_before")
    source = Platform(spark, data_dir)
    target = Platform(spark, out or new_scratch_path(spark))
    target.require_absent(erasure.ERASURE_RULES)
    if accounts is None:
        shelf_tables = source.shelf_entries, source.bookcases
        accounts = erasure.find_dormant_accounts(
            source.users, *shelf_tables, dormant_before
        )
    elif not isinstance(accounts, DataFrame):
        accounts = spark.createDataFrame(
            [(user_id,) for user_id in accounts], "user_id BIGINT"
        )
    keys = erasure.get_erasure_keys(source, accounts)

    def write_table(name: str) -> None:
        erasure.apply_erasure(name, source.read(name), keys).write.parquet(
            target.path(name)
        )

    run_concurrently(
        spark, {name: partial(write_table, name) for name in erasure.ERASURE_RULES}
    )
    erasure.validate_erasure(target, keys)
    return erasure.erasure_counts(source, target, keys)
