"""Erase accounts from every table that can reference them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.columns import or_zero
from readloom.functions.frames import union_all
from readloom.functions.sieves import sparse_join
from readloom.operators import facts
from readloom.sources.platform import Platform
from readloom.sources.scratch import materialize


class ErasureRule(NamedTuple):
    """An erasure rule for a ``column`` that may reference an erased ``key``.

    Matching rows are deleted unless ``survives`` is set, in which case the column is nulled out.
    """

    column: str
    key: str
    survives: bool = False


_OWNER_RULE = ErasureRule("user_id", "user_id")
_BOOKCASE_RULE = ErasureRule("bookcase_id", "bookcase_id")

# Purchases and votes are anonymized rather than deleted, so sales totals are preserved and an
# option in another user's poll is not lost when its only voter is erased.
ERASURE_RULES = {
    "users": [_OWNER_RULE],
    "bookcases": [_OWNER_RULE],
    "shelf_entries": [_BOOKCASE_RULE],
    "shelf_changes": [_BOOKCASE_RULE, ErasureRule("old_bookcase_id", "bookcase_id")],
    "enrollments": [_OWNER_RULE],
    "posts": [_OWNER_RULE],
    "poll_votes": [
        ErasureRule("post_id", "post_id"),
        _OWNER_RULE._replace(survives=True),
    ],
    "follows": [
        ErasureRule("follower_id", "user_id"),
        ErasureRule("followed_id", "user_id"),
    ],
    "purchases": [_OWNER_RULE._replace(survives=True)],
}


def find_dormant_accounts(
    users: DataFrame, shelf_entries: DataFrame, bookcases: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return non-author users whose latest dated entry on any shelf is before ``cutoff_date``."""
    latest = F.max("added_on").alias("added_on")
    per_bookcase = shelf_entries.groupBy("bookcase_id").agg(latest)
    per_user = facts.with_owner(per_bookcase, bookcases).groupBy("user_id").agg(latest)
    dormant = per_user.filter(F.col("added_on") < cutoff_date)
    return (
        users.filter(~F.col("is_author"))
        .join(dormant, "user_id", "left_semi")
        .select("user_id")
    )


def get_erasure_keys(platform: Platform, accounts: DataFrame) -> dict[str, DataFrame]:
    """Return the user, bookcase and post IDs belonging to ``accounts``, keyed by column name."""
    users = materialize(
        accounts.select(F.col("user_id").cast("long")).dropna().distinct()
    )
    tables_by_key = {"bookcase_id": platform.bookcases, "post_id": platform.posts}
    owned_rows = {
        key: df.join(users, "user_id", "left_semi") for key, df in tables_by_key.items()
    }
    return {
        "user_id": users,
        **{key: materialize(df.select(key)) for key, df in owned_rows.items()},
    }


def apply_erasure(
    table: str, df: DataFrame, erasure_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Delete or anonymize the table's rows matching ``erasure_keys``. Other rows are unchanged."""
    df, columns = _drop_erased_rows(table, df, erasure_keys), df.columns
    for column, key, keep_row in ERASURE_RULES[table]:
        if keep_row:
            df = df.join(
                erasure_keys[key].toDF(column).withColumn("_gone", F.lit(1)),
                column,
                "left",
            )
            df = df.withColumn(column, F.when(F.col("_gone").isNull(), F.col(column)))
    return df.select(*columns)


def validate_erasure(platform: Platform, erasure_keys: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if any key column still references one of the ``erasure_keys``."""
    references = {key: [] for key in erasure_keys}
    for table, rules in ERASURE_RULES.items():
        df = platform.read(table)
        keys_by_column = {key: key for key in erasure_keys if key in df.columns}
        keys_by_column |= {rule.column: rule.key for rule in rules}
        for column, key in keys_by_column.items():
            references[key].append(
                df.select(column, F.lit(f"{table}.{column}")).toDF(key, "at")
            )
    violations = union_all(
        sparse_join(union_all(references[key]), ids, [key], "left_semi").select("at")
        for key, ids in erasure_keys.items()
    ).distinct()
    if locations := sorted(row.at for row in violations.collect()):
        raise ValueError(f"erased accounts are still named in {', '.join(locations)}")


def erasure_counts(
    before: Platform, after: Platform, erasure_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the ``removed``, ``anonymized`` and ``unchanged`` rows per table."""
    counts = []
    for table, rules in ERASURE_RULES.items():
        metric_inputs = [("given", before.read(table)), ("written", after.read(table))]
        for column, key, keep_row in rules:
            if keep_row:
                retained = _drop_erased_rows(table, before.read(table), erasure_keys)
                ids = erasure_keys[key].toDF(column)
                metric_inputs.append(
                    ("anonymized", retained.join(ids, column, "left_semi"))
                )
        for metric, df in metric_inputs:
            counts.append(
                df.agg(F.lit(table).alias("table_name"), F.count("*").alias(metric))
            )
    n_input, n_output, n_anonymized = map(
        F.sum, map(or_zero, ["given", "written", "anonymized"])
    )
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            (n_input - n_output).alias("removed"),
            n_anonymized.alias("anonymized"),
            (n_output - n_anonymized).alias("unchanged"),
        )
    )


def _drop_erased_rows(
    table: str, df: DataFrame, erasure_keys: Mapping[str, DataFrame]
) -> DataFrame:
    for column, key, keep_row in ERASURE_RULES[table]:
        if not keep_row:
            df = sparse_join(df, erasure_keys[key].toDF(column), [column], "left_anti")
    return df
