"""Run user-supplied SQL queries against the platform's data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from readloom.operators.relations import split_into_relations
from readloom.operators.reports import user_stats
from readloom.sources.database import DATABASE_NAMES, DATABASE_VIEW_NAMES
from readloom.sources.platform import Platform


def get_named_views(platform: Platform, naming: str) -> dict[str, DataFrame]:
    """Return DataFrames keyed by view name, using one of three naming schemes.

    ``tables`` returns the wide tables as stored. ``relations`` returns the normalized relations and
    ``user_stats``. ``database`` returns the same views with the relational database's table and
    column names, so queries written for that database need no renaming.
    """
    if naming == "tables":
        return {name: platform.read(name) for name in platform.names()}
    if naming not in ("relations", "database"):
        raise ValueError(
            f"unknown naming {naming!r}; choose tables, relations or database"
        )
    views = split_into_relations(platform)
    views["user_stats"] = user_stats(platform.users, platform.posts)
    if naming == "relations":
        return views
    db_names = {**DATABASE_NAMES, **DATABASE_VIEW_NAMES}
    return {
        table: views[name].toDF(*columns)
        for name, (table, *columns) in db_names.items()
    }


def run_statement(
    platform: Platform,
    statement: str,
    values: Sequence[object] = (),
    naming: str = "tables",
) -> DataFrame:
    """Run a query with ``values`` bound to its ``?`` placeholders, never parsing them as SQL.

    Raises ``ValueError`` if the statement is not a query. The views from ``get_named_views`` are
    registered as temp views first, replacing any existing views with the same names.
    """
    parser = platform.spark._jsparkSession.sessionState().sqlParser()
    try:
        # Wrap the statement in parentheses so that it only parses if it is a single query.
        parser.parseQuery(f"({statement.rstrip().rstrip(';')}\n)")
    except ParseException as exc:
        raise ValueError(f"only queries are accepted: {exc.getMessage()}") from None
    for name, df in get_named_views(platform, naming).items():
        df.createOrReplaceTempView(name)
    return platform.spark.sql(statement, args=list(values))
