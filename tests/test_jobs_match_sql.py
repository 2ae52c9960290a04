"""Compare every deterministic job with its reference SQL statement on three datasets."""

from __future__ import annotations

import pytest

from readloom.cli import discover_jobs
from readloom.plans import sql
from tests.support import assert_matches_sql, connect_duckdb


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", sql.list_job_names())
@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_job_matches_reference_sql(spark, data_dirs, data, name):
    data_dir = data_dirs[data]
    result_df = discover_jobs()[name](spark, data_dir, **sql.ARGUMENTS.get(name, {}))
    assert_matches_sql(result_df, sql.get_statement(name), data_dir)


def test_every_statement_returns_rows_on_edge_case_data(awkward_data):
    connection = connect_duckdb(awkward_data)
    empty_jobs = [
        name
        for name in sql.list_job_names()
        if not connection.sql(sql.get_statement(name)).fetchall()
    ]
    assert empty_jobs == []
