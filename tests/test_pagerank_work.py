"""Test that PageRank does not reshuffle the full graph on every iteration."""

from __future__ import annotations

import pytest

from readloom.algorithms.pagerank import pagerank
from tests.support import create_df, collect_sorted_rows, settings, work_done
from tests.test_algorithms import exact_pagerank


def test_edge_rows_are_shuffled_only_once(spark):
    nodes = list(range(400))
    edges = [
        (src, dst) for src in nodes for dst in nodes if src != dst and dst % 7 < src % 9
    ]
    graph = create_df(spark, "node BIGINT", zip(nodes)), create_df(
        spark, "src BIGINT, dst BIGINT", edges
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        actual = dict(collect_sorted_rows(pagerank(*graph)))
    assert actual == pytest.approx(exact_pagerank(nodes, edges), rel=0.01)
    assert metrics["shuffled"] < 1.5 * len(edges)
