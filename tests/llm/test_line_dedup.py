"""Tests for line deduplication against an in-memory reference, and for the sorted-run index."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from readloom.llm import jobs
from readloom.llm.line_dedup import LineIndex, dedup_lines, hash_lines
from tests.llm.corpus import (
    create_documents_df,
    lower,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows, work_done


def reference_retained_lines(rows, min_docs):
    def normalise(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add((doc_id is not None, doc_id))

    def should_retain(doc_id, line):
        doc_ids = doc_ids_by_line[normalise(line)]
        return (
            len(normalise(line)) < 20
            or len(doc_ids) < min_docs
            or doc_id == max(doc_ids)[1]
        )

    return [
        [line for line in (text or "").split("\n") if should_retain(n, line)]
        for n, text in rows
    ]


def reference_line_dedup(rows, min_docs):
    retained_lines = reference_retained_lines(rows, min_docs)
    return [
        (doc_id, text and "\n".join(lines))
        for (doc_id, text), lines in zip(rows, retained_lines)
    ]


@pytest.mark.side_by_side
def test_job_line_counts_match_reference(spark, tmp_path):
    rng = random.Random(2)
    lines = [generate_text(n, 1 + n % 8) for n in range(60)] + [""]
    rows = [
        (n, "\n".join(rng.choices(lines, k=n % 7))) for n in range(60)
    ] + make_edge_case_rows()
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for (doc_id, text), retained_lines in zip(rows, reference_retained_lines(rows, 3)):
        n_lines = (text or "").count("\n") + 1
        digest = sha256("\n".join(retained_lines).encode())
        expected.append(
            (doc_id, n_lines, n_lines - len(retained_lines), digest.hexdigest())
        )
    assert sum(row[2] for row in expected) > 20
    assert_same_rows(
        collect_sorted_rows(jobs.line_dedup(spark, str(tmp_path))), expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("min_docs", "batches"), [(3, 1), (3, 5), (2, 2)])
def test_dedup_matches_reference_regardless_of_batch_count(spark, min_docs, batches):
    rng = random.Random(1)
    lines = [generate_text(n, 6) for n in range(70)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        generate_text(1500, 100),
    ]
    variants = [str, str.upper, " {}\r".format, "\t{}\x0b".format, "{}\u00a0".format]
    rows = [
        (
            n or None,
            "\n".join(
                rng.choice(variants)(line) for line in rng.choices(lines, k=n % 9)
            ),
        )
        for n in range(80)
    ]
    rows += (
        [(n, f"{lines[-1]}\nshort\n{lines[-1]}") for n in (81, 82, 999)]
        + rows[:6]
        + make_edge_case_rows()
    )
    docs_df = create_documents_df(spark, rows)
    deduped_df = dedup_lines(docs_df, min_docs, batches=batches)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = reference_line_dedup(rows, min_docs)
    assert (81, "short") in expected
    assert_same_rows(collect_sorted_rows(deduped_df.select("doc_id", "text")), expected)


def test_index_reopens_and_compacts_into_sorted_runs(spark, tmp_path, capsys):
    duplicate_dfs = []
    for batch_id in range(5):
        index = LineIndex(spark, tmp_path, buckets=2, runs_per_level=1)
        line_seeds = (0, batch_id, *range(10 * batch_id, 10 * batch_id + 11))
        text = "\n".join(generate_text(seed, 9) for seed in line_seeds)
        duplicate_dfs.append(
            index.add(hash_lines(create_documents_df(spark, [(batch_id, text)])))
        )
    line_numbers = [sorted(row.line_no for row in df.collect()) for df in duplicate_dfs]
    assert line_numbers == [[], *[[0, 1, 2]] * 4]
    assert [run.level for run in index.runs] == [2, 0] and index.batches == 5
    assert sum(index.read(run).count() for run in index.runs) == 51
    for path in (tmp_path / index.runs[0].folder).glob("*.parquet"):
        hashes = pq.read_table(path)["hash"].to_pylist()
        assert hashes == sorted(hashes)
    older_df, newer_df = map(index.read, index.runs)
    newer_df.join(older_df.hint("merge"), "hash", "left_anti").explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Exchange" not in plan
    assert not spark.sql("SHOW TABLES LIKE 'line_run*'").count()


@pytest.mark.parametrize("buckets", [3, 8])
def test_bucketed_runs_avoid_shuffle_and_sort(spark, tmp_path, capsys, buckets):
    def make_batch(start_id):
        return hash_lines(
            create_documents_df(
                spark,
                [(n, generate_text(n, 9)) for n in range(start_id, start_id + 90)],
            )
        )

    index = LineIndex(spark, tmp_path, buckets, runs_per_level=1)
    index.add(make_batch(0))
    index.add(make_batch(60))
    with work_done(spark) as metrics:
        index.compact()
    (run,) = index.runs
    assert (metrics["wrote"], metrics["shuffled"]) == (150, 0)
    assert len(list((tmp_path / run.folder).glob("*.parquet"))) == buckets

    unseen_df = index.unseen(make_batch(100))
    unseen_df.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Sort \[hash", plan)) == 1 and "Bucketed: true" in plan
    assert collect_sorted_rows(unseen_df.select("owner")) == [
        (n,) for n in range(150, 190)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(None, "short")]])
def test_input_without_long_lines_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            dedup_lines(create_documents_df(spark, rows)).select("doc_id", "text")
        )
        == rows
    )
