"""Test the LLM jobs against reference SQL and the pipeline on a synthetic corpus."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from corpus_pipeline import STAGES, keep_known_languages, run
from readloom.llm import jobs, sql
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    plain_ids,
    generate_text,
)
from tests.support import create_arrow_table, assert_matches_sql, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, n_chars BIGINT, row_key STRING, `a.b` INT"
)


def write_corpus(data_dir, doc_rows, benchmark_rows):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, doc_rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("item_id BIGINT, text STRING", benchmark_rows),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["benchmark_contamination", "line_dedup"])
def test_job_matches_reference_sql(spark, small_data, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, small_data), sql.get_statement(name), small_data
    )


@pytest.mark.side_by_side
def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    footer = generate_text(1000, 12)
    benchmark_text = generate_text(1001, 30)
    clean_rows = [(n, generate_text(n, 150), "aa") for n in range(40)]
    dirty_rows = [
        (50, "这是一段没有学过的文字" * 20, None),
        *((n, f"{generate_text(n, 80)}\n{footer}", "aa") for n in (51, 52, 53)),
        (54, clean_rows[3][1].upper().replace(" ", "  "), "aa"),
        (55, f"{generate_text(55, 60)} {benchmark_text}", "aa"),
    ]
    edge_case_rows = [
        row for row in make_edge_case_rows() if row[0] not in (904, 905, 906)
    ]
    data_dir = write_corpus(
        tmp_path, clean_rows + dirty_rows + edge_case_rows, [(1, benchmark_text)]
    )
    segments = run(spark, data_dir, str(tmp_path / "out")).collect()

    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}") for name, _ in STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    stage_rows = [
        collect_sorted_rows(df.select("doc_id", "text", "n_chars"))
        for df in [input_df, *stage_dfs]
    ]
    doc_ids = [{row[0] for row in rows} for rows in stage_rows]
    assert [a - b for a, b in zip(doc_ids, doc_ids[1:])] == [
        {50, 901, 902, 903},
        set(),
        {54},
        {55},
    ]
    assert [doc_id for doc_id, text, _ in stage_rows[2] if footer in text] == [53]
    assert all(len(text) == n_chars for _, text, n_chars in stage_rows[2])
    assert (
        len(stage_rows[3]) == len(stage_rows[2]) - 2
    ), "the near copy and the repeated row"
    expected = sorted([*plain_ids(text), 2] for _, text, _ in stage_rows[-1])
    assert sorted(segment.token_ids for segment in segments) == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [None, 901, 902, 903, 904, 905]),
        ("line_dedup", []),
        ("simhash_near_dedup", [901, 902, 903, 907]),
        ("benchmark_decontamination", [907, 907]),
    ],
)
def test_filter_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, gone):
    rows = [
        (n, generate_text(n, 1 + 4 * n), "aa") for n in range(40)
    ] + make_edge_case_rows()
    data_dir = write_corpus(
        tmp_path, rows, [(1, generate_text(907, 40)), (2, None), (3, "")]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage = dict(STAGES)[name]
    filtered_df = stage(spark, docs_df, data_dir)
    input_counts = Counter(collect_sorted_rows(docs_df.select("doc_id", "text")))
    output_rows = collect_sorted_rows(filtered_df)
    assert filtered_df.dtypes == docs_df.dtypes and len(output_rows) == len(rows) - len(
        gone
    )
    assert [
        doc_id
        for doc_id, _ in (
            input_counts - Counter(row[:2] for row in output_rows)
        ).elements()
    ] == gone
    assert (
        collect_sorted_rows(stage(spark, docs_df.filter("doc_id = 12345"), data_dir))
        == []
    )


@pytest.mark.side_by_side
def test_packing_stage_handles_edge_cases_in_isolation(spark):
    segments = STAGES[-1][1](
        spark, create_documents_df(spark, make_edge_case_rows()), ""
    ).collect()
    token_counts = Counter(
        (segment.doc_id, token) for segment in segments for token in segment.token_ids
    )
    assert token_counts == Counter(
        (n, token_id)
        for n, text in make_edge_case_rows()
        for token_id in [*plain_ids(text), 2]
    )
    assert max(segment.offset + segment.length for segment in segments) == 1024


@pytest.mark.side_by_side
def test_language_filter_keeps_texts_with_letters_when_unlabelled(spark):
    docs_df = create_documents_df(spark, [(1, "é"), (2, "42"), (3, None)])
    assert collect_sorted_rows(
        keep_known_languages(spark, docs_df, "").select("doc_id")
    ) == [(1,)]


@pytest.mark.side_by_side
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(run(spark, write_corpus(tmp_path, [], []))) == []


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(tmp_path, [(n, "a") for n in range(4)], [])
    output_dir = tmp_path / "o"
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                (output_dir / "drop_1" / "_temporary").mkdir(parents=True)
                raise OSError("stopped")
            return docs_df.filter(docs_df.doc_id != doc_id)

        return f"drop_{doc_id}", stage

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    with pytest.raises(OSError, match="stopped"):
        run(spark, data_dir, output_dir)
    for _ in range(2):
        assert collect_sorted_rows(
            run(spark, data_dir, output_dir, resume=True).select("doc_id")
        ) == [(3,)]
    assert calls == [0, 1, 1, 2] and (output_dir / "drop_1" / "_temporary").exists()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run(spark, data_dir, output_dir)
