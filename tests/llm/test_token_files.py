"""Test tokenization and the write/read round trip of token files."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from readloom.llm import jobs, tokenizing
from readloom.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from readloom.llm.tokenizing import Encoder
from tests.llm.corpus import (
    crc32,
    create_documents_df,
    make_edge_case_rows,
    plain_ids,
    generate_text,
    read_sample_rows,
    tokenizer,
    tokenizer_path,
)
from tests.support import assert_same_rows, collect_sorted_rows, count_scanned_rows

TEXT_FRAGMENTS = [
    *"ab1é'.!😀  \n\n\t\r\x1c\x85\xa0\u2003\u3000¿",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += ["the", " the", " thé", " 这", " xq"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)
TEXTS_STRATEGY = st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=30)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_full_texts(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 150)
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        expected = [
            [*tokenizer(name).encode(t, add_special_tokens=False).ids, 7] for t in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string()), 7).to_pylist() == expected

    assert_matches_reference()


def test_special_token_does_not_trigger_full_text_fallback(monkeypatch):
    encoder = Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))
    input_lengths = []
    text = f"{generate_text(1, 9000)}  <|endoftext|>\n\n{generate_text(2, 9000)}"
    original_encode = encoder._from_library

    def encode_spy(texts):
        input_lengths.extend(map(len, texts.to_pylist()))
        return original_encode(texts)

    monkeypatch.setattr(encoder, "_from_library", encode_spy)
    assert encoder.encode(pa.array([text]), 7).to_pylist() == [[*plain_ids(text), 7]]
    assert max(input_lengths) < 1000


def test_missing_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="tokenizer_path"):
        tokenizing.make_encoder_factory(spark)


# Must not run concurrently: Parquet writers in the same JVM share their encoding settings.
@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_all_token_ids_in_order_with_configured_layout(
    spark, tmp_path, encoding, stored_as
):
    rows = [
        (n * 7 % 400, generate_text(n, 100)) for n in range(400)
    ] + make_edge_case_rows()
    layout = TokenFileLayout(encoding, row_group_bytes=16 << 10, page_rows=4, shards=3)
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), 50256, layout=layout
    )
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    encoded_docs = [[*plain_ids(text), 50256] for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], offset, len(token_ids), token_ids)
        for row, offset, token_ids in zip(rows, offsets, encoded_docs)
    ]
    assert_same_rows(
        collect_sorted_rows(read_token_files(spark, str(tmp_path))), expected
    )

    file_metadata = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    assert len(file_metadata) == 3 and all(
        metadata.num_row_groups > 1 for metadata in file_metadata
    )
    id_column, _, _, tokens_column, _ = map(
        file_metadata[0].row_group(0).column, range(5)
    )
    assert (
        stored_as in tokens_column.encodings
        and "DELTA_BINARY_PACKED" in id_column.encodings
    )
    assert id_column.has_column_index and tokens_column.has_offset_index


@pytest.mark.side_by_side
def test_selective_reads_prune_pages(spark, tmp_path):
    rows = [(n, generate_text(n, 20)) for n in range(2000)]
    path = str(tmp_path)
    write_token_files(
        create_documents_df(spark, rows),
        path,
        0,
        layout=TokenFileLayout(page_rows=16, shards=2),
    )
    all_tokens = [token for _, text in rows for token in (*plain_ids(text), 0)]
    lookup_df = read_token_files(spark, path).filter("doc_id = 1234")
    assert (
        lookup_df.collect()[0].token_ids == [*plain_ids(rows[1234][1]), 0]
        and count_scanned_rows(lookup_df) < 40
    )
    for start, stop in [
        (70_000, 70_200),
        (5, len(all_tokens) + 9),
        (9, 9),
        (10**9, 10**10),
    ]:
        range_df = read_token_range(spark, path, start, stop)
        segments = sorted((row.start, row.token_ids) for row in range_df.collect())
        assert [
            token for _, token_ids in segments for token in token_ids
        ] == all_tokens[start:stop]
        assert count_scanned_rows(range_df) < len(segments) + 40


@pytest.mark.side_by_side
def test_empty_output_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), 0)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(create_documents_df(spark, [(1, "a")]), str(tmp_path), 0)


@pytest.mark.side_by_side
def test_job_output_matches_reference_tokenizer(spark, small_data):
    rows = sorted(read_sample_rows(small_data, "documents", "doc_id", "text"))
    encoded_docs = [[*plain_ids(text), 0] for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], offset, len(token_ids), crc32(token_ids))
        for row, offset, token_ids in zip(rows, offsets, encoded_docs)
    ]
    assert collect_sorted_rows(jobs.token_files(spark, small_data)) == expected
