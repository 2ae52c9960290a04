"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import os
import random
import re
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "he", "st", "ble", "ou"],
    "bb": ["ch", "ein", "ü", "ß", "ver", "keit", "pf", "zu", "ö"],
    "cc": ["ción", "ñ", "ado", "que", "rr", "ja", "í", "mi", "bo"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row row_key hash count words line line_no score fingerprint node found counts stratum kept
    n_words n_lines dropped length start offset shard block sequence_id draw place toxic quality
""".split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, null IDs and duplicate rows/IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, "É 😀 İstanbul\u00a0ΣΑΣ\u2028x"),
        (905, "one"),
        (906, "\n".join(generate_text(seed, 100) for seed in range(1000, 3200))),
        (907, generate_text(907, 40)),
        (907, generate_text(907, 40)),
        (908, generate_text(908, 40)),
        (908, generate_text(909, 40)),
        (None, generate_text(910, 40)),
        (None, None),
        (-5, generate_text(911, 40)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text[, lang]) and add conflicting columns."""
    docs_df = create_df(
        spark, "doc_id BIGINT, text STRING, lang STRING", rows
    ).repartition(3)
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.exit(f"set TOKENIZER_DIR to the folder that holds {name}", returncode=4)
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def plain_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def crc32(token_ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
