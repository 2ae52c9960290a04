"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns, including extra columns of any name. Stages never truncate long
texts, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.llm.decontamination import decontaminate
from readloom.llm.frames import in_fold, read_table
from readloom.llm.jobs import LANGUAGE_FOLD, PACKING_END_ID, SEQUENCE_TOKENS
from readloom.llm.language_id import fit_language_model
from readloom.llm.line_dedup import dedup_lines
from readloom.llm.packing import split_into_pieces, pack_pieces
from readloom.llm.simhash import drop_near_duplicates
from readloom.session import apply_defaults, build_session
from readloom.sources.files import Folder
from readloom.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are far from every language labelled in ``lang``.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training; if no
    language is learned, every document containing a letter is kept. Rows are filtered on text alone,
    even with null ids or duplicate rows. Ties between languages are broken alphabetically.
    """
    apply_defaults(spark)
    model = fit_language_model(docs.filter(~in_fold(*LANGUAGE_FOLD)))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(~model.identify("text").rejected)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least three documents, and recompute ``n_chars``.

    The document with the largest id keeps the line; null ids sort lowest. Rows with the same id
    count as one document. No rows are dropped, and null and empty texts are unchanged.
    """
    apply_defaults(spark)
    cleaned = dedup_lines(docs, min_docs=3, min_chars=20)
    if "n_chars" not in docs.columns:
        return cleaned
    n_chars = F.coalesce(F.char_length("text"), "n_chars")
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of SimHash near-duplicates.

    The smallest id is kept (nulls first), with ties broken by text hash. Duplicate rows collapse to
    a single row. Null, empty and blank texts form one cluster.
    """
    apply_defaults(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    The threshold is inclusive. Null and empty texts are kept, and null or empty benchmark items
    match nothing. Rows are filtered on text alone, even with null ids or duplicate rows.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a training sequence.

    A null or empty text is encoded as just the end token, and long texts are split into chunks.
    Every row is packed, including duplicates and rows with null ids. Chunks of equal length are
    packed in a deterministic order.
    """
    apply_defaults(spark)
    return pack_pieces(
        split_into_pieces(docs, SEQUENCE_TOKENS, PACKING_END_ID), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, out: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to a new directory under ``out`` (scratch space by default), which the
    next stage reads. A stage's intermediate tables are released when it finishes.

    With ``resume``, an interrupted run on the same input restarts from its first incomplete stage.
    Partial output is left in place, and the retry writes to a numbered sibling directory.
    """
    root = str(out or new_scratch_path(spark))
    output_dir = Folder(spark, root)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_folder = _resolve_stage_folder(output_dir, name) if resume else name
        # Rerunning a stage invalidates the existing output of all downstream stages.
        resume = resume and _is_stage_complete(output_dir, stage_folder)
        if not resume:
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{root}/{stage_folder}")
        docs = spark.read.parquet(f"{root}/{stage_folder}")
    return docs


def _is_stage_complete(output_dir: Folder, stage_folder: str) -> bool:
    return output_dir.has_file(f"{stage_folder}/_SUCCESS")


def _resolve_stage_folder(output_dir: Folder, stage_name: str) -> str:
    """Return the folder of the stage's completed attempt, or an unused one for its next attempt."""
    existing_names = output_dir.names()
    stage_folder = stage_name
    attempt = 1
    while stage_folder in existing_names and not _is_stage_complete(
        output_dir, stage_folder
    ):
        attempt += 1
        stage_folder = f"{stage_name}-{attempt}"
    return stage_folder


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="where each stage's result gets a new folder")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages finished in OUT"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out, arguments.resume)
