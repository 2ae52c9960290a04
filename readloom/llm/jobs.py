"""Jobs that run the corpus operators on a data directory with production settings.

Each job returns one narrow row per document or piece. Text and id-list outputs are summarised by
their length and checksum so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.llm.chat_template import (
    TURNS_PER_PART,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from readloom.llm.conversation_repair import repair_conversations
from readloom.llm.decontamination import detect_contamination
from readloom.llm.deobfuscation import fit_character_model
from readloom.llm.digests import joined_sha256
from readloom.llm.frames import in_fold, read_table
from readloom.llm.hard_negatives import mine_hard_negatives, quantise
from readloom.llm.katz import fit_and_score
from readloom.llm.language_id import fit_language_model
from readloom.llm.line_dedup import drop_lines, find_duplicate_lines
from readloom.llm.minhash import minhash_groups
from readloom.llm.packing import split_into_pieces, pack_pieces
from readloom.llm.quality import evaluate_quality
from readloom.llm.reply_trees import build_linear_paths
from readloom.llm.simhash import simhash_groups
from readloom.llm.token_files import read_token_files, write_token_files
from readloom.llm.tokenizing import ids_crc32
from readloom.llm.toxicity import fit_toxicity_model
from readloom.sources.scratch import new_scratch_path

# Holdout split for each model, as (number of folds, held-out fold).
TOXICITY_FOLD = (3, 1)
LANGUAGE_FOLD = (4, 2)
NGRAM_FOLD = (7, 2)

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
PACKING_END_ID = 2
ANCHOR_ID_MODULUS = 100


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score after deobfuscation, and its predicted label."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_FOLD)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    score = fit_toxicity_model(docs, labels, fit_character_model(docs)).score("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def conversation_digests(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format conversations, then return sizes and checksums of the parsed turns and loss spans.

    Each part is formatted and parsed independently. SHA-256 cannot be merged from partial digests,
    so only that final step collects the text of a multi-part conversation into a single task.
    """
    formatted = F.col("formatted")
    parsed = format_conversations(build_linear_paths(turns), turns_per_part).select(
        F.col("tree_id").alias("conv_id"),
        "part",
        parse_turns(formatted).alias("turns"),
        F.array_join(extract_loss_span_texts(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
        F.char_length(formatted).alias("formatted_chars"),
    )
    is_single_part = (F.col("part") == 0) & (F.size("turns") < turns_per_part)

    def digest(text: Column) -> Column:
        parts = F.collect_list(
            F.when(~is_single_part, F.struct("part", text.alias("text")))
        )
        joined = F.array_join(F.sort_array(parts)["text"], "")
        return F.coalesce(
            F.max(F.when(is_single_part, F.sha2(text, 256))), F.sha2(joined, 256)
        )

    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.char_length("trained")).alias("loss_chars"),
        digest(F.col("trained")).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``conversation_digests`` on the ``conversations`` table."""
    return conversation_digests(read_table(spark, data_dir, "conversations"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity and low-confidence flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    rows = docs.select("doc_id", held_out.alias("held_out"), prediction.alias("found"))
    return rows.select("doc_id", "held_out", "found.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and results, rejecting at most 5% of good documents per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels).drop("n_lines", "n_capitals")


def token_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each document's token ids, terminated by id 0, and summarise the written files."""
    path = out or new_scratch_path(spark)
    write_token_files(read_table(spark, data_dir, "documents"), path, end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its group.

    Groups are connected components of fingerprints linked by a Hamming distance of at most 2.
    """
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 1,024 tokens and return their positions."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, SEQUENCE_TOKENS, PACKING_END_ID, with_ids=False)
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def katz_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Return each document's log10 probability under Katz backoff and an add-one baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*NGRAM_FOLD)
    model, scores = fit_and_score(docs, ~held_out, order)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.estimates.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines shared by three or more documents and summarise the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    deduped_text = F.coalesce("kept_text", F.lit(""))
    return drop_lines(docs, find_duplicate_lines(docs)).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(deduped_text, 256).alias("kept_sha256"),
    )


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair ``turns`` and return a report and checksum for each ``conv_id`` in ``conversations``.

    The checksum covers the repaired ``role:text`` lines. A conversation with no turns gets zero
    counts, an empty audit and the checksum of the empty string.
    """
    repair = repair_conversations(turns)
    key = F.struct("conv_id").alias("key")
    lines = repair.turns().select(
        key, "step", F.concat_ws(":", "role", "text").alias("text")
    )
    report = repair.report().withColumn("key", key).drop("conv_id")
    results = report.join(
        joined_sha256(lines, "\n").toDF("key", "repaired_sha256"), "key", "left"
    )
    defaults = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    defaults = dict.fromkeys(results.columns[1:], F.lit(0)) | defaults
    filled_cols = [
        F.coalesce(name, default).alias(name) for name, default in defaults.items()
    ]
    conversation_keys = conversations.select(key).distinct()
    return conversation_keys.join(results, "key", "left").select(
        "key.conv_id", *filled_cols
    )


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make roles alternate."""
    turns = read_table(spark, data_dir, "conversations")
    return repair_digests(turns, turns)


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on 3-word shingles."""
    return minhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=85
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives with ten hard negatives each, using every hundredth id as an anchor."""
    return mine_hard_negatives(
        quantise(embeddings), F.col("vec_id") % ANCHOR_ID_MODULUS == 0
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training_triples`` on the ``embeddings`` table."""
    return training_triples(read_table(spark, data_dir, "embeddings"))
