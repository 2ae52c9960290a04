"""Find benchmark passages in documents with a prefix-filtered set similarity join on DataFrames.

Each benchmark item is split into overlapping *windows* of words, each represented as a set of word
shingles with their offsets. A passage that must match ``k`` of a window's ``n`` shingles matches at
least one of any ``n - k + 1``. Only that *prefix*, ordered rarest first, is joined with the corpus,
so common phrases do not generate candidates. Candidates must fit within their document and are
verified against the actual words, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.functions.frames import attach
from readloom.llm.frames import (
    let,
    lower_ascii,
    pin_for_join,
    row_key,
    drop_rows_by_key,
)
from readloom.sources.scratch import materialize, materialize_with_metrics

# All non-alphanumeric ASCII characters. Java matches a list of characters much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


@dataclass(frozen=True)
class ContaminationRule:
    """Matching parameters and thresholds for contamination detection.

    Words consist of digits, letters and any non-ASCII characters, with A to Z lowercased.

    A window has ``window_words`` words. If that is None or the item is shorter, the whole item is
    one window. A passage of the same length is a hit if at least a ``min_containment`` fraction of
    the window's shingles match at the same offsets, so 1 requires an exact match. A document is
    contaminated if hits cover at least a ``min_hit_share`` fraction of its words.
    """

    window_words: int | None = 13
    shingle_words: int = 5
    min_containment: Decimal = Decimal(1)
    min_hit_share: Decimal = Decimal("0.05")

    def __post_init__(self) -> None:
        require_positive(shingle_words=self.shingle_words)
        if self.window_words is not None:
            require_positive(window_words=self.window_words)
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return doc_id, n_words, n_hit, spans, item_ids and contaminated for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``spans`` holds the ``[start, stop)`` ranges
    of matched words, and ``item_ids`` lists the distinct matching items in ascending order.

    Null or empty texts have no words in either input. Duplicate items count once, and items with a
    null ID can match but are not listed. Rows with a null or duplicate ``doc_id`` are evaluated on
    their own text. An empty benchmark leaves every document clean; empty ``docs`` yields no rows.
    """
    hits = _find_hits(docs, benchmark, rule).drop("n_words")
    n_words = F.size(_split_words(F.col("text"))).cast("long")
    return (
        docs.select("doc_id", row_key(), n_words.alias("n_words"))
        .join(hits, "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents that ``detect_contamination`` flags as contaminated."""
    return drop_rows_by_key(
        docs, _find_hits(docs, benchmark, rule).filter("contaminated")
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return contamination results for each ``row_key`` with at least one hit."""
    shingle_size = F.least(F.size("words"), F.lit(rule.shingle_words))
    item_windows, sizes = materialize_with_metrics(
        _benchmark_windows(benchmark, rule), F.collect_set(shingle_size)
    )
    windows = (
        item_windows.select("words")
        .distinct()
        .withColumn("window", F.xxhash64("words"))
    )
    windows = materialize(windows)
    candidates = _find_candidates(docs, windows, sizes or [rule.shingle_words], rule)
    matches = materialize(_verify_candidates(docs, candidates, windows, rule))
    matched_items = (
        attach(matches.select("row_key", "words").distinct(), item_windows, "words")
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    is_contaminated = F.col("n_hit") >= F.col("n_words") * F.lit(rule.min_hit_share)
    return (
        _spans(matches)
        .join(matched_items, "row_key", "left")
        .withColumn("contaminated", is_contaminated)
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{_SEPARATORS}]+"), "")


def _words(text: Column) -> Column:
    return _split_words(lower_ascii(text))


def _word_ngrams(words: Column, length: int) -> Column:
    """Return all n-grams of ``length`` words, or a single n-gram if there are fewer words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.slice(words, start, length))


def _min_shingle_matches(n_shingles: Column, rule: ContaminationRule) -> Column:
    return F.ceil(n_shingles * F.lit(rule.min_containment))


def _benchmark_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Split benchmark items into windows and return the distinct (``item_id``, ``words``) pairs."""
    words = _words(F.col("text"))
    length = rule.window_words
    windows = (
        let(words, lambda tokens: _word_ngrams(tokens, length))
        if length
        else F.array(words)
    )
    pairs = benchmark.select("item_id", F.explode(windows).alias("words"))
    return pairs.filter(F.size("words") > 0).distinct()


def _document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Return a ``shingle`` hash for each size at each ``position`` of each document."""
    words = F.col("words")
    shifted = [
        F.slice(words, offset + 1, F.size(words)).alias(f"w{offset}")
        for offset in range(max(sizes))
    ]
    word_columns = [F.col(f"run.w{offset}") for offset in range(max(sizes))]
    hashes = F.array(*(F.xxhash64(F.lit(size), *word_columns[:size]) for size in sizes))
    return (
        docs.select(row_key(), _words(F.col("text")).alias("words"))
        .select(
            "row_key",
            F.size(words).alias("n_words"),
            F.arrays_zip(*shifted).alias("runs"),
        )
        .select(
            "row_key", "n_words", F.posexplode_outer("runs").alias("position", "run")
        )
        .select("row_key", "n_words", "position", F.explode(hashes).alias("shingle"))
    )


def _find_candidates(
    docs: DataFrame, windows: DataFrame, sizes: list[int], rule: ContaminationRule
) -> DataFrame:
    """Return candidate match locations (``row_key``, ``start``, ``size``) for each ``window``."""
    shingles = windows.select(
        "window",
        F.size("words").alias("size"),
        F.posexplode(_word_ngrams(F.col("words"), rule.shingle_words)).alias(
            "offset", "run"
        ),
    ).select(
        "window", "size", "offset", F.xxhash64(F.size("run"), "run").alias("shingle")
    )
    benchmark_shingles = pin_for_join(shingles.select("shingle").distinct())
    occurrences = materialize(
        _document_shingles(docs, sizes).join(benchmark_shingles, "shingle", "left_semi")
    )

    # Shingles absent from the corpus rank as the rarest and still count toward the prefix length.
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    n_shingles = F.greatest(F.col("size") - rule.shingle_words + 1, F.lit(1))
    prefixes = (
        attach(shingles, occurrences.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", F.rank().over(rarest_first))
        .filter(
            F.col("rank") <= n_shingles - _min_shingle_matches(n_shingles, rule) + 1
        )
        .filter(F.col("count").isNotNull())
        .select("shingle", "window", "size", "offset")
    )
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= F.col("size")
    in_bounds = start.between(0, F.col("n_words") - F.col("size"))
    return (
        occurrences.join(pin_for_join(prefixes), "shingle")
        .filter(long_enough & in_bounds)
        .select("row_key", start.alias("start"), "size", "window")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return verified hits with their window's ``words``, retokenizing only candidate documents."""
    candidates_by_doc = candidates.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "size", "window")).alias("places")
    )

    def extract_passages(words: Column) -> Column:
        return F.transform(
            "places",
            lambda span: span.withField(
                "passage", F.slice(words, span.start + 1, span["size"])
            ),
        )

    window_shingles, passage_shingles = (
        _word_ngrams(F.col(name), rule.shingle_words) for name in ("words", "passage")
    )
    n_matches = F.size(
        F.array_remove(
            F.zip_with(window_shingles, passage_shingles, lambda a, b: a == b), False
        )
    )
    return (
        docs.select(row_key(), "text")
        .join(pin_for_join(candidates_by_doc, F.size("places")), "row_key")
        .select("row_key", "places", _words(F.col("text")).alias("all_words"))
        .select(
            "row_key",
            F.size("all_words").alias("n_words"),
            let(F.col("all_words"), extract_passages).alias("passages"),
        )
        .select("row_key", "n_words", F.inline_outer("passages"))
        .join(windows, "window")
        .filter(n_matches >= _min_shingle_matches(F.size(window_shingles), rule))
        .select("row_key", "n_words", "start", "size", "words")
    )


def _spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans for each document."""
    doc_window = Window.partitionBy("row_key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("stop", F.col("start") + F.col("size"))
        .withColumn("opens", F.when(F.col("start") <= prev_max_stop, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy("row_key", "n_words", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("row_key", "n_words")
        .agg(
            F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        )
    )
