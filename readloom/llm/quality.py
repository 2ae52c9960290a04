"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Each rule checks one signal against a threshold set a number of steps beyond the stratum's median.
That number, the *tolerance*, is calibrated per stratum using "Learn then Test" (Angelopoulos et
al., 2021). On a labelled holdout set, an exact binomial test checks whether each tolerance rejects
too many good documents. Tolerances are tested in a fixed sequence, most lenient first, with a
Bonferroni correction across strata. At the given confidence, all passing tolerances in all strata
therefore satisfy the bound simultaneously, and any of them can be selected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions.frames import attach, top_k
from readloom.llm.arrays import (
    TokenizedTexts,
    is_whitespace,
    to_byte_buffer,
    split_words,
    to_struct_array,
    segment_sums,
    make_text_udf,
)
from readloom.llm.frames import in_fold, pin_for_join
from readloom.sources.scratch import materialize, materialize_with_metrics

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_TOLERANCE = 100

# Labelled documents in this fold contribute to the baseline medians, so they are not held out.
REFERENCE_FOLD = (8, 0)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]


class Rule(NamedTuple):
    """A threshold on the ratio of two counts. A negative ``step`` makes it a lower bound."""

    name: str
    count: str
    per: str
    step: float

    def in_steps(self) -> Column:
        """Return the ratio quantized to an integer number of steps."""
        ratio = F.col(self.count) / F.greatest(self.per, F.lit(1))
        return F.least(F.ceil(ratio / self.step), F.lit(10 * MAX_TOLERANCE))


RULES = (
    Rule("symbols", "n_symbols", "word_chars", 0.005),
    Rule("capitals", "n_capitals", "word_chars", 0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.04),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.02),
    Rule("long_words", "word_chars", "n_words", 0.5),
    Rule("short_words", "word_chars", "n_words", -0.2),
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for a text. All counts are 0 for null or empty text.

    Words are split on whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any 5-gram that occurs more than once in the text.
    """
    return make_text_udf(
        _compute_text_stats, ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
    )(text)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return doc_id, ``COUNT_COLUMNS``, base_failed, kept, excess, worst_rule and tolerance per row.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. Other
    texts are kept unless their ``excess``, in steps of the worst rule, exceeds the stratum's tolerance.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1, and should be a random sample. Labelled
    documents outside ``REFERENCE_FOLD`` form the holdout set, and baseline medians come from all
    other documents, so a fully labelled corpus also works. Null labels and ids are treated as
    unlabelled. Duplicate ids count as one observation, which is good if any label is good and takes
    the maximum excess of its texts. Null is a separate stratum. A stratum with too few labels to
    guarantee the bound gets a null tolerance and only the base rules. Empty input gives empty output.
    """
    stratum = F.struct(*strata) if strata else F.lit(0)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    labels = labels.filter(~in_fold(*REFERENCE_FOLD))
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("quality").cast("boolean")).alias("good")
    )
    doc_stats = (
        docs.select(
            "doc_id", stratum.alias("stratum"), text_counts("text").alias("counts")
        )
        .select("doc_id", "stratum", "counts.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )
    doc_stats = materialize(attach(doc_stats, doc_labels, "doc_id", "left"))
    # Signals are integers in a fixed range, so the exact median needs little memory.
    medians = (
        doc_stats.filter(F.col("good").isNull() & ~F.col("base_failed"))
        .groupBy("stratum")
        .agg(*(F.floor(F.median(rule.in_steps())).alias(rule.name) for rule in RULES))
    )
    excesses = [
        F.struct(
            (rule.in_steps() - F.col(rule.name)).alias("excess"),
            F.lit(rule.name).alias("rule"),
        )
        for rule in RULES
    ]
    worst = F.when(F.col(RULES[0].name).isNotNull(), F.greatest(*excesses))
    scored = doc_stats.join(pin_for_join(medians), "stratum", "left").withColumns(
        {"excess": worst["excess"], "worst_rule": worst["rule"]}
    )
    holdout = (
        scored.filter(F.col("good").isNotNull() & ~F.col("base_failed"))
        .groupBy("stratum", "doc_id", "good")
        .agg(F.max("excess").alias("excess"))
    )
    tolerances = calibrate_tolerances(holdout, max_false_rejection, confidence)
    within_tolerance = F.coalesce(F.col("excess") <= F.col("tolerance"), F.lit(True))
    return scored.join(pin_for_join(tolerances), "stratum", "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & within_tolerance).alias("kept"),
        "excess",
        "worst_rule",
        "tolerance",
    )


def calibrate_tolerances(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Select, per ``stratum``, the passing ``tolerance`` with the fewest holdout misclassifications.

    ``holdout`` has the columns ``stratum``, ``good`` (the boolean label) and ``excess``. The result
    also includes ``n_good``, ``good_rejected`` and ``bad_rejected``. Ties go to the most lenient
    tolerance. Strata in which no tolerance passes the binomial test are omitted.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    is_good = F.col("good")
    histogram = (
        holdout.filter(F.col("excess").isNotNull())
        .groupBy("stratum", F.least("excess", F.lit(MAX_TOLERANCE + 1)).alias("excess"))
        .agg(F.count_if(is_good).alias("n_good"), F.count_if(~is_good).alias("n_bad"))
    )
    rejected = (F.col("excess") > F.col("tolerance")).cast("int")
    candidates, n_strata = materialize_with_metrics(
        histogram.withColumn(
            "tolerance", F.explode(F.sequence(F.lit(1), F.lit(MAX_TOLERANCE)))
        )
        .groupBy("stratum", "tolerance")
        .agg(
            F.sum("n_good").alias("n_good"),
            F.sum(F.col("n_good") * rejected).alias("good_rejected"),
            F.sum(F.col("n_bad") * rejected).alias("bad_rejected"),
        ),
        F.count_if(F.col("tolerance") == 1),
    )
    alpha = (1 - confidence) / max(n_strata, 1)

    def get_rejection_limits(sizes: pa.Array) -> pa.Array:
        limits = {
            n: max_allowed_failures(n, max_false_rejection, alpha)
            for n in set(sizes.to_pylist())
        }
        return pa.array([limits[n] for n in sizes.to_pylist()], pa.int64())

    passes = F.col("good_rejected") <= F.arrow_udf(get_rejection_limits, "long")(
        "n_good"
    )
    cumulative_window = Window.partitionBy("stratum").orderBy(F.desc("tolerance"))
    tested = candidates.withColumn("passes", passes)
    validated = tested.withColumn("valid", F.min("passes").over(cumulative_window))
    order = [F.col("good_rejected") - F.col("bad_rejected"), F.desc("tolerance")]
    return top_k(validated.filter("valid"), "stratum", order, 1).select(
        *candidates.columns
    )


def max_allowed_failures(trials: int, rate: float, alpha: float) -> int:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none."""
    # Probabilities more than 40 standard deviations from the mean underflow a double.
    margin = 40 * math.sqrt(trials * rate) + 40
    min_k = max(0, int(trials * rate - margin))
    max_k = min(trials, int(trials * rate + margin))
    cdf = 0.0
    for k in range(min_k, max_k + 1):
        log_comb = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        cdf += math.exp(
            log_comb + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        )
        if cdf > alpha:
            return k - 1
    return max_k


def _compute_text_stats(texts: pa.Array) -> pa.StructArray:
    data, bounds = to_byte_buffer(texts)
    sizes, words = np.diff(bounds), split_words(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    n_lines, n_distinct = _count_lines(texts)
    return to_struct_array(
        n_words=words.counts,
        # Count code points by skipping UTF-8 continuation bytes (10xxxxxx).
        word_chars=segment_sums(~is_whitespace(data) & (data & 0xC0 != 0x80), sizes),
        n_symbols=segment_sums(is_symbol[data], sizes),
        n_dup_lines=n_lines - n_distinct,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_capitals=segment_sums((data >= ord("A")) & (data <= ord("Z")), sizes),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    rows = pc.list_parent_indices(split).filter(non_blank).to_numpy()
    distinct = np.unique(rows << 32 | _factorize(lines.filter(non_blank))) >> 32
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    rows = words.owners
    n_windows = max(0, len(words.ids) - REPEAT_WINDOW + 1)
    # Factorize after each added word to keep n-gram codes exact; hashing could collide.
    starts = np.flatnonzero(rows[:n_windows] == rows[len(rows) - n_windows :])
    codes = rows[starts]
    for offset in range(REPEAT_WINDOW):
        codes = _factorize(pa.array(codes << 32 | words.ids[starts + offset]))
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
    covered = np.zeros(len(rows), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(covered, words.counts)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
