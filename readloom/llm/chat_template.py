"""Chat template rendering and parsing for training text, using only DataFrame operations.

    <s>[SYS]Be brief.[/SYS][INST]Hello![/INST][REPLY]Hi.</s>[ROLE]tool[TEXT]42[/ROLE]

A control string inside a text or role is escaped by inserting a backslash after its first character,
even if it already has backslashes there. Nothing else changes, so removing one backslash restores
the original text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions.arguments import require_positive
from readloom.functions.columns import int_div
from readloom.llm.frames import let

BEGIN = "<s>"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

# Opening and closing turn markers for each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Other roles are written by name, with an opening marker, role/text separator and closing marker.
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

_OPENING_MARKERS = [
    markers[0] for markers in (*ROLE_MARKERS.values(), FALLBACK_ROLE_MARKERS)
]
_CLOSING_MARKERS = [
    markers[-1] for markers in (*ROLE_MARKERS.values(), FALLBACK_ROLE_MARKERS)
]
CONTROL_STRINGS = [
    BEGIN,
    *_OPENING_MARKERS,
    FALLBACK_ROLE_MARKERS[1],
    *_CLOSING_MARKERS,
]


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return F.regexp_replace(text, _control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Restore the original text. The inverse of ``escape``."""
    return F.regexp_replace(text, _control_pattern(r"\\"), "$1")


def format_conversations(
    paths_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render each branch from ``select_best_paths`` as training text.

    Output columns: tree_id, branch, part, branch_score, formatted, loss_spans.

    A conversation produces one row with ``part`` 0 unless it exceeds ``turns_per_part`` turns.
    Longer ones are split into parts that are rendered in parallel and concatenate to the full text.

    ``loss_spans`` is the part's loss mask and covers exactly the assistant texts. Each span has a
    0-based ``start`` and a ``length`` in code points, plus ``byte_start`` and ``byte_length`` in
    UTF-8 bytes. A null role or text is rendered as empty, and empty input produces empty output.
    """
    require_positive(turns_per_part=turns_per_part)
    part_keys = ["tree_id", "branch", "part"]
    bos = F.when(F.col("part") == 0, BEGIN).otherwise("")
    turn_window = Window.partitionBy(*part_keys).orderBy("position")
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_len = F.char_length(bos) + len(ROLE_MARKERS[TRAINED_ROLE][0])
    markers_len = len("".join(ROLE_MARKERS[TRAINED_ROLE]))
    char_len = F.char_length("rendered")
    byte_len = F.octet_length("rendered")
    span = F.struct(
        (
            F.coalesce(F.sum(char_len).over(preceding_window), F.lit(0)) + prefix_len
        ).alias("start"),
        (char_len - markers_len).alias("length"),
        (
            F.coalesce(F.sum(byte_len).over(preceding_window), F.lit(0)) + prefix_len
        ).alias("byte_start"),
        (byte_len - markers_len).alias("byte_length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "rendered")))
    return (
        render_turns(paths_df)
        .withColumn("part", int_div(F.col("position"), turns_per_part))
        .withColumn("span", F.when(F.col("role") == TRAINED_ROLE, span))
        .groupBy(*part_keys, "branch_score")
        .agg(
            F.concat(bos, F.array_join(sorted_turns["rendered"], "")).alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def render_turns(turns_df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``rendered`` column: the escaped text wrapped in role markers."""
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    prefix = F.concat(
        F.lit(FALLBACK_ROLE_MARKERS[0]), role, F.lit(FALLBACK_ROLE_MARKERS[1])
    )
    suffix = F.lit(FALLBACK_ROLE_MARKERS[2])
    for role_name, markers in ROLE_MARKERS.items():
        prefix = F.when(F.col("role") == role_name, markers[0]).otherwise(prefix)
        suffix = F.when(F.col("role") == role_name, markers[1]).otherwise(suffix)
    return turns_df.withColumn("rendered", F.concat(prefix, text, suffix)).drop("text")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation or part into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        fallback_body = F.substr(turn, F.lit(len(FALLBACK_ROLE_MARKERS[0]) + 1))
        parts = F.split(fallback_body, re.escape(FALLBACK_ROLE_MARKERS[1]), 2)
        role = unescape(F.get(parts, 0))
        text = F.get(parts, 1)
        for role_name, (prefix, _) in ROLE_MARKERS.items():
            role = F.when(turn.startswith(prefix), role_name).otherwise(role)
            body = F.substr(turn, F.lit(len(prefix) + 1))
            text = F.when(turn.startswith(prefix), body).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    delimiter_pattern = "|".join(map(re.escape, [BEGIN, *_CLOSING_MARKERS]))
    return F.transform(
        F.array_remove(F.split(formatted, delimiter_pattern), ""), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each span of a loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape(
                F.substr(text_bytes, span.byte_start + 1, span.byte_length).cast(
                    "string"
                )
            ),
        )

    return let(formatted.cast("binary"), extract_spans)


def _control_pattern(escape_pattern: str) -> str:
    """Build a regex that captures a control string's first character and consumes ``escape_pattern``.

    A lookahead matches any further backslashes and the rest of the control string.
    """
    first_chars = "".join(sorted({re.escape(marker[0]) for marker in CONTROL_STRINGS}))
    suffixes = "|".join(re.escape(marker[1:]) for marker in CONTROL_STRINGS)
    return rf"([{first_chars}]){escape_pattern}(?=\\*+(?:{suffixes}))"
