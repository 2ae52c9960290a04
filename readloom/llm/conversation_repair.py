"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Fault detection and edit selection run on narrow rows that identify each text by 128 bits of its
SHA-256 hash. The full texts are joined back once, at the end.

Each conversation is split into *parts* of bounded length. Each task compresses its parts with a
shared grammar and solves them on that grammar; see ``repair_grammar``. For multi-part
conversations, the transfer matrices are multiplied in a tree reduction with bounded fan-in, and the
boundary states are propagated back down. The parts are then solved independently, with the same
result as solving the whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from readloom.algorithms.numbering import add_row_numbers
from readloom.functions.arguments import require_positive
from readloom.functions.columns import int_div
from readloom.functions.frames import attach
from readloom.llm.arrays import chunk_bounds
from readloom.llm.frames import WHITESPACE
from readloom.llm.repair_grammar import (
    START,
    EditCosts,
    TransferMatrix,
    find_min_cost_repair,
    product,
    find_boundary_states,
    steps,
    build_transfer_matrices,
    flatten_rope,
)
from readloom.sources.scratch import materialize, materialize_with_metrics

ROWS_PER_PART = 2048
FAULTS = ("blank", "duplicate", "truncated")

_LETTERS_PER_GRAMMAR = 1 << 18
_PART_KEYS = ["conversation", "part"]
_DEDUP_KEYS = ["conversation", "role", "text_key"]
_MATRIX_SCHEMA = "ARRAY<ARRAY<ARRAY<BIGINT>>>"


@dataclass(frozen=True)
class RepairResult:
    """Minimum-cost repairs for a set of conversations, returned by ``repair_conversations``."""

    texts: DataFrame
    rows: DataFrame
    parts: DataFrame

    def edits(self) -> DataFrame:
        """Return one row per ``edit``: K (keep), R (reassign role), D (delete) or I (insert).

        ``step`` orders the edits within a conversation. ``turn``, ``old_role`` and ``fault``
        describe the affected row, and ``role`` is null for deletions.
        """
        return self._steps().select(
            "conversation.conv_id", "step", "edit", "turn", "old_role", "fault", "role"
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, ascending ``step``, ``role`` and ``text``."""
        join_keys = ["conversation", "old_role", "text_key"]
        texts = self.texts.dropDuplicates(_DEDUP_KEYS).withColumnRenamed(
            "role", "old_role"
        )
        retained = (
            self._steps().filter(F.col("edit").isin("K", "R")).join(texts, join_keys)
        )
        inserted = (
            self._steps().filter(F.col("edit") == "I").withColumn("text", F.lit(""))
        )
        return retained.unionByName(inserted).select(
            "conversation.conv_id", "step", "role", "text"
        )

    def report(self) -> DataFrame:
        """Return the fault counts, repair ``cost`` and ``audit`` string for each ``conv_id``.

        ``gaps`` counts missing numbers between the lowest and highest turn, and ``illegal`` counts
        adjacent turns whose role initials are not su, ua or au. Each of ``FAULTS`` is also counted.
        ``audit`` is a single string with one letter per edit; use ``edits`` for huge conversations.
        """
        turn_span = F.max("turn").cast("decimal(20)") - F.min("turn") + 1
        fault_counts = self.rows.groupBy("conversation").agg(
            F.coalesce(turn_span - F.count_distinct("turn"), F.lit(0))
            .try_cast("long")
            .alias("gaps"),
            *(F.count_if(F.col("fault") == name).alias(name) for name in FAULTS),
        )
        summary = F.struct(
            "part", "letters", F.array_join("steps.edit", "").alias("audit")
        )
        repairs = self.parts.groupBy("conversation").agg(
            F.sum("cost").alias("cost"),
            F.sort_array(F.collect_list(summary)).alias("parts"),
        )
        letters = F.array_join("parts.letters", "")
        illegal_count = (
            F.char_length(letters) - 1 - F.regexp_count(letters, F.lit("(?=su|ua|au)."))
        )
        return fault_counts.join(repairs, "conversation").select(
            "conversation.conv_id",
            "gaps",
            *FAULTS,
            illegal_count.cast("long").alias("illegal"),
            "cost",
            F.array_join("parts.audit", "").alias("audit"),
        )

    def _steps(self) -> DataFrame:
        def with_row(step: Column) -> Column:
            return step.withField("row", F.get("rows", step["row"]))

        exploded_steps = F.posexplode(F.transform("steps", with_row)).alias(
            "place", "made"
        )
        unchanged_role = F.when(F.col("made.edit") == "K", F.col("made.row.role"))
        return self.parts.select(*_PART_KEYS, exploded_steps).select(
            "conversation",
            (F.shiftleft("part", 32) + F.col("place")).alias("step"),
            "made.edit",
            "made.row.turn",
            F.col("made.row.role").alias("old_role"),
            "made.row.text_key",
            "made.row.fault",
            F.coalesce("made.role", unchanged_role).alias("role"),
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), rows_per_part: int = ROWS_PER_PART
) -> RepairResult:
    """Find minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read from ``turns``. Each row gets the
    first fault that applies: *blank* if it contains only whitespace, *duplicate* if its role and
    text appeared earlier, or *truncated* if its last non-whitespace character is not in ``.!?``.
    Blank and duplicate rows must be deleted. Cost ties go to the first audit string in ASCII order.

    Rows are ordered by ``turn`` (nulls first), then by role and text hash. Null roles and texts are
    treated as empty, and null IDs form one conversation. Repeated rows count as duplicates. Texts
    are compared in full regardless of length, and empty input produces empty output.
    """
    require_positive(rows_per_part=rows_per_part, **costs._asdict())
    text = F.coalesce("text", F.lit(""))
    texts = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("text_key"),
    )
    rows = _find_faults(texts)
    parts, max_part = materialize_with_metrics(
        _split_into_parts(rows, rows_per_part), F.max("part")
    )
    if max_part:
        multipart = parts.join(
            parts.filter(F.col("part") == 1), "conversation", "left_semi"
        )
        matrices = multipart.select(
            *_PART_KEYS, _make_matrix_udf(costs)("symbols").alias("matrix")
        )
        parts = parts.join(
            _compute_boundary_states(matrices, max(rows_per_part, 2), costs),
            _PART_KEYS,
            "left",
        )
    solution = _make_solver_udf(costs)("symbols", *_boundary_state_columns(parts))
    solved = parts.select(*_PART_KEYS, "rows", "letters", solution.alias("solution"))
    solved = materialize(solved.select(*_PART_KEYS, "rows", "letters", "solution.*"))
    return RepairResult(texts.drop("turn"), rows, solved)


def _find_faults(texts: DataFrame) -> DataFrame:
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    # A unique ID distinguishes identical rows without shuffling them all to one task.
    row_id = F.monotonically_increasing_id()
    rows = materialize(
        texts.withColumns({"ending": last_char, "number": row_id}).drop("text")
    )
    first_occurrences = rows.groupBy(*_DEDUP_KEYS).agg(
        F.min(F.struct("turn", "number")).alias("first")
    )
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("number") != F.col("first.number"), "duplicate")
        .when(~F.col("ending").isin(*".!?"), "truncated")
    )
    return materialize(
        attach(rows, first_occurrences, _DEDUP_KEYS)
        .withColumn("fault", fault)
        .drop("ending", "first")
    )


def _split_into_parts(rows: DataFrame, rows_per_part: int) -> DataFrame:
    """Group ``rows`` into parts, encoding roles as ``letters`` and with faults as ``symbols``."""

    def encode_role(row: Column) -> Column:
        initial = F.left(row["role"], F.lit(1))
        return F.when(initial.isin(*"sua"), initial).otherwise("o")

    def encode_symbol(row: Column) -> Column:
        valid_symbol = F.when(row["fault"].isNull(), encode_role(row))
        return valid_symbol.when(
            row["fault"] == "truncated", F.upper(encode_role(row))
        ).otherwise("x")

    row = F.struct("position", "turn", "role", "text_key", "fault")
    return (
        add_row_numbers(
            rows, "conversation", ["turn", "role", "text_key", "number"], "position"
        )
        .groupBy(
            "conversation", int_div(F.col("position") - 1, rows_per_part).alias("part")
        )
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .withColumn("letters", F.array_join(F.transform("rows", encode_role), ""))
        .withColumn("symbols", F.array_join(F.transform("rows", encode_symbol), ""))
    )


def _compute_boundary_states(
    matrices: DataFrame, fan_in: int, costs: EditCosts
) -> DataFrame:
    """Compute the states ``before`` and ``after`` each part from its conversation's matrices."""

    def multiply_children(children: pa.Array) -> list:
        return [
            _serialize_matrix(
                reduce(product, map(_deserialize_matrix, siblings.as_py()))
            )
            for siblings in children
        ]

    def propagate_states(children: pa.Array, before: pa.Array, after: pa.Array) -> list:
        nodes = zip(children, before.to_pylist(), after.to_pylist())
        return [
            find_boundary_states(siblings.as_py(), *states, costs)
            for siblings, *states in nodes
        ]

    children = F.sort_array(F.collect_list(F.struct("part", "matrix")))["matrix"]
    nodes = matrices.groupBy(
        "conversation", int_div(F.col("part"), fan_in).alias("parent")
    )
    nodes = nodes.agg(children.alias("children")).withColumnRenamed("parent", "part")
    nodes, max_node = materialize_with_metrics(nodes, F.max("part"))
    if max_node:
        parent_matrices = nodes.select(
            *_PART_KEYS,
            _make_batch_udf(multiply_children, _MATRIX_SCHEMA)("children").alias(
                "matrix"
            ),
        )
        nodes = nodes.join(
            _compute_boundary_states(parent_matrices, fan_in, costs), _PART_KEYS
        )
    child_states = _make_batch_udf(
        propagate_states, "ARRAY<STRUCT<before: INT, after: INT>>"
    )("children", *_boundary_state_columns(nodes))
    return nodes.select(
        *_PART_KEYS, F.posexplode(child_states).alias("child", "states")
    ).select(
        "conversation",
        (F.col("part") * fan_in + F.col("child")).alias("part"),
        "states.*",
    )


def _boundary_state_columns(nodes: DataFrame) -> list[Column]:
    """Return the propagated boundary states. A node without them is a whole conversation."""
    if "before" not in nodes.columns:
        return [F.lit(START), F.lit(None).cast("int")]
    return [F.coalesce("before", F.lit(START)), F.col("after")]


def _make_matrix_udf(costs: EditCosts) -> Callable[..., Column]:
    def compute_matrices(symbols: pa.Array) -> list:
        matrices = []
        for bounds in chunk_bounds(symbols, _LETTERS_PER_GRAMMAR):
            sequences = symbols[bounds].to_pylist()
            matrices += map(
                _serialize_matrix,
                map(build_transfer_matrices(sequences, costs).get, sequences),
            )
        return matrices

    return _make_batch_udf(compute_matrices, _MATRIX_SCHEMA)


def _make_solver_udf(costs: EditCosts) -> Callable[..., Column]:
    def solve_chunk(sequences: list[str], *states: list) -> list:
        matrices = build_transfer_matrices(sequences, costs)

        @cache
        def solve_sequence(sequence: str, before: int, after: int | None) -> tuple:
            cost, rope = find_min_cost_repair(matrices[sequence], before, after, costs)
            return cost, list(steps(sequence, flatten_rope(rope), before))

        return list(map(solve_sequence, sequences, *states))

    def solve_batch(symbols: pa.Array, before: pa.Array, after: pa.Array) -> list:
        solutions = []
        for bounds in chunk_bounds(symbols, _LETTERS_PER_GRAMMAR):
            columns = [
                column[bounds].to_pylist() for column in (symbols, before, after)
            ]
            solutions += solve_chunk(*columns)
        return solutions

    step_schema = "STRUCT<edit: STRING, row: INT, role: STRING>"
    return _make_batch_udf(
        solve_batch, f"STRUCT<cost: BIGINT, steps: ARRAY<{step_schema}>>"
    )


def _make_batch_udf(
    batch_fn: Callable[..., list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes column batches and returns a result list."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(batch_fn(*columns), arrow_type)

    return F.arrow_udf(apply, return_type)


def _serialize_matrix(transfer: TransferMatrix) -> list:
    """Serialize a matrix without its ropes. The order within each row still breaks ties."""
    return [[[end, cost] for end, cost, _ in transitions] for transitions in transfer]


def _deserialize_matrix(matrix: list) -> TransferMatrix:
    return [[(end, cost, "") for end, cost in transitions] for transitions in matrix]
