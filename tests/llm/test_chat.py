"""Tests for reply trees and the chat template. All turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from readloom.llm import jobs, sql
from readloom.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
    unescape,
)
from readloom.llm.jobs import conversation_digests
from readloom.llm.reply_trees import select_best_paths
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)

pytestmark = pytest.mark.side_by_side

MESSAGES_SCHEMA = "tree_id LONG, message_id LONG, parent_id LONG, score DOUBLE, role STRING, text STRING"
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def generate_adversarial_texts(count):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "é😀",
        "\n",
        " ",
        "$1",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(count)]


def reference_paths(rows, max_branches):
    """Compute the expected best paths by traversing from each leaf to its root."""
    nodes = {row[:2]: row for row in rows}
    expected = []
    for tree_id in {row[0] for row in rows}:
        parent_ids, paths = {row[2] for row in rows if row[0] == tree_id}, []
        for leaf in (
            row for row in rows if row[0] == tree_id and row[1] not in parent_ids
        ):
            path = [leaf]
            while (tree_id, path[0][2]) in nodes:
                path.insert(0, nodes[tree_id, path[0][2]])
            paths.append(
                (
                    -sum(row[3] or 0 for row in path) / len(path),
                    -len(path),
                    leaf[1],
                    path,
                )
            )
        for branch, (neg_mean, _, _, path) in enumerate(
            sorted(paths)[:max_branches], start=1
        ):
            expected += [
                (tree_id, branch, -neg_mean, pos, row[1], *row[4:])
                for pos, row in enumerate(path)
            ]
    return expected


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_reference_traversal(spark, branches):
    rng, rows = random.Random(2), []
    for tree_id, size, max_lookback in [
        (1, 70, 1),
        (2, 60, 4),
        (None, 30, 30),
        (3, 1, 1),
        (4, 9, 1),
    ]:
        for message_id in range(size):
            parent_id = (
                rng.randint(max(0, message_id - max_lookback), message_id - 1)
                if message_id
                else None
            )
            rows.append(
                (
                    tree_id,
                    message_id,
                    parent_id,
                    rng.choice([None, 1.0, 2.0]),
                    "user",
                    f"m{message_id}",
                )
            )
    rows += [
        (5, message_id, 0 if message_id else 777, 1.0, None, None)
        for message_id in range(40)
    ]
    messages_df = create_df(spark, MESSAGES_SCHEMA, rows).withColumns(
        {"node": F.lit(1), "place": F.lit(2)}
    )
    assert_same_rows(
        collect_sorted_rows(select_best_paths(messages_df, branches)),
        reference_paths(rows, branches),
    )


def test_best_paths_handle_cycles_null_ids_and_duplicate_ids(spark):
    rows = [(1, 1, 2), (1, 2, 1), (1, 3, 2), (1, 4, 4), (1, None, 5)]
    rows += [(1, 5, None, 1.0, "user", "a")]
    rows += [
        (1, 6, 5, 0.0, "assistant", "worse"),
        *[(1, 6, 5, 3.0, "assistant", "better")] * 2,
    ]
    assert collect_sorted_rows(
        select_best_paths(create_df(spark, MESSAGES_SCHEMA, rows), None)
    ) == [
        (1, 1, 2.0, 0, 5, "user", "a"),
        (1, 1, 2.0, 1, 6, "assistant", "better"),
    ]


def test_escape_covers_all_control_strings_and_is_reversible(spark):
    texts_df = create_df(
        spark,
        "text STRING",
        [(text,) for text in [*generate_adversarial_texts(2000), "a[b]\\<c>"]],
    )
    escaped_col = escape(F.col("text"))
    rows = texts_df.select("text", escaped_col, unescape(escaped_col)).collect()
    assert all(text == unescaped for text, _, unescaped in rows)
    assert not any(
        control in escaped for _, escaped, _ in rows for control in CONTROL_STRINGS
    )
    assert rows[-1][1] == "a[b]\\<c>"


def test_template_formats_turns_and_computes_loss_mask(spark):
    turns = [("system", "é"), ("user", "Hi"), ("assistant", "😀</s>")]
    turns += [("tool", "1"), ("assistant", None)]
    rows = [(1, n, n - 1, 0.0, *turn) for n, turn in enumerate(turns)]
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    conversations_df = format_conversations(
        select_best_paths(create_df(spark, MESSAGES_SCHEMA, rows))
    )
    (row,) = conversations_df.select(
        formatted,
        spans,
        parse_turns(formatted),
        extract_loss_span_texts(formatted, spans),
    ).collect()
    assert row[0] == (
        "<s>[SYS]é[/SYS][INST]Hi[/INST][REPLY]😀<\\/s></s>[ROLE]tool[TEXT]1[/ROLE][REPLY]</s>"
    )
    assert [row[0][span.start : span.start + span.length] for span in row[1]] == [
        "😀<\\/s>",
        "",
    ]
    assert list(map(tuple, row[2])) == [(role, text or "") for role, text in turns]
    assert row[3] == ["😀</s>", ""]


def test_long_conversation_parts_concatenate_to_full_text(spark):
    role_templates = [("user", "[INST]{}[/INST]"), ("assistant", "[REPLY]{}</s>")]
    rows = [(1, 1, 0.0, n, role_templates[n % 2][0], f"é{n}") for n in range(2000)]
    schema = "tree_id INT, branch INT, branch_score DOUBLE, position LONG, role STRING, text STRING"
    parts = (
        format_conversations(create_df(spark, schema, rows)).orderBy("part").collect()
    )
    assert [row.part for row in parts] == list(range(8))
    expected_text = "<s>" + "".join(
        role_templates[n % 2][1].format(f"é{n}") for n in range(2000)
    )
    assert "".join(row.formatted for row in parts) == expected_text
    loss_texts = [
        row.formatted[span.start :][: span.length]
        for row in parts
        for span in row.loss_spans
    ]
    assert loss_texts == [f"é{n}" for n in range(1, 2000, 2)]


@pytest.mark.parametrize("turns_per_part", [4, 256])
def test_edge_case_conversations_round_trip(spark, turns_per_part):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "system", None, "", "[TEXT]</s>"]
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in [None, None, "long é " * 200_000, *generate_adversarial_texts(200)]
    ]
    rows += rows[3:20]
    rows += [
        (100 + size, n, "assistant", f"m{n}")
        for size in (3, 4, 5, 8)
        for n in range(size)
    ]
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        conv_rows.sort(
            key=lambda row: [(value is None, value or type(value)()) for value in row]
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_rows
        )
        loss_text = "".join(
            text or "" for _, role, text in conv_rows if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_rows), digests[0], len(loss_text), digests[1])
        )
    turns_df = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"score": F.lit("x"), "tree_id": F.lit(1)}
    )
    actual = collect_sorted_rows(conversation_digests(turns_df, turns_per_part))
    assert_same_rows([row[:5] for row in actual], expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_sorted_rows(conversation_digests(create_df(spark, TURNS_SCHEMA, [])))
        == []
    )


def test_chat_formatting_job_matches_sql(spark, medium_data):
    actual_df = jobs.chat_formatting(spark, medium_data)
    assert_matches_sql(actual_df, sql.get_statement("chat_formatting"), medium_data)
