"""Tests for formatting and parsing conversations. All turns defined here are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from frostbay.llm import queries
from frostbay.llm.chat import (
    audit_conversations,
    format_conversations,
    parse_turns,
    extract_trained_texts,
)
from frostbay.llm.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    sample_rows,
    run_reference_sql,
)

TURNS_SCHEMA = SCHEMAS["conversations"]
AUDIT_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def audit(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [(1, 3, "assistant", "é😀"), (1, 0, "user", "a")]
    rows += [(1, 4, "assistant", "c"), (1, 1, "user", "b")]
    [row] = format_conversations(make_df(spark, TURNS_SCHEMA, rows)).collect()
    assert row.formatted == (
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\né😀<|im_sep|>c<|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["é😀", "c"]


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    fragments = [
        *"<|\\>\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<|nl|>",
        "$1",
    ]
    rng = random.Random(5)

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    conversations = {
        n: [
            (
                rng.choice(["assistant", "user", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(6)
        ]
        for n in range(300)
    }
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    text = col("formatted")
    spans = col("loss_spans")
    parsed_df = format_conversations(make_df(spark, TURNS_SCHEMA, rows)).select(
        "conv_id", parse_turns(text), extract_trained_texts(text, spans)
    )
    assert {n: (turns, loss_texts) for n, turns, loss_texts in parsed_df.collect()} == {
        n: (turns, [text for role, text in turns if role == "assistant"])
        for n, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text("long", 200_000) + "<" + "\\" * 50_000 + "|"
    rows = [
        (1, None, "user", "late"),
        (1, 5, "assistant", "z"),
        (1, 5, "assistant", "y"),
    ]
    rows += [
        (1, 5, "assistant", "z"),
        (1, -2, None, None),
        (2, 0, "assistant", long_text),
    ]
    rows += [(None, 0, "user", "lost"), (None, 1, "assistant", None)]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"part": lit(1), "formatted": lit(2)}
    )
    expected_turns = [
        ("", ""),
        ("assistant", "y"),
        ("assistant", "z"),
        ("assistant", "z"),
        ("user", "late"),
    ]
    assert rows_of(
        audit_conversations(format_conversations(turns_df)), *AUDIT_COLUMNS
    ) == sort_rows(
        [
            audit(1, expected_turns),
            audit(2, [("assistant", long_text)]),
            audit(None, [("user", "lost")]),
            audit(None, [("assistant", "")]),
        ]
    )
    assert audit_conversations(format_conversations(turns_df.limit(0))).collect() == []


def test_long_conversation_is_split_into_parts(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(5000)]
    parts_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, [(7, n, *turn) for n, turn in enumerate(turns)])
    )
    assert rows_of(parts_df, "part") == [(n,) for n in range(5)]
    assert rows_of(audit_conversations(parts_df), *AUDIT_COLUMNS) == [audit(7, turns)]


@pytest.mark.parametrize(
    "turns_per_part, first, step", [(1, 0, 1), (3, 1023, 2000), (99, 1022, 1)]
)
def test_formatted_text_is_independent_of_turn_numbering_and_part_size(
    spark, turns_per_part, first, step
):
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "assistant",
        "",
        "user",
        "user",
        "a\nb",
    ]
    conversations = {
        n: [(role, f"<|{i}" * (i % 3)) for i, role in enumerate(roles[:n])]
        for n in (3, 9)
    }

    def build_formatted_df(first: int, step: int, part_size: int) -> DataFrame:
        rows = [
            (n, first + step * i, *turn)
            for n in conversations
            for i, turn in enumerate(conversations[n])
        ]
        return format_conversations(
            make_df(spark, TURNS_SCHEMA, rows), turns_per_part=part_size
        )

    parts_df = build_formatted_df(first, step, turns_per_part)
    unsplit_df = build_formatted_df(0, 1, 1024)
    by_conversation = groupby(
        rows_of(parts_df, "conv_id", "part", "formatted"), lambda row: row[0]
    )
    concatenated = [(n, "".join(row[2] for row in rows)) for n, rows in by_conversation]
    assert concatenated == rows_of(unsplit_df, "conv_id", "formatted")
    assert rows_of(
        audit_conversations(parts_df), *AUDIT_COLUMNS, "formatted_chars"
    ) == [(*audit(n, conversations[n]), len(text)) for n, text in concatenated]


def test_rows_with_same_turn_number_are_split_into_parts(spark):
    parts_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, [(1, None, "user", "again")] * 3000)
    )
    assert rows_of(parts_df, "part", "continued_role") == [
        (0, None),
        (1, "user"),
        (2, "user"),
    ]


def test_sample_table_matches_reference_sql(spark, sample_dir):
    audit_df = queries.formatted_conversations(spark, sample_dir)
    assert_same_rows(audit_df, run_reference_sql(sample_dir, "formatted_conversations"))


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    rows = sorted(
        sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    formatted_df = format_conversations(read_table(spark, sample_dir, "conversations"))
    assert rows_of(audit_conversations(formatted_df), *AUDIT_COLUMNS) == [
        audit(n, [row[2:] for row in turns])
        for n, turns in groupby(rows, lambda row: row[0])
    ]
    assert re.findall("Python|Arrow|Exchange", get_physical_plan(formatted_df)) == [
        "Exchange"
    ]
