r"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into one message, delimited by a separator token:

    <|im_start|>user\nfirst<|im_sep|>second<|im_end|>\n<|im_start|>assistant\nreply<|im_end|>\n

Every special token begins with `<|`. Texts and roles are escaped by inserting a backslash between
`<` and `|`, on top of any already there, so content cannot inject a turn and escaping is lossless.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from frostbay.llm.digests import compute_ordered_digests
from frostbay.llm.relations import bind_once, text_or_empty
from frostbay.llm.turns import split_by_length, with_turn_positions_distributed
from frostbay.operators.reshape import union_all
from frostbay.workspace import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Encodes a newline inside a role, where a literal newline would terminate the header.
ROLE_BREAK = "<|nl|>"

_EMPTY_MESSAGES_SQL = (
    "CAST(array() AS array<struct<role: string, texts: array<string>>>)"
)
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, length: int>>)"


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format each conversation as `conv_id`, `formatted` and `loss_spans`, in one or more parts.

    The spans use zero-based code point offsets and cover exactly the texts of the trained roles.
    To bound row size, a conversation is split into rows of at most `turns_per_part` turns, with a
    zero-based `part` out of `n_parts`. Concatenating the parts in order gives the unsplit text.
    If a part continues the previous part's last message, `continued_role` holds its role.

    Turns are ordered by `turn`, nulls last, then by role and text. A null role or text is treated
    as empty, and duplicate rows are kept. Each row with a null `conv_id` is its own conversation.
    Other columns are ignored.
    """
    content_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    turn = struct(isnull("turn").alias("is_last"), "turn", *content_cols)
    short_df, long_df = split_by_length(
        turns.select("conv_id", turn.alias("turn")), turns_per_part
    )
    grouped_df = (
        short_df.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(_collect_sorted_turns())
    )
    null_id_df = short_df.where("conv_id IS NULL").select(
        "conv_id", array("turn").alias("turns")
    )
    single_part_df = grouped_df.union(null_id_df).selectExpr(
        "*",
        "0L AS part",
        "1L AS n_parts",
        *[f"string(NULL) AS {name}" for name in ("before", "after")],
    )
    parts = (
        [single_part_df]
        if long_df is None
        else [single_part_df, _split_conversations(long_df, turns_per_part)]
    )
    return union_all(_format_parts(df, trained_roles) for df in parts)


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse a formatted conversation or part back into an array of `role` and `text` structs."""

    def message_to_turns(message: Column) -> Column:
        return bind_once(
            split(message, "\n", 2), lambda fields: _parse_message(fields[0], fields[1])
        )

    if continued_role is not None:
        body = substr(formatted, lit(len(SEPARATOR) + 1))
        formatted = coalesce(concat(_format_header(continued_role), body), formatted)
    message_pattern = lit(rf"(?s){re.escape(START)}(.*?)(?:{re.escape(END)}|\z)")
    return flatten(
        transform(regexp_extract_all(formatted, message_pattern, 1), message_to_turns)
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask."""
    return transform(
        loss_spans,
        lambda span: _unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and content digests for each.

    The parts of a long conversation are parsed independently and hashed incrementally in order.
    """
    formatted = col("formatted")
    trained_text = col("loss_sha256")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed_df = parts.withColumns(
        {
            "turns": parse_turns(formatted, col("continued_role")),
            "loss_sha256": array_join(
                extract_trained_texts(formatted, col("loss_spans")), ""
            ),
        }
    ).withColumn("turns_sha256", array_join(lines, ""))
    counts = {
        "n_turns": size("turns").cast("long"),
        "loss_chars": F.length(trained_text).cast("long"),
        "formatted_chars": F.length(formatted).cast("long"),
    }
    digest_cols = ("turns_sha256", "loss_sha256")
    single_part_df = parsed_df.where("n_parts = 1").withColumns(
        counts | {c: sha2(c, 256) for c in digest_cols}
    )
    audits = [single_part_df]
    if not parts.where("n_parts > 1").isEmpty():
        multipart_df = materialize(parsed_df.where("n_parts > 1"))
        totals = multipart_df.groupBy("conv_id").agg(
            *[F.sum(expr).alias(name) for name, expr in counts.items()]
        )
        audits.append(
            totals.join(
                compute_ordered_digests(multipart_df, "conv_id", "part", *digest_cols),
                "conv_id",
            )
        )
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    return union_all(audit.select(*columns) for audit in audits)


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("turn")).alias("turns")


def _split_conversations(turns: DataFrame, part_size: int) -> DataFrame:
    """Split long conversations by turn position, adding the roles `before` and `after` each part."""
    ranked_df = with_turn_positions_distributed(turns, ["turn"]).selectExpr(
        "*",
        f"(place - 1) DIV {part_size} AS part",
        f"(n_turns - 1) DIV {part_size} + 1 AS n_parts",
    )
    keys = ("conv_id", "n_parts")
    last_turns = ranked_df.where(f"place % {part_size} = 0 AND place < n_turns")
    first_turns = ranked_df.where(f"(place - 1) % {part_size} = 0 AND place > 1")
    adjacent_roles = [
        last_turns.selectExpr(*keys, "part + 1 AS part", "turn.role AS before"),
        first_turns.selectExpr(*keys, "part - 1 AS part", "turn.role AS after"),
    ]
    parts = union_all([ranked_df, *adjacent_roles]).groupBy(*keys, "part")
    return parts.agg(
        _collect_sorted_turns(),
        *[F.max(name).alias(name) for name in ("before", "after")],
    )


def _format_parts(parts: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    continued_role = F.expr("if(before = turns[0].role, before, NULL)")
    continues_in_next_part = F.expr("after <=> element_at(turns, -1).role")

    def build_segments(message: Column, index: Column) -> Column:
        is_continued = (index == 0) & isnotnull("continued_role")
        is_unfinished = (index == size("messages") - 1) & continues_in_next_part
        return _pieces(message, trained_roles, is_continued, is_unfinished)

    return (
        parts.withColumn("continued_role", continued_role)
        .withColumn(
            "messages", aggregate("turns", F.expr(_EMPTY_MESSAGES_SQL), _merge_turn)
        )
        .withColumn("pieces", flatten(transform("messages", build_segments)))
        .select(
            "conv_id",
            "part",
            "n_parts",
            "continued_role",
            array_join("pieces.text", "").alias("formatted"),
            _compute_loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def _format_header(role: Column) -> Column:
    escaped_role = replace(_escape(role), lit("\n"), lit(ROLE_BREAK))
    return concat(lit(START), escaped_role, lit("\n"))


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _merge_turn(messages: Column, turn: Column) -> Column:
    """Append a turn to the last message if the roles match; otherwise start a new message."""
    last_message = try_element_at(messages, lit(-1))
    is_same_role = last_message["role"].eqNullSafe(turn["role"])
    texts = when(is_same_role, array_append(last_message["texts"], turn["text"]))
    message = struct(
        turn["role"].alias("role"), texts.otherwise(array(turn["text"])).alias("texts")
    )
    return array_append(
        F.slice(messages, 1, size(messages) - is_same_role.cast("int")), message
    )


def _pieces(
    message: Column,
    trained_roles: Sequence[str],
    is_continued: Column,
    is_unfinished: Column,
) -> Column:
    """Return a message's markup and text segments in order, each with an `is_trained` flag."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("is_trained"))

    header = when(is_continued, SEPARATOR).otherwise(_format_header(message["role"]))
    body = transform(
        message["texts"],
        lambda text, index: array(
            make_segment(when(index == 0, header).otherwise(SEPARATOR)),
            make_segment(_escape(text), message["role"].isin(list(trained_roles))),
        ),
    )
    return array_append(
        flatten(body), make_segment(when(is_unfinished, "").otherwise(END))
    )


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = struct(acc["chars"].alias("start"), length.alias("length"))
        spans = when(segment["is_trained"], array_append(acc["spans"], span))
        return struct(
            (acc["chars"] + length).alias("chars"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    initial = struct(lit(0).alias("chars"), F.expr(_EMPTY_SPANS_SQL).alias("spans"))
    return aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])


def _parse_message(header: Column, body: Column) -> Column:
    role = _unescape(replace(header, lit(ROLE_BREAK), lit("\n")))
    return transform(
        split(body, re.escape(SEPARATOR)),
        lambda text: struct(role.alias("role"), _unescape(text).alias("text")),
    )
