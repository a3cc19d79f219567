"""Format conversations as training text with a loss mask, using only native Spark expressions.

A message consists of ``<|im_start|>role``, a newline, its text and ``<|im_end|>``. Consecutive
turns with the same role are merged into one message, separated by ``<|im_sep|>``. Roles and texts
are escaped by inserting a backslash after any ``<`` followed by zero or more backslashes and a
``|``. This prevents marker injection and lets every turn be parsed back.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    format_string,
    inline,
    isnull,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from reachwise.errors import require_at_least
from reachwise.frames import null_safe_join, prepare_lookup_table
from reachwise.llm.expressions import bind_once
from reachwise.operators.ranking import number_rows

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

_LINE_BREAK_IN_ROLE = "<|im_break|>"
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    turns_df: DataFrame,
    target_role: str = "assistant",
    learn_end_marker: bool = False,
    turns_per_part: int = 512,
) -> DataFrame:
    """Apply the chat template to each conversation's ``(conv_id, turn, role, text)`` rows.

    A conversation with more than ``turns_per_part`` rows is split into well-formed parts, which
    bounds the rows a task collects at once. Null roles and texts are treated as empty strings. Rows
    are ordered by turn with nulls last, and ties are broken by role and text. Duplicate rows are
    kept, rows with a null ``conv_id`` form one conversation, and other columns are ignored.

    Returns:
        ``conv_id``, ``part`` (0-based), ``n_parts``, ``text`` and ``loss_spans``: the ``start``
        (0-based) and ``length``, in code points, of each text from ``target_role``. With
        ``learn_end_marker``, a span also covers the marker that closes its text.
    """
    require_at_least(1, turns_per_part=turns_per_part)
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn = struct(isnull("turn").alias("unnumbered"), "turn", role, text)
    parts_df = (
        _split_into_parts(
            turns_df.select("conv_id", turn.alias("turn")), turns_per_part
        )
        .groupBy("conv_id", "part", "n_parts")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )

    def render(segments: Column) -> Column:
        turn_texts = transform(
            segments, lambda s: concat(s.head, s.body, s.marker, s.tail)
        )
        spans = _loss_spans(segments, target_role, learn_end_marker)
        return struct(
            array_join(turn_texts, "").alias("text"), spans.alias("loss_spans")
        )

    rendered = bind_once(
        _build_segments(_merge_turns_into_messages(col("turns"))), render
    )
    return parts_df.select("conv_id", "part", "n_parts", inline(array(rendered)))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        header = substring_index(message, "\n", 1)
        role = unescape(replace(header, lit(_LINE_BREAK_IN_ROLE), lit("\n")))
        body = substr(substring_index(message, END, 1), F.length(header) + 2)
        return transform(
            split(body, re.escape(SEPARATOR)),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = array_remove(split(formatted, re.escape(START)), "")
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""
    span_texts = transform(
        loss_spans, lambda s: substr(formatted, s["start"] + 1, s["length"])
    )
    return array_join(transform(span_texts, unescape), "")


def escape_markers(text: Column) -> Column:
    """Escape any sequence that could be parsed as the start of a template marker."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape_markers`."""
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _split_into_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only oversized conversations need distributed row numbering."""
    counts_df = df.groupBy("conv_id").agg(ceil(count("*") / max_turns).alias("n_parts"))
    oversized_df = prepare_lookup_table(counts_df.where(col("n_parts") > 1))
    defaults = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if oversized_df.isEmpty():
        return df.withColumns(defaults)
    numbered_df = number_rows(
        null_safe_join(df, oversized_df, ["conv_id"]), ["turn"], ["conv_id"]
    )
    split_df = numbered_df.withColumn(
        "part", floor((col("place") - 1) / max_turns)
    ).drop("place")
    return (
        null_safe_join(df, oversized_df, ["conv_id"], "anti")
        .withColumns(defaults)
        .unionByName(split_df)
    )


def _merge_turns_into_messages(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages. ``turns`` must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        is_same_role = last.role.eqNullSafe(turn.role)
        texts = array_append(
            when(is_same_role, last.texts).otherwise(array()), turn.text
        )
        completed = F.slice(messages, 1, size(messages) - is_same_role.cast("int"))
        return array_append(
            completed, struct(turn.role.alias("role"), texts.alias("texts"))
        )

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _build_segments(messages: Column) -> Column:
    """Build one segment per turn, with its escaped ``body`` and the surrounding template text."""

    def build_segment(message: Column, text: Column, index: Column) -> Column:
        role = replace(
            escape_markers(message.role), lit("\n"), lit(_LINE_BREAK_IN_ROLE)
        )
        is_last = index == size(message.texts) - 1
        return struct(
            message.role.alias("role"),
            when(index == 0, format_string(f"{START}%s\n", role))
            .otherwise("")
            .alias("head"),
            escape_markers(text).alias("body"),
            when(is_last, END).otherwise(SEPARATOR).alias("marker"),
            when(is_last, "\n").otherwise("").alias("tail"),
        )

    def build_message_segments(message: Column) -> Column:
        return transform(
            message.texts, lambda text, index: build_segment(message, text, index)
        )

    return flatten(transform(messages, build_message_segments))


def _loss_spans(segments: Column, target_role: str, with_marker: bool) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("written"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc.written + F.length(segment.head)
        length = F.length(segment.body)
        full_length = length + F.length(segment.marker)
        span = struct(
            start.alias("start"),
            (full_length if with_marker else length).alias("length"),
        )
        spans = when(segment.role == target_role, array_append(acc.spans, span))
        return make_state(
            start + full_length + F.length(segment.tail), spans.otherwise(acc.spans)
        )

    return aggregate(
        segments, make_state(lit(0), array().cast(_SPANS_TYPE)), add_segment
    ).spans
