"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into a *message*, which the default template renders as

    <|role|>user<|text|>first turn<|more|>second turn</s>

A control token inside a role or text is escaped by inserting a backslash after its first character, even if
backslashes are already there. Nothing else changes, so escaping is reversible and text cannot inject a marker.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tillguard.functions.expressions import with_columns, prevent_inlining
from tillguard.operators.ordered import number_rows
from tillguard.sources.scratch import broadcast_if_small, stage

_CHUNK_COLUMNS = ("conv_id", "piece", "is_cut")
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message markers, the tokenizer's other reserved control tokens, and the role to compute the loss on."""

    before_role: str = "<|role|>"
    before_text: str = "<|text|>"
    between_texts: str = "<|more|>"
    ending: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    learned_role: str = "assistant"

    def __post_init__(self):
        forbidden_chars = {token[:1] for token in self.controls} | {"\\"}
        for token in self.controls:
            if len(token) < 2 or token[0] == "\\" or forbidden_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} needs two characters, no backslash, and no control's start inside it"
                )
            if sum(other.startswith(token) for other in self.controls) > 1:
                raise ValueError(
                    f"{token!r} is the beginning of another control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.before_role,
            self.before_text,
            self.between_texts,
            self.ending,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_start, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_start + r"\\", "$1")

    @property
    def _control_start(self) -> str:
        """Regex matching the first character of a control token at any level of escaping."""
        first_chars = "".join(sorted({re.escape(token[0]) for token in self.controls}))
        suffix_pattern = "|".join(
            rf"(?<={re.escape(token[0])})\\*+{re.escape(token[1:])}"
            for token in self.controls
        )
        return f"([{first_chars}])(?={suffix_pattern})"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), piece_turns: int = 512
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as a formatted ``text`` with ``loss_spans``.

    Each conversation yields one row with ``piece`` 0. Conversations longer than ``piece_turns`` turns are split
    into chunks and flagged ``is_cut``, so no task has to hold a very long one in full. ``loss_spans`` gives the
    zero-based ``start`` and the ``length``, in code points, of each text from ``template.learned_role``.

    Texts are never truncated. Null roles and texts become empty strings, and null ids form one conversation.
    Null turn numbers sort first, and ties are broken by role and text. Rows are not deduplicated.
    Empty input produces no rows.
    """
    normalized = turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    chunks = (
        _assign_chunks(normalized, piece_turns)
        .groupBy(*_CHUNK_COLUMNS)
        .agg(sorted_turns.alias("turns"))
    )
    segments = flatten(
        transform(
            _merge_turns(col("turns")),
            lambda message: _split_segments(message, template),
        )
    )
    return chunks.select(
        *_CHUNK_COLUMNS, prevent_inlining(segments).alias("segments")
    ).select(
        *_CHUNK_COLUMNS,
        array_join("segments.text", "").alias("text"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns, as an array of ``role`` and ``text`` structs."""

    def split_on(text: Column, marker: str) -> Column:
        return split(text, re.escape(marker))

    def parse_message(parts: Column) -> Column:
        role = template.unescape(substr(parts[0], lit(len(template.before_role) + 1)))
        texts = split_on(parts[1], template.between_texts)
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = array_remove(split_on(formatted, template.ending), "")
    return flatten(
        transform(
            transform(
                messages, lambda message: split_on(message, template.before_text)
            ),
            parse_message,
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    parts = transform(
        loss_spans,
        lambda span: template.unescape(substr(formatted, span.start + 1, span.length)),
    )
    return array_join(parts, "")


def _assign_chunks(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Add each turn's chunk index, ``piece``. Only long conversations go through distributed row numbering."""
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = stage(turn_counts.filter(col("count") > piece_turns).select("long_id"))
    single_chunk_exprs = {"piece": "0L", "is_cut": "false"}
    if long_ids.isEmpty():
        return with_columns(turns, **single_chunk_exprs)
    lookup = broadcast_if_small(long_ids)
    join_condition = expr("conv_id <=> long_id")
    long_turns = stage(
        turns.join(lookup, join_condition, "left_semi").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    numbered = number_rows(
        long_turns, ["conv_id"], ["turn", "role", "text", "serial"], "place"
    )
    chunked = numbered.selectExpr(
        *turns.columns, f"(place - 1) div {piece_turns} AS piece", "true AS is_cut"
    )
    return with_columns(
        turns.join(lookup, join_condition, "left_anti"), **single_chunk_exprs
    ).unionByName(chunked)


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages. ``turns`` must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        updated_last = last.withField("texts", array_append(last.texts, turn.text))
        merged = array_append(F.slice(messages, 1, size(messages) - 1), updated_last)
        appended = array_append(
            messages, struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        )
        return when(last.role == turn.role, merged).otherwise(appended)

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _split_segments(message: Column, template: ChatTemplate) -> Column:
    """Split a message into consecutive ``text`` segments, with ``learned`` marking those included in the loss."""

    def make_segment(text: Column, in_loss: Column) -> Column:
        return struct(text.alias("text"), in_loss.alias("learned"))

    def prepend_marker(text: Column, index: Column) -> Column:
        header = concat(
            lit(template.before_role),
            template.escape(message.role),
            lit(template.before_text),
        )
        marker = when(index == 0, header).otherwise(template.between_texts)
        in_loss = message.role == template.learned_role
        return array(
            make_segment(marker, lit(False)),
            make_segment(template.escape(text), in_loss),
        )

    end_segment = make_segment(lit(template.ending), lit(False))
    return array_append(flatten(transform(message.texts, prepend_marker)), end_segment)


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        span = struct(acc.place.alias("start"), length(segment.text).alias("length"))
        spans = when(segment.learned, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct(
            (acc.place + length(segment.text)).alias("place"), spans.alias("spans")
        )

    initial = struct(lit(0).alias("place"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(segments, initial, accumulate_spans, lambda acc: acc.spans)
