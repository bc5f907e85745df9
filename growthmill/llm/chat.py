"""Format conversations for training and parse them back, using only native Spark expressions.

Turns are collected as structs and sorted, consecutive turns with the same role are merged into a block, and the
blocks are concatenated. With the default template, a block looks like this::

    <|im_start|>assistant
    first turn<|im_sep|>second turn<|im_end|>

A special token inside a text or role is escaped by writing its first character as a numeric character reference, so
``</s>`` becomes ``&#60;/s>``. This prevents a text from injecting a turn, and every turn round-trips exactly.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    length,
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
    zip_with,
)

from growthmill.llm.arrays import let, prefix_scan
from growthmill.llm.corpus import null_to_empty
from growthmill.llm.spans import extract_substrings
from growthmill.operators.ordered import running_sum, with_running_aggregates

SEGMENT_TURNS = 1_000
CHAR_REFERENCE_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit turns, plus other ``reserved`` strings that a tokenizer may treat as special tokens."""

    block_start: str = "<|im_start|>"
    turn_break: str = "<|im_sep|>"
    block_end: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        markers = (self.block_start, self.turn_break, self.block_end)
        if any(
            not token or token[0].isdigit() or set(token) & set("&#;\\\n")
            for token in (*markers, *self.reserved)
        ):
            raise ValueError(
                "A control string may not be empty, start with a digit, or hold & # ; \\ or a newline."
            )
        # Reject overlapping markers: the end of a text and the marker after it could combine into another marker.
        tails = [marker[start:] for marker in markers for start in range(len(marker))]
        if any(
            sum(tail.startswith(marker) or marker.startswith(tail) for tail in tails)
            > 1
            for marker in markers
        ):
            raise ValueError(
                "The three markers must differ, and none may begin inside another or inside itself."
            )

    def escape(self, text: Column, also: Sequence[str] = ()) -> Column:
        """Escape every special token in the text, plus any extra strings in ``also``."""
        special_tokens = self._controls(also)
        for first_char in dict.fromkeys(token[0] for token in special_tokens):
            lookahead = "|".join(
                _quote_regex(token[1:])
                for token in special_tokens
                if token[0] == first_char
            )
            text = regexp_replace(
                text,
                f"{_quote_regex(first_char)}(?={lookahead})",
                _to_char_reference(first_char),
            )
        return text

    def unescape(self, text: Column, also: Sequence[str] = ()) -> Column:
        """Restore text escaped by :meth:`escape`."""
        for first_char in reversed(
            dict.fromkeys(token[0] for token in self._controls(also))
        ):
            text = replace(text, lit(_to_char_reference(first_char)), lit(first_char))
        return text

    def _controls(self, also: Sequence[str]) -> list[str]:
        return [
            CHAR_REFERENCE_PREFIX,
            self.block_start,
            self.turn_break,
            self.block_end,
            *self.reserved,
            *also,
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as a ``formatted`` text and its ``loss_mask``.

    The mask lists the ``[start, end)`` code point span of each text from ``trained_roles``. A conversation produces
    one row, ``segment`` 0, unless it exceeds ``segment_turns``, in which case it is split into segments that
    concatenate in order to the full text. This bounds the turns a task collects, regardless of conversation length.
    ``is_whole`` flags a first segment that is below the limit and is therefore the only one. A segment that continues
    the previous segment's block starts with the turn break and stores that block's role in ``open_role``.

    A null text or role is treated as empty, and long texts are not truncated. Null turn numbers sort last, and ties
    are broken by role and text. Duplicate rows are separate turns, and rows with a null id form one conversation.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    sort_keys = [isnull("turn"), col("turn"), col("role"), col("text")]
    numbered = with_running_aggregates(
        rows, ["conv_id"], sort_keys, {"number": running_sum(lit(1))}
    )
    row_number = col("number")
    segment = col("segment")

    def get_segment(offset: int) -> Column:
        return floor(greatest(row_number - 1 + offset, lit(0)) / segment_turns)

    # Replicate boundary turns to the adjacent segment, which needs their role to detect a continued block.
    replicated = numbered.withColumn(
        "segment", explode(array_distinct(array(*map(get_segment, (-1, 0, 1)))))
    )
    turn = when(
        segment == get_segment(0),
        struct("number", "role", template.escape(col("text")).alias("text")),
    )
    collected = replicated.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns"),
        F.max(when(segment > get_segment(0), col("role"))).alias("role_before"),
        F.max(when(segment < get_segment(0), col("role"))).alias("role_after"),
        (F.max(row_number) < segment_turns).alias("is_whole"),
    )
    starts_mid_block = col("role_before").eqNullSafe(element_at("turns", 1)["role"])
    ends_mid_block = col("role_after").eqNullSafe(element_at("turns", -1)["role"])

    def adjust_boundaries(pieces: Column) -> Column:
        def replace_boundary_marker(piece: Column, i: Column) -> Column:
            marker = when(starts_mid_block & (i == 0), template.turn_break).when(
                ends_mid_block & (i == size(pieces) - 1), ""
            )
            return piece.withField("text", marker.otherwise(piece["text"]))

        return transform(pieces, replace_boundary_marker)

    pieces = flatten(
        transform(
            _group_turns_into_blocks(col("turns")),
            lambda block: _render_block_parts(block, template, trained_roles),
        )
    )
    formatted = inline(
        array(let(let(pieces, adjust_boundaries), _concat_with_loss_mask))
    )
    open_role = when(starts_mid_block, col("role_before")).alias("open_role")
    return collected.filter(size("turns") > 0).select(
        "conv_id", "segment", formatted, "is_whole", open_role
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse each turn's original ``role`` and ``text`` from a formatted text. For a segment, pass its ``open_role``."""
    if open_role is not None:
        with_header = concat(
            _render_header(open_role, template),
            substr(formatted, lit(len(template.turn_break) + 1)),
        )
        formatted = coalesce(with_header, formatted)

    def parse_block(block: Column) -> Column:
        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), template.unescape(text).alias("text"))

        def split_turns(role_and_body: Column) -> Column:
            role = template.unescape(role_and_body[0], also="\n")
            return transform(
                split(role_and_body[1], _quote_regex(template.turn_break)),
                lambda text: build_turn(role, text),
            )

        return let(
            split(substring_index(block, template.block_end, 1), "\n", 2), split_turns
        )

    blocks = F.filter(
        split(formatted, _quote_regex(template.block_start)), lambda block: block != ""
    )
    return flatten(transform(blocks, parse_block))


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the texts covered by a loss mask."""
    return transform(
        extract_substrings(formatted, loss_mask), lambda text: template.unescape(text)
    )


def _group_turns_into_blocks(turns: Column) -> Column:
    """Group sorted turns into blocks, each with one ``role`` and its consecutive ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = last_block.withField(
            "texts", array_append(last_block["texts"], turn["text"])
        )
        new_block = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged = array_append(F.slice(blocks, 1, size(blocks) - 1), extended_block)
        return when(last_block["role"] == turn["role"], merged).otherwise(
            array_append(blocks, new_block)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _render_block_parts(
    block: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render a block as an array of its header, texts and markers, each with an ``is_trained`` flag."""

    def build_piece(text: Column, is_trained: Column) -> Column:
        return struct(text.alias("text"), is_trained.alias("is_trained"))

    def render_turn(text: Column, i: Column) -> Column:
        marker = when(i < size(block["texts"]) - 1, template.turn_break).otherwise(
            template.block_end + "\n"
        )
        return array(
            build_piece(text, block["role"].isin(*trained_roles)),
            build_piece(marker, lit(False)),
        )

    header = _render_header(block["role"], template)
    return concat(
        array(build_piece(header, lit(False))),
        flatten(transform(block["texts"], render_turn)),
    )


def _render_header(role: Column, template: ChatTemplate) -> Column:
    return concat(
        lit(template.block_start), template.escape(role, also="\n"), lit("\n")
    )


def _concat_with_loss_mask(pieces: Column) -> Column:
    def get_loss_span(piece: Column, end: Column) -> Column:
        return when(
            piece["is_trained"],
            struct((end - length(piece["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        transform(pieces, lambda piece: length(piece["text"])), operator.add
    )
    mask = F.filter(
        zip_with(pieces, end_offsets, get_loss_span), lambda span: span.isNotNull()
    )
    return struct(
        array_join(pieces["text"], "").alias("formatted"), mask.alias("loss_mask")
    )


def _to_char_reference(character: str) -> str:
    return f"{CHAR_REFERENCE_PREFIX}{ord(character)};"


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
