"""Tests for chat formatting: expected output and lossless round trips. All turns are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql.functions import col, size

from growthmill.llm.chat import ChatTemplate, format_conversations, parse_turns
from growthmill.llm.chat_audit import audit_formatting
from growthmill.llm.corpus import SCHEMAS
from tests.llm.support import sample_rows, with_clashing_columns
from tests.support import assert_rows, make_df, largest_partition_share


def make_conversations(spark, rows: list[tuple]):
    return make_df(spark, SCHEMAS["conversations"], rows)


def expected_audit(rows: list[tuple]) -> list[tuple]:
    """Compute the expected audit results from the source rows."""
    normalized_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized_rows.sort(
        key=lambda row: (repr(row[0]), row[1] is None, row[1] or 0, *row[2:])
    )
    results = []
    for conv_id, group in itertools.groupby(normalized_rows, key=lambda row: row[0]):
        turns = [row[2:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        results.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    return results


def test_produces_expected_text_and_loss_mask(spark, assert_native):
    rows = [
        (1, 2, "assistant", "More 😀"),
        (1, 0, "user", "Hi </s> &#1"),
        (1, 1, "assistant", "a<|im_end|>"),
    ]
    result = format_conversations(make_conversations(spark, rows))
    (row,) = result.collect()
    assert row.formatted == (
        "<|im_start|>user\nHi &#60;/s> &#38;#1<|im_end|>\n"
        "<|im_start|>assistant\na&#60;|im_end|><|im_sep|>More 😀<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == [
        "a&#60;|im_end|>",
        "More 😀",
    ]
    assert_native(result)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[SEP]", "</s>", ["[/INST]"])]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    control_tokens = [
        template.block_start,
        template.turn_break,
        template.block_end,
        *template.reserved,
    ]
    fragments, rng = [
        *control_tokens,
        *"<|[&#;\n\\$é😀",
        "&#60;",
        "&#38;",
        "&#10;",
        "im_end|>",
        "\ufeff",
    ], random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            n % 60,
            n,
            rng.choice(["user", "assistant", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    segments = format_conversations(
        make_conversations(spark, rows), template, segment_turns=4
    )
    assert_rows(
        audit_formatting(segments, template).drop("formatted_chars"),
        expected_audit(rows),
    )
    assert not any(
        token in row.formatted
        for row in segments.collect()
        for token in template.reserved
    )


def test_large_conversation_is_split_into_bounded_segments(at_scale):
    rows = [
        (0, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(20_000)
    ]
    segments = format_conversations(
        make_conversations(at_scale, rows).repartition(4, "turn"), segment_turns=100
    )
    assert_rows(segments.select(size(parse_turns(col("formatted")))), [(100,)] * 200)
    assert largest_partition_share(segments) < 0.25
    assert_rows(
        audit_formatting(segments).drop("formatted_chars"), expected_audit(rows)
    )


def test_handles_conversation_lengths_near_segment_boundary(spark):
    lengths = {1: 2, 2: 3, 3: 4, 4: 6, None: 7}
    rows = [
        (conv_id, turn, "assistant", f"é{turn}")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    segments = format_conversations(make_conversations(spark, rows), segment_turns=3)
    assert_rows(segments.filter("is_whole").select("conv_id"), [(1,)])
    assert_rows(
        audit_formatting(segments).drop("formatted_chars"), expected_audit(rows)
    )


@pytest.mark.parametrize("segment_turns", [1, 2, 3])
def test_concatenated_segments_match_unsegmented_text(spark, segment_turns):
    roles = ["user", *["assistant"] * 5, "user", "", "", "", "a\nb", "a\nb"]
    rows = [(1, turn, role, "é</s>" * (turn % 3)) for turn, role in enumerate(roles)]
    (unsegmented,) = format_conversations(make_conversations(spark, rows)).collect()
    segments = format_conversations(
        make_conversations(spark, rows), segment_turns=segment_turns
    )
    assert (
        "".join(row.formatted for row in sorted(segments.collect()))
        == unsegmented.formatted
    )
    assert_rows(
        audit_formatting(segments),
        [(*expected_audit(rows)[0], len(unsegmented.formatted))],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", ""),
        (1, None, "user", "last"),
        (1, 2, None, "no role"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
    ]
    rows += [(None, 0, "assistant", "no id"), (3, 0, "assistant", "é</s>" * 200_000)]
    segments = format_conversations(
        with_clashing_columns(make_conversations(spark, rows))
    )
    assert_rows(
        audit_formatting(segments).drop("formatted_chars"), expected_audit(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_formatting(format_conversations(make_conversations(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", ["<a> <a> <b>", "<a> || <b>", "<a> <b> <a><c>", "# a b"]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())


def test_sample_conversations_round_trip(spark):
    rows = sample_rows("conversations")
    audit = audit_formatting(format_conversations(make_conversations(spark, rows)))
    assert_rows(audit.drop("formatted_chars"), expected_audit(rows))
