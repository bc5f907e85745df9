"""Test line deduplication against a single-pass, set-based reference implementation."""

from __future__ import annotations

import random

import pytest

from growthmill.llm import queries
from growthmill.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from tests.llm.support import (
    SAMPLE,
    assert_columns_preserved,
    make_documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_data_dir


def reference_line_dedup(texts: dict[int, str], window_size: int = 3) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        non_blank_lines = [
            (line_number, stripped)
            for line_number, line in enumerate(lines)
            if (stripped := line.encode().strip())
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            line_numbers, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        results.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                len(removed),
            )
        )
    return results


def test_removes_repeated_passages_and_reports_line_ranges(spark, assert_native):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny\na\nb\nc",
        "a\nb\nz",
        " a\r\n\nb\nc\t\nend\n",
    ]
    result = deduplicate_lines(make_documents(spark, texts))
    assert [
        (*row[:4], [tuple(line_range) for line_range in row.removed])
        for row in sorted(result.collect())
    ] == [
        (0, "a\nb\nc\nd", 4, 0, []),
        (1, "x\ny", 9, 7, [(1, 5), (6, 9)]),
        (2, "a\nb\nz", 3, 0, []),
        (3, "end\n", 6, 4, [(0, 4)]),
    ]
    assert_native(result)


@pytest.mark.parametrize("width", [1, 3])
def test_random_texts_match_reference(at_scale, width):
    rng = random.Random(width)
    texts = [
        "\n".join(rng.choices([*"abcdefgé", "", " a"], k=rng.randint(0, 14)))
        for _ in range(300)
    ]
    result = deduplicate_lines(make_documents(at_scale, texts).repartition(4), width)
    assert_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        reference_line_dedup(dict(enumerate(texts)), width),
    )


def test_passage_shared_by_all_documents_is_kept_once(at_scale):
    texts = [f"own {i}\na\nb\nc" for i in range(12_000)]
    result = deduplicate_lines(make_documents(at_scale, texts))
    assert_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        reference_line_dedup(dict(enumerate(texts))),
    )


def test_handles_long_document_with_many_duplicates(spark):
    text = "\n".join(f"own {i}\na\nb\nc" for i in range(50_000))
    result = deduplicate_lines(make_documents(spark, [text]))
    assert_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        reference_line_dedup({0: text}),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, "\n\n\n\n"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (6, "a\nb\nc\n"),
    ]
    rows += [(None, "d\ne\nf"), (7, "d\ne\nf\ng"), (7, "h")]
    docs = with_clashing_columns(make_documents(spark, rows))
    expected_texts = [*rows[:6], (6, ""), rows[7], (7, "g"), (7, "h")]
    assert_rows(deduplicate_lines(docs).select("doc_id", "text"), expected_texts)
    deduplicated_df = remove_repeated_lines(docs)
    expected = [
        (doc_id, text, len(text or ""))
        for doc_id, text in expected_texts
        if doc_id != 6
    ]
    assert_rows(deduplicated_df.select("doc_id", "text", "n_chars"), expected)
    assert_columns_preserved(deduplicated_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark):
    expected = reference_line_dedup(
        {doc_id: text for doc_id, text, *_ in sample_rows("documents")}
    )
    result = queries.deduplicated_lines(spark, sample_data_dir(SAMPLE))
    assert_rows(result.select("doc_id", "text", "n_removed_lines"), expected)
    assert any(n_removed for _, _, n_removed in expected)
