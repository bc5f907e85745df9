"""Test quality filtering: exact metrics, mergeable quantile sketches and per-group thresholds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from growthmill.llm import quantile_sketch, queries
from growthmill.llm.quality import (
    assess_quality,
    drop_low_quality_documents,
    compute_quality_metrics,
    sketch_signals,
    compute_thresholds,
)
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    random_words,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sample_data_dir

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark, assert_native):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a\n",
        "b ",
        "b\t",
        "é😀#\x0b",
        "\xa0",
        "\n",
        "\r\n",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 9)], k=rng.randint(0, 150)))
        for _ in range(300)
    ]
    assessed = assess_quality(make_documents(spark, texts))
    assert_rows(
        assessed.select(BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in enumerate(texts)],
    )
    assert_native(assessed)


def test_base_rules_at_boundary_values(spark):
    words = random_words(0, 85)
    word_lists = [words[:19], words[:20], words + words[:15], words[:84] + words[:15]]
    assessed = assess_quality(
        make_documents(spark, [" ".join(word_list) for word_list in word_lists])
    )
    expected = [(19, 0, True), (20, 0, False), (100, 30, False), (99, 30, True)]
    assert_rows(assessed.select("n_words", "n_repeat_words", "base_failed"), expected)


def test_rejects_only_low_quality_documents_with_expected_reasons(spark):
    texts_by_reason = {
        "word_length": random_text(1, lengths=(20, 30)),
        "symbols": random_text(2).replace(" ", "# "),
        "capitals": random_text(3).upper(),
        "non_letters": " ".join(str(number) for number in range(10_000, 10_060)),
        "duplicate_lines": "\nread more\n".join(random_words(4, 30)),
        "echoes": " ".join(f"{word} {word} {word}" for word in random_words(5, 20)),
    }
    assessed = assess_quality(
        make_documents(
            spark,
            [
                *texts_by_reason.values(),
                *(random_text(seed) for seed in range(10, 110)),
            ],
        )
    )
    rejected = sorted(assessed.filter("NOT kept").select("doc_id", "reasons").collect())
    assert [tuple(row) for row in rejected] == [
        (doc_id, [reason]) for doc_id, reason in enumerate(texts_by_reason)
    ]


def test_thresholds_fall_back_from_source_to_language_to_corpus(at_scale):
    long_lengths, short_lengths = (12, 16), (3, 7)
    baseline_groups = [
        ("de", "law", long_lengths, 200),
        ("de", "chat", short_lengths, 50),
        ("en", "chat", short_lengths, 700),
    ]
    rows = [
        (0, random_text(seed, 40, lengths), lang, source)
        for lang, source, lengths, n in baseline_groups
        for seed in range(n)
    ]
    groups = [
        ("de", "law"),
        ("de", "chat"),
        ("de", "rare"),
        ("de", None),
        ("fi", "law"),
        (None, None),
    ]
    rows += [
        (doc_id, random_text(0, 40, long_lengths), *group)
        for doc_id, group in enumerate(groups, 1)
    ]
    assessed = (
        assess_quality(make_documents(at_scale, rows))
        .select("doc_id", "kept")
        .distinct()
    )
    assert_rows(assessed, enumerate([True, True, False, True, True, False, False]))


def test_handles_skewed_source_sizes(at_scale):
    rows = [
        (seed, random_text(seed % 100, 20), "en", f"site {seed % 2 * seed}")
        for seed in range(6_000)
    ]
    rows += [
        (-1, random_text(0).upper(), "en", "site 0"),
        (-2, random_text(0).upper(), "en", "site 1"),
    ]
    assert_rows(
        assess_quality(make_documents(at_scale, rows))
        .filter("NOT kept")
        .select("doc_id"),
        [(-1,), (-2,)],
    )


def test_merged_batch_sketches_yield_same_thresholds_as_full_dataset(spark):
    metrics_df = compute_quality_metrics(
        make_documents(
            spark, [random_text(seed, 30, (2, 3 + seed % 17)) for seed in range(200)]
        )
    )
    batch_sketches = sketch_signals(metrics_df.filter("doc_id < 30")).union(
        sketch_signals(metrics_df.filter("doc_id >= 30"))
    )
    assert (
        compute_thresholds(batch_sketches).collect()
        == compute_thresholds(sketch_signals(metrics_df)).collect()
    )


def test_quantile_estimates_are_within_relative_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 4, 4_000), np.zeros(1_000))
    sketch = quantile_sketch.build_sketches(
        make_df(spark, "k int, x double", [(0, x) for x in [*values, None]]), ["k"], "x"
    )
    probabilities = {"tenth": 0.1, "half": 0.5, "most": 0.99}
    _, count, *estimates = quantile_sketch.estimate_quantiles(
        sketch, ["k"], probabilities
    ).first()
    assert count == 5_000
    assert estimates == pytest.approx(
        np.quantile(values, list(probabilities.values()), method="inverted_cdf"),
        rel=0.0101,
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(3)),
        (3, random_text(3)),
        (3, "short"),
        (None, random_text(4)),
        (None, "short"),
    ]
    rows += [
        (5, random_text(5, 100_000)),
        (6, "over and over " * 30_000),
        (7, random_text(7), None, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert_rows(
        assess_quality(docs).select(BASE_COLUMNS),
        [reference_quality_metrics(*row[:2]) for row in rows],
    )
    filtered_df = drop_low_quality_documents(docs)
    assert_rows(filtered_df.select("doc_id"), [(3,), (3,), (None,), (5,), (7,)])
    assert_columns_preserved(filtered_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents(spark, [])).collect() == []


def test_query_matches_reference_and_agrees_with_labels(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_data_dir("sf0.01")).collect()
    }
    expected = [
        reference_quality_metrics(*row[:2])
        for row in sample_rows("documents", "sf0.01")
    ]
    assert_rows([row[:7] for row in results_by_id.values()], expected)
    labelled = [
        (results_by_id[doc_id], label)
        for doc_id, label, _ in sample_rows("labels", "sf0.01")
    ]
    assert (
        np.mean([row.kept == label for row, label in labelled if not row.base_failed])
        > 0.99
    )
