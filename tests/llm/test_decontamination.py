"""Test benchmark contamination detection against a brute-force n-gram lookup."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from growthmill.llm import queries
from growthmill.llm.corpus import SCHEMAS
from growthmill.llm.decontamination import drop_contaminated, find_contamination
from growthmill.llm.window_sieve import WindowBloomFilter
from growthmill.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from tests.llm.support import (
    SAMPLE,
    assert_columns_preserved,
    make_documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sample_data_dir


def tokenize_words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_decontamination(
    rows: list[tuple], benchmark: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(str(item_id))
    results = []
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        results.append((doc_id, len(words), len(matched_positions), sorted(item_ids)))
    return results


def test_match_spans_map_to_original_text(spark):
    benchmark = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Où est le café noir?", "Ici")],
    )
    text = "😀 Début: OÙ est le café?? Non… où -- EST\nle café, noir! Voici ici."
    docs = make_documents(spark, ["é one two", text]).coalesce(1)
    (row,) = (
        find_contamination(docs, benchmark, ["question", "answer"], 4)
        .filter("contaminated")
        .collect()
    )
    assert [text[start:end] for start, end in row.spans] == [
        "où -- EST\nle café, noir",
        "ici",
    ]
    assert (
        [tuple(word_range) for word_range in row.word_ranges],
        row.n_hit,
        row["items"],
    ) == ([(7, 12), (13, 14)], 6, ["q1"])


@pytest.mark.parametrize("automaton_text_bytes", [10_000, 100])
def test_random_texts_match_reference_with_single_or_multiple_automata(
    spark, automaton_text_bytes
):
    rng = random.Random(0)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "A,", "b", "ab", "é", "É", "7_"],
                k=rng.randint(min_words, max_words),
            )
        )

    benchmark = [(item_id, make_text(2, 7)) for item_id in range(14)]
    rows = [(i % 190, make_text(0, 25)) for i in range(200)]
    rows += rows[:5]
    result = find_contamination(
        make_documents(spark, rows),
        make_df(spark, SCHEMAS["benchmark"], benchmark),
        ["text"],
        4,
        automaton_text_bytes,
    )
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "items"),
        reference_decontamination(rows, benchmark, 4),
    )


def test_sharded_benchmark_scans_corpus_once(spark):
    benchmark = [(item_id, random_text(item_id, 30)) for item_id in range(12)] + [
        (12, "Red fox"),
        (13, None),
    ]
    rows = [
        (doc_id, random_text(100 + doc_id, 60 if doc_id else 200_000))
        for doc_id in range(50)
    ]
    rows += [
        (50, None),
        (51, ""),
        (None, "a red-fox"),
        (52, random_text(3, 20) + " and " + random_text(8, 10)),
        (53, random_text(3, 9)),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = (
        make_documents(spark, rows)
        .coalesce(1)
        .mapInArrow(count_rows, SCHEMAS["documents"])
    )
    result = find_contamination(
        docs, make_df(spark, SCHEMAS["benchmark"], benchmark), automaton_text_bytes=800
    )
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "items"),
        reference_decontamination(rows, benchmark),
    )
    assert rows_read.value == len(rows)


@pytest.mark.parametrize(("room", "most_mistaken"), [(100_000, 0.01), (10, 1)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(room, most_mistaken):
    def tokenize(texts):
        return split_words(pa.array(texts), ASCII_NON_ALPHANUMERIC)

    bloom_filter = WindowBloomFilter.sized_for(room, 10)
    items = [random_text(seed, 2 + seed % 60) for seed in range(500)]
    bloom_filter.add(tokenize(items))
    assert bloom_filter.suspects(
        tokenize(
            f"Before {' '.join(item.upper().split()[-10:])}, after" for item in items
        )
    ).all()
    assert (
        bloom_filter.suspects(
            tokenize(random_text(seed, 300) for seed in range(1_000, 1_500))
        ).mean()
        <= most_mistaken
    )


def test_handles_edge_case_rows(spark):
    items = [(1, "red fox"), (1, "red fox"), (2, None), (3, "?!"), (None, "grey wolf")]
    benchmark = with_clashing_columns(make_df(spark, SCHEMAS["benchmark"], items))
    rows = [
        (1, None),
        (2, ""),
        (3, "a red"),
        (4, "fox den"),
        (5, "red fox"),
        (5, "red fox"),
        (5, "bred foxes"),
    ]
    rows += [
        (None, "grey wolf"),
        (None, "hare"),
        (6, random_text(0, 300_000) + " red fox"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows).coalesce(1))
    contaminated_df = (
        find_contamination(docs, benchmark)
        .filter("contaminated")
        .select("doc_id", "n_hit", "items")
    )
    assert_rows(
        contaminated_df, [(5, 2, ["1"]), (5, 2, ["1"]), (None, 2, []), (6, 2, ["1"])]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert_rows(clean_df.select("doc_id", "text"), [*rows[:4], rows[6], rows[8]])
    assert_columns_preserved(clean_df, docs)


def test_handles_empty_corpus_or_benchmark(spark):
    empty_benchmark, single_item_benchmark = (
        make_df(spark, SCHEMAS["benchmark"], rows) for rows in ([], [(1, "fox")])
    )
    assert (
        find_contamination(make_documents(spark, []), single_item_benchmark).collect()
        == []
    )
    assert_rows(
        find_contamination(make_documents(spark, ["a fox"]), empty_benchmark).select(
            "n_words", "n_hit"
        ),
        [(2, 0)],
    )


def test_query_matches_reference_on_sample_data(spark):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_decontamination(
            sample_rows("documents"), sample_rows("benchmark")
        )
    ]
    assert_rows(
        queries.benchmark_contamination(spark, sample_data_dir(SAMPLE)).drop("spans"),
        expected,
    )
    assert any(row[-1] for row in expected)
