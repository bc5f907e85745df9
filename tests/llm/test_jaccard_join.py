"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthmill.llm import jaccard_join, queries
from growthmill.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from growthmill.llm.parity_sketch import Similarity, fold_sketches, hamming_distances
from tests.llm.support import (
    SAMPLE,
    assert_columns_preserved,
    make_documents,
    random_words,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_data_dir


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def all_links(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]


def reference_similarity_components(
    texts: dict[int, str], similarity: Similarity
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for edge in all_links(shingle_sets, similarity.percent):
        min_label, max_label = sorted(component_ids[vertex] for vertex in edge)
        component_ids = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in component_ids.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def make_near_duplicates(
    seed: int, n_words: int, n_variants: int, max_edits: int
) -> list[str]:
    """Generate variants of one random text by replacing, inserting or deleting words."""
    rng = random.Random(seed)
    original = random_words(seed, n_words)
    texts = []
    for _ in range(n_variants):
        words = list(original)
        for _ in range(rng.randint(0, max_edits)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 1)] = random_words(
                rng.getrandbits(30), rng.randint(0, 2)
            )
        texts.append(" ".join(words))
    return texts


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\t\x00\xa0", max_size=60), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in Similarity(shingle_size).sets(pa.array(texts, pa.string()))
    ]
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in shingle_sets] for b in shingle_sets
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 400), st.integers(0, 60), st.integers(0, 60), st.integers(30, 100)
)
def test_sketch_distance_never_exceeds_symmetric_difference(
    n_shared, n_left_only, n_right_only, threshold_pct
):
    similarity = Similarity(percent=threshold_pct)
    hashes = np.random.default_rng(n_shared).integers(
        0, 2**64, n_shared + n_left_only + n_right_only, np.uint64
    )
    left = np.sort(hashes[: n_left_only + n_shared])
    right = np.sort(hashes[n_left_only:])
    assert (
        hamming_distances(*fold_sketches([left, right])) <= n_left_only + n_right_only
    )
    if similarity.holds(left, right):
        band = max(set(similarity.bands(len(left))) & set(similarity.bands(len(right))))
        n_differing_blocks = np.count_nonzero(
            similarity.block_keys(left, band) != similarity.block_keys(right, band)
        )
        assert (
            n_differing_blocks
            <= similarity.max_distance(min(len(left), len(right)))
            < similarity.block_count(band)
        )


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(4, 85), Similarity(1, 50)]
)
def test_groups_match_reference_when_neighbourhoods_span_many_chunks(
    at_scale, similarity
):
    texts = make_near_duplicates(0, 120, 150, 8) + [
        random_text(1, 40) + "\n" + random_text(seed, seed) for seed in range(2, 40)
    ]
    texts += [
        text
        for length in (2, 6, 15, 44, 65, 700)
        for text in make_near_duplicates(length, length, 8, 1 + length // 25)
    ]
    random.Random(0).shuffle(texts)
    groups = find_similarity_groups(
        make_documents(at_scale, texts), similarity, chunk_bytes=15_000
    )
    assert_rows(
        groups.drop("representative"),
        reference_similarity_components(dict(enumerate(texts)), similarity),
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicates(3, 90, 70, 5)
    pairs, equivalence_classes = find_similar_pairs(
        make_documents(spark, texts), chunk_bytes=20_000
    )
    shingle_sets = [shingles(text, 5) for text in texts]
    assert_rows(
        equivalence_classes,
        [
            (doc_id, len(s), shingle_sets.index(s))
            for doc_id, s in enumerate(shingle_sets)
        ],
    )
    assert_rows(pairs, all_links({shingle_sets.index(s): s for s in shingle_sets}, 80))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = random_words(0, 125)
    texts = [" ".join(words[:length]) for length in (125, 100, 80, 63)]
    groups = find_similarity_groups(
        make_documents(spark, texts), Similarity(shingle_words=1)
    )
    assert_rows(groups, [(0, 125, 0, 0), (1, 100, 0, 1), (2, 80, 0, 2), (3, 63, 3, 3)])


def test_shared_boilerplate_generates_few_candidates(spark):
    docs = make_documents(
        spark,
        [random_text(0, 40) + "\n" + random_text(seed, 80) for seed in range(1, 400)],
    ).select("doc_id", "text")
    equivalence_classes = jaccard_join._group_identical_sets(docs, Similarity())
    assert (
        jaccard_join._build_candidate_neighbourhoods(
            docs, equivalence_classes, Similarity()
        ).count()
        <= 8
    )


def test_skewed_blocks_do_not_drop_matches(at_scale, monkeypatch):
    monkeypatch.setattr(jaccard_join, "HOT_BLOCK_SAMPLE", 1.0)
    texts = [random_text(0, 14)] * 12_000 + [random_text(0, 15), random_text(1, 14)]
    component_sizes = (
        find_similarity_groups(make_documents(at_scale, texts))
        .groupBy("component_id")
        .count()
    )
    assert_rows(component_sizes, [(0, 12_001), (12_001, 1)])


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (None, "two words"),
    ]
    rows += [(6, "É"), (7, "é")]
    rows += [
        (8, "repeated"),
        (8, "repeated"),
        (9, "a"),
        (9, "two words"),
        (10, long_text),
        (11, long_text + " more"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (None, 1, None),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
    ]
    expected += [(9, 1, 4), (10, 59_996, 10), (11, 59_997, 10)]
    assert_rows(find_similarity_groups(docs).drop("representative"), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, None, 6, 7, 8, 10)],
    )
    assert_columns_preserved(deduplicated_df, docs)


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(make_documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark):
    expected = reference_similarity_components(
        {doc_id: text for doc_id, text, *_ in sample_rows("documents")},
        Similarity(4, 85),
    )
    assert_rows(
        queries.similarity_components(spark, sample_data_dir(SAMPLE)).drop(
            "representative"
        ),
        expected,
    )
