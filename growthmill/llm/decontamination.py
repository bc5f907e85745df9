"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Texts are normalised to words separated by single spaces, so matching ignores case, punctuation and line breaks.
Every word window (n-gram) of a benchmark item is a pattern. Each document is scanned once without a shuffle, and the
hits are mapped back to offsets in the original text.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    transform,
    xxhash64,
)

from growthmill.llm.arrays import array_sum
from growthmill.llm.corpus import content_key, exclude_documents
from growthmill.llm.spans import merge_ranges
from growthmill.llm.window_sieve import WindowBloomFilter
from growthmill.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    SPACE,
    TokenizedTexts,
    offsets,
    split_words,
    slice_text_batches,
)
from growthmill.workspace import frugally, materialize

WINDOW_WORDS = 10

# An automaton uses about 400 bytes per byte of benchmark text in every task, so this limit needs about 400 MB.
AUTOMATON_TEXT_BYTES = 2**20

RANGES_TYPE = "array<struct<start:bigint,end:bigint>>"
HITS_SCHEMA = f"doc_id bigint, content_key bigint, n_words bigint, word_ranges {RANGES_TYPE}, spans {RANGES_TYPE}, items array<string>"


class Matcher(NamedTuple):
    """An automaton that maps each distinct window to an index into ``widths`` (in words) and ``items`` (item ids)."""

    automaton: ahocorasick.Automaton
    widths: np.ndarray
    items: Sequence[set[str]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the overlap of each document (``doc_id``, ``text``) with the benchmark ``fields``, keyed by ``item_id``.

    Words are split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. A window is
    ``window_words`` consecutive words of a field, or the whole field if it is shorter. ``n_hit`` counts how many of a
    document's ``n_words`` fall in a matched window. ``word_ranges`` gives their word offsets and ``spans`` their code
    point offsets in the original text, both zero-based and end-exclusive. ``items`` holds the matched item ids as
    sorted strings.

    The benchmark's size is checked before it is broadcast. If it exceeds ``automaton_text_bytes``, it is sharded
    across several automata. The corpus is still read once: a bounded-size Bloom filter rules out texts that cannot
    contain a window, and the automata scan the rest. The result is the same.

    Null and empty texts in either table have no words, and long texts are not truncated. Duplicate documents each get
    a row. Duplicate items count once, and an item with a null id matches but is not listed. Other columns are ignored.
    An empty corpus returns no rows, and an empty benchmark produces no hits.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(
        col("doc_id").cast("bigint"), content_key().alias("content_key"), "text"
    )
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    if total_bytes <= automaton_text_bytes:
        hits = _scan_for_hits(texts, items, window_words)
    else:
        n_shards = math.ceil(total_bytes / automaton_text_bytes)
        shards = [
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == i)
            for i in range(n_shards)
        ]
        clean_rows, candidates = _prefilter_texts(
            texts, shards, WindowBloomFilter.sized_for(total_bytes, window_words)
        )
        hits = _combine(
            [_scan_for_hits(candidates, shard, window_words) for shard in shards]
        ).unionByName(clean_rows)
    n_hit = array_sum(
        transform(
            "word_ranges", lambda word_range: word_range["end"] - word_range["start"]
        )
    )
    return hits.withColumn("n_hit", n_hit).withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, fields, window_words).filter(
            "contaminated"
        ),
    )


def _scan_for_hits(texts: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Materialize each text's hits, then destroy the broadcast automaton before another is built."""
    matcher_bc = texts.sparkSession.sparkContext.broadcast(
        tuple(_build_matcher(items.toArrow(), window_words))
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hit_columns = _find_hits(
                split_words(batch["text"], ASCII_NON_ALPHANUMERIC),
                Matcher(*matcher_bc.value),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "content_key": batch["content_key"],
                    **hit_columns,
                }
            )

    with frugally(texts.sparkSession):
        hits = materialize(texts.mapInArrow(scan_batches, HITS_SCHEMA))
    matcher_bc.destroy()
    return hits


def _prefilter_texts(
    texts: DataFrame, shards: Sequence[DataFrame], bloom_filter: WindowBloomFilter
) -> tuple[DataFrame, DataFrame]:
    """Return final result rows for the texts the Bloom filter rules out, and the candidate texts left to scan."""
    for shard in shards:
        bloom_filter.add(split_words(shard.toArrow()["text"], ASCII_NON_ALPHANUMERIC))
    filter_bc = texts.sparkSession.sparkContext.broadcast(tuple(bloom_filter))

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
            candidates = pa.array(
                np.arange(len(batch)),
                mask=~WindowBloomFilter(*filter_bc.value).suspects(words),
            )
            columns = [
                batch["doc_id"],
                batch["content_key"],
                np.diff(words.bounds),
                batch["text"].take(candidates),
            ]
            yield pa.record_batch(columns, ["doc_id", "content_key", "n_words", "text"])

    with frugally(texts.sparkSession):
        prefiltered = materialize(
            texts.mapInArrow(
                prefilter_batches,
                "doc_id bigint, content_key bigint, n_words bigint, text string",
            )
        )
    filter_bc.destroy()
    no_hits = dict.fromkeys(["word_ranges", "spans", "items"], array())
    return prefiltered.filter("text IS NULL").drop("text").withColumns(
        no_hits
    ), materialize(prefiltered.filter("text IS NOT NULL"))


def _combine(scans: Sequence[DataFrame]) -> DataFrame:
    """Merge the hits from all scans of the same texts, preserving duplicate input rows."""

    def collect_distinct(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(column))))

    merged = (
        functools.reduce(DataFrame.union, scans)
        .groupBy("doc_id", "content_key", "n_words")
        .agg(
            merge_ranges(collect_distinct("word_ranges"), join_touching=False).alias(
                "word_ranges"
            ),
            merge_ranges(collect_distinct("spans"), join_touching=False).alias("spans"),
            collect_distinct("items").alias("items"),
            (count("*") / len(scans)).cast("int").alias("copies"),
        )
    )
    return merged.withColumn("copies", explode(array_repeat(lit(True), "copies"))).drop(
        "copies"
    )


def _normalise_words(words: TokenizedTexts) -> tuple[str, np.ndarray]:
    """Return all words joined and surrounded by single spaces (one character per byte), and those spaces' offsets."""
    keep_mask = words.data != SPACE
    keep_mask[0] = keep_mask[words.ends] = True
    return words.data[keep_mask].tobytes().decode("latin-1"), offsets(
        words.ends - words.starts + 1
    )


def _build_matcher(items: pa.Table, window_words: int) -> Matcher:
    """Build a matcher for the items' windows. Patterns include the surrounding spaces to match whole words only."""
    words = split_words(items["text"], ASCII_NON_ALPHANUMERIC)
    normalised, space_offsets = _normalise_words(words)
    items_by_pattern: dict[str, set[str]] = defaultdict(set)
    for item_id, (first, end) in zip(
        items["item_id"].to_pylist(), itertools.pairwise(words.bounds)
    ):
        if width := min(window_words, end - first):
            for start in range(first, end - width + 1):
                items_by_pattern[
                    normalised[space_offsets[start] : space_offsets[start + width] + 1]
                ] |= {item_id} - {None}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for window_id, pattern in enumerate(items_by_pattern):
        automaton.add_word(pattern, window_id)
    automaton.make_automaton()
    widths = np.array(
        [pattern.count(" ") - 1 for pattern in items_by_pattern], np.int64
    )
    return Matcher(automaton, widths, list(items_by_pattern.values()))


def _find_hits(words: TokenizedTexts, matcher: Matcher) -> dict[str, pa.Array]:
    """Scan a batch of texts as one concatenated string, and merge overlapping matches within each text."""
    normalised, space_offsets = _normalise_words(words)
    matches = itertools.chain.from_iterable(
        matcher.automaton.iter(normalised) if matcher.items else ()
    )
    trailing_space, window_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
    end = np.searchsorted(space_offsets, trailing_space)
    start = end - matcher.widths[window_ids]
    text_idx = np.searchsorted(words.bounds, start, side="right") - 1

    # Sort matches by their first word, and drop those that cross into the next text.
    order = np.argsort(start, kind="stable")
    order = order[end[order] <= words.bounds[text_idx[order] + 1]]
    start, max_end, window_ids, text_idx = (
        start[order],
        np.maximum.accumulate(end[order]),
        window_ids[order],
        text_idx[order],
    )
    matched_items: list[set[str]] = [set() for _ in words.bounds[1:]]
    for i, window_id in set(zip(text_idx.tolist(), window_ids.tolist())):
        matched_items[i] |= matcher.items[window_id]

    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = start[1:] >= max_end[:-1]
    start, end, text_idx = (
        start[is_boundary[:-1]],
        max_end[is_boundary[1:]],
        text_idx[is_boundary[:-1]],
    )
    bounds = pa.array(
        np.searchsorted(text_idx, np.arange(len(words.bounds))), pa.int32()
    )
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        origin = words.text_starts[text_idx]
        return (
            byte_offsets
            - origin
            - (
                np.searchsorted(continuation_bytes, byte_offsets)
                - np.searchsorted(continuation_bytes, origin)
            )
        )

    def build_ranges(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )

    return {
        "n_words": pa.array(np.diff(words.bounds)),
        "word_ranges": build_ranges(
            start - words.bounds[text_idx], end - words.bounds[text_idx]
        ),
        "spans": build_ranges(
            to_code_point_offsets(words.starts[start]),
            to_code_point_offsets(words.ends[end - 1]),
        ),
        "items": pa.array(map(sorted, matched_items), pa.list_(pa.string())),
    }
