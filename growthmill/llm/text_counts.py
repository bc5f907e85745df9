"""Text statistics used by the quality rules, computed per row with native Spark expressions."""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from growthmill.llm.arrays import index_range, let, array_sum

WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\s\p{M}]"
REPEAT_WINDOW = 8


def text_counts(text: Column) -> Column:
    """Return a struct of counts for non-null ``text``. Words are delimited by ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``, ``n_capitals`` and ``n_non_letters``: characters of each class within words.
    * ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by any occurrence of an 8-gram that appears more than once.
    * ``n_echo_words``: words equal to the previous word.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(UPPERCASE_PATTERN)),
            "n_non_letters": regexp_count(text, lit(NON_LETTER_PATTERN)),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Most texts have no duplicate hashes and skip the sort-based check."""
    starts = index_range(size(words) - REPEAT_WINDOW + 1)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("run"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["run"] == get(ngrams, i - 1)["run"]) | (
                ngram["run"] == get(ngrams, i + 1)["run"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        return array_sum(
            transform(
                offsets,
                lambda pos, i: least(get(offsets, i + 1) - pos, lit(REPEAT_WINDOW)),
            )
        )

    hashes = functools.reduce(_hash_doubled_ngrams, (1, 2, 4), words)
    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(hashes)) < size(words), exact_count).otherwise(0)


def _hash_doubled_ngrams(runs: Column, width: int) -> Column:
    """Combine the ``width``-word n-grams starting at each word into hashes of n-grams twice as long."""

    def hash_pairs(ngrams: Column) -> Column:
        return zip_with(
            ngrams,
            F.slice(ngrams, width + 1, size(ngrams)),
            lambda x, y: xxhash64(x, y),
        )

    return let(runs, hash_pairs)
