"""Deduplicate passages by keeping only the first occurrence of each three-line window in the corpus.

Only hashes and line numbers are shuffled to find duplicates. The texts are shuffled at most once, to be rewritten.
Implemented entirely with native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from growthmill.llm.arrays import index_range, let, array_sum
from growthmill.llm.corpus import DOCUMENT_KEYS, content_key
from growthmill.llm.spans import complement_ranges, merge_ranges
from growthmill.llm.sparse_join import sparse_join
from growthmill.operators.joins import lookup_join
from growthmill.workspace import frugally, materialize

WINDOW_LINES = 3
TRIM_CHARS = " \t\r\f\v"

# Windows are keyed by a 128-bit hash, since 64-bit hashes would collide in a large corpus.
WINDOW_HASH_COLUMNS = ["window_high", "window_low"]


def deduplicate_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return each document's deduplicated ``text``, ``n_lines``, ``n_removed_lines`` and ``removed`` line ranges.

    A window is ``window_lines`` consecutive non-blank lines, ignoring leading and trailing whitespace. Its first
    occurrence is the earliest one in the document with the smallest id. Every line covered by a later occurrence is
    removed, including within that same document. Ranges are zero-based and exclude their ``end``.

    A null text stays null and, like an empty one, has no lines. Texts shorter than a window are unchanged, and long
    texts are not truncated. Duplicate rows count as one document and get the same result. Null ids sort first, and
    different texts with the same id are ordered by hash. Other columns are ignored, and empty input returns no rows.
    """
    text = col("row.text")
    removed = col("removed")
    return _with_removed_ranges(docs.select("doc_id", "text"), window_lines).select(
        "doc_id",
        _remove_lines(text, removed).alias("text"),
        when(text != "", size(split(text, "\n")))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        array_sum(transform(removed, lambda span: span["end"] - span["start"])).alias(
            "n_removed_lines"
        ),
        removed,
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`deduplicate_lines`, updating ``n_chars`` if present.

    Documents left blank by the removal are dropped. Those that were already blank or null are kept, and other columns
    are unchanged.
    """
    is_changed = size("removed") > 0
    rewritten = _with_removed_ranges(docs, window_lines).select(
        "row",
        "removed",
        explode(array(_remove_lines(col("row.text"), col("removed")))).alias("text"),
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = rewritten.filter(~is_changed | col("text").rlike(r"\S"))
    return filtered.select(
        inline(array(when(is_changed, updated_row).otherwise(col("row"))))
    )


def _with_removed_ranges(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each input row as a ``row`` struct, with its merged ranges of ``removed`` lines."""
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    keyed = docs.select(
        "doc_id", content_key().alias("content_key"), struct("*").alias("row")
    )
    with frugally(docs.sparkSession):
        windows = materialize(
            keyed.select(
                *DOCUMENT_KEYS,
                inline(_hash_line_windows(col("row.text"), window_lines)),
            )
        )
        joined = sparse_join(
            keyed, _find_duplicate_ranges(windows), DOCUMENT_KEYS, "left"
        )
    return joined.withColumn("removed", coalesce("removed", array()))


def _find_duplicate_ranges(windows: DataFrame) -> DataFrame:
    """Return the line ranges of windows that occur earlier in the corpus, omitting documents that have none."""
    position = struct(*DOCUMENT_KEYS, "start")
    occurrences = windows.groupBy(*WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    repeated_hashes = materialize(occurrences.filter("count > 1").drop("count"))
    duplicates = lookup_join(windows, repeated_hashes, WINDOW_HASH_COLUMNS).filter(
        position != col("first")
    )
    ranges = duplicates.groupBy(*DOCUMENT_KEYS).agg(
        sort_array(collect_set(struct("start", "end"))).alias("covered")
    )
    return ranges.select(*DOCUMENT_KEYS, merge_ranges(col("covered")).alias("removed"))


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return the hash and line range of every window in the text."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line != "",
            struct(xxhash64(line).alias("hash"), line_number.alias("number")),
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            hashes = [lines[start + offset]["hash"] for offset in range(window_lines)]
            return struct(
                *(
                    xxhash64(lit(column), *hashes).alias(column)
                    for column in WINDOW_HASH_COLUMNS
                ),
                lines[start]["number"].alias("start"),
                (lines[start + window_lines - 1]["number"] + 1).alias("end"),
            )

        return transform(index_range(size(lines) - window_lines + 1), hash_window)

    trimmed = transform(split(text, "\n"), _trim)
    return let(
        F.filter(transform(trimmed, hash_line), lambda line: line.isNotNull()),
        build_windows,
    )


def _trim(line: Column) -> Column:
    """Trim whitespace. ``btrim`` decodes the whole line, so it is skipped for the many lines that need no trimming."""
    is_padded = greatest(
        *(line.startswith(char) | line.endswith(char) for char in TRIM_CHARS)
    )
    return when(is_padded, btrim(line, lit(TRIM_CHARS))).otherwise(line)


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        def slice_lines(span: Column) -> Column:
            return F.slice(lines, span["start"] + 1, span["end"] - span["start"])

        return array_join(
            flatten(transform(complement_ranges(removed, size(lines)), slice_lines)),
            "\n",
        )

    return when(
        size(removed) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
