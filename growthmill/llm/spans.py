"""Detect, merge and replace text spans using only native Spark expressions.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``value``. Offsets are zero-based code point indices
and ``end`` is exclusive. Spans sort by ``start``, then by ``rank``, the index of their kind in the operator's list.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from growthmill.llm.arrays import index_range, let, prefix_scan

SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"

# UTF-32 is fixed-width, so a code point offset can be accessed directly without scanning the preceding text.
WIDE = "UTF-32"
WIDE_BYTES = 4
WIDE_MARK = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class Detector:
    """Detector for one span kind: the leftmost non-overlapping matches of a Java ``pattern`` that pass ``accepts``.

    A rejected match is dropped, and the search resumes after it.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None


def span(start: Column, rank: int, end: Column, kind: Column, value: Column) -> Column:
    """Build a span struct."""
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        kind.alias("kind"),
        value.alias("value"),
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def detect_spans(
    text: Column, detectors: Sequence[Detector], first_rank: int = 0
) -> Column:
    """Run ``detectors`` on non-null ``text`` and return the sorted spans."""
    return sort_array(
        concat(
            *(
                _run_detector(text, det, rank)
                for rank, det in enumerate(detectors, first_rank)
            )
        )
    )


def _run_detector(text: Column, detector: Detector, rank: int) -> Column:
    """Return one detector's spans. Spark gives no match offsets, so they are summed from gap and match lengths."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: F.length(gap) + F.length(value)),
            operator.add,
        )
        kind = lit(detector.kind)
        spans = zip_with(
            matches,
            ends,
            lambda value, end: span(end - F.length(value), rank, end, kind, value),
        )
        accepted = (
            F.filter(spans, lambda s: detector.accepts(s["value"]))
            if detector.accepts
            else spans
        )
        return when(size(matches) > 0, accepted).otherwise(empty_spans())

    return let(regexp_extract_all(text, lit(detector.pattern), 0), to_spans)


def merge_ranges(ranges: Column, join_touching: bool = True) -> Column:
    """Merge overlapping ``start``/``end`` structs in a sorted array. Other fields come from the first in each group."""

    def merge(items: Column, max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            is_disjoint = operator.gt if join_touching else operator.ge
            return coalesce(
                is_disjoint(items[i]["start"], get(max_ends, i - 1)), lit(True)
            )

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(first: Column, group_index: Column) -> Column:
                last = coalesce(get(group_starts, group_index + 1), size(items)) - 1
                return items[first].withField("end", max_ends[last])

            return transform(group_starts, merge_group)

        return let(F.filter(index_range(size(items)), is_group_start), merge_groups)

    return let(
        ranges,
        lambda items: let(
            prefix_scan(items["end"], greatest), lambda ends: merge(items, ends)
        ),
    )


def extract_substrings(text: Column, ranges: Column) -> Column:
    """Return the substring of ``text`` for each ``[start, end)`` range."""

    def extract(utf32: Column, bounds: Column) -> Column:
        chunk = substring(
            utf32,
            bounds["start"] * WIDE_BYTES + 1,
            (bounds["end"] - bounds["start"]) * WIDE_BYTES,
        )
        return decode(concat(lit(WIDE_MARK), chunk), WIDE)

    return let(
        encode(make_valid_utf8(text), WIDE),
        lambda utf32: transform(ranges, lambda r: extract(utf32, r)),
    )


def complement_ranges(ranges: Column, length: Column) -> Column:
    """Return the gaps before, between and after merged ``ranges``, up to ``length``. Gaps may be empty."""

    def gap_before(i: Column) -> Column:
        start = coalesce(get(ranges, i - 1)["end"], lit(0))
        return struct(
            start.alias("start"), coalesce(get(ranges, i)["start"], length).alias("end")
        )

    return transform(index_range(size(ranges) + 1), gap_before)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted ``spans`` in ``text``. Overlapping spans are merged into the first one."""

    def rewrite(merged: Column) -> Column:
        gaps = extract_substrings(text, complement_ranges(merged, F.length(text)))
        replacements = transform(merged, lambda s: replacement(s))
        return array_join(
            zip_with(gaps, replacements, lambda gap, repl: concat_ws("", gap, repl)), ""
        )

    return when(
        size(spans) > 0, let(merge_ranges(spans, join_touching=False), rewrite)
    ).otherwise(text)


def placeholder(found: Column) -> Column:
    """Format a span's kind as an uppercase placeholder, such as ``[EMAIL]``."""
    return concat(lit("["), upper(found["kind"]), lit("]"))


def span_report_columns(spans: Column, detectors: Sequence[Detector]) -> list[Column]:
    """Return columns that summarise ``spans`` without exposing their values.

    The columns are an ``n_<kind>`` count per detector, a ``base_sha256`` digest of the detectors' spans, and
    ``spans``, which lists every span as ``kind:start:end``.
    """

    def format_spans(selected: Column) -> Column:
        labels = transform(
            selected, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda s: s["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *(count_spans(detector.kind) for detector in detectors),
        sha2(
            format_spans(F.filter(spans, lambda s: s["rank"] < len(detectors))), 256
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
