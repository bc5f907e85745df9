"""Quality filtering with adaptive thresholds per language and source.

Text statistics vary by source and language: forums differ from encyclopaedias, and German words are longer than English
ones. Only the two base rules therefore use fixed cutoffs. Each signal gets a quantile sketch per language and source,
and outlier thresholds based on its interquartile range (IQR) are joined back to the documents. IQR thresholds are used
because a percentile cutoff would reject a fixed fraction of even a clean source. The texts are scanned once, using only
Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from growthmill.llm import quantile_sketch
from growthmill.llm.corpus import content_key, null_to_empty, exclude_documents
from growthmill.llm.text_counts import text_counts
from growthmill.operators.joins import lookup_join
from growthmill.workspace import materialize

GROUP_KEYS = ["lang", "source"]
ASSESSED_COLUMNS = ["text", *GROUP_KEYS]


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two text counts, checked against an upper threshold and optionally a lower one.

    ``min_spread`` is a lower bound on the IQR, which can be very narrow when a signal is mostly zero or a source
    contains many duplicates.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    has_floor: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.5, has_floor=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", min_spread=0.025),
    QualitySignal("capitals", "n_capitals", "word_chars", min_spread=0.05),
    QualitySignal("non_letters", "n_non_letters", "word_chars", min_spread=0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.11),
    QualitySignal("echoes", "n_echo_words", "n_words", min_spread=0.05),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules and the allowed margin beyond a group's quartiles (``fence``, in IQRs).

    A source with fewer than ``min_documents`` in a language falls back to that language's merged sketches. A language
    with too few documents falls back to the corpus-wide sketches.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 4.0
    min_documents: int = 50
    signals: Sequence[QualitySignal] = SIGNALS


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the text counts, ``base_failed``, ``reasons`` and ``kept`` for each document.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. ``reasons`` lists the signals outside
    their thresholds; a value equal to a threshold passes. Null or empty text has no words and fails the base rules, and
    long texts are not truncated. A null language or source forms its own group. Every row is assessed and counted, even
    if its ID is null or duplicated. Empty input returns no rows.
    """
    metrics = compute_quality_metrics(docs, rules)
    return apply_thresholds(
        metrics, compute_thresholds(sketch_signals(metrics, rules), rules), rules
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns."""
    return exclude_documents(
        docs, assess_quality(docs, rules).filter(~col("kept")), ASSESSED_COLUMNS
    )


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a materialized table of each row's ID, group keys, text counts and ``base_failed`` flag."""
    counts = docs.select(
        "doc_id",
        *GROUP_KEYS,
        content_key(ASSESSED_COLUMNS).alias("content_key"),
        inline(array(text_counts(null_to_empty("text")))),
    )
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    return materialize(counts.withColumn("base_failed", base_failed))


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per language, source and ``signal`` from documents that pass the base rules.

    Sketches can be persisted and unioned with those of other batches before calling :func:`compute_thresholds`.
    """
    signal_map = create_map(
        *(
            item
            for signal in rules.signals
            for item in (lit(signal.name), _signal_ratio(signal))
        )
    )
    signal_values = metrics.filter(~col("base_failed")).select(
        *GROUP_KEYS, explode(signal_map).alias("signal", "value")
    )
    return quantile_sketch.build_sketches(
        signal_values, [*GROUP_KEYS, "signal"], "value"
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute thresholds per language and source, as one (``low``, ``high``) struct column per signal."""
    # Rollup levels from most to least specific: language and source, language only, whole corpus.
    rollup_groups = array(
        *(_rollup_group(level) for level in range(len(GROUP_KEYS) + 1))
    )
    rollup_sketches = sketches.withColumn("pool", explode(rollup_groups))
    keys = ["pool", "signal"]
    quartiles = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(rollup_sketches, keys),
        keys,
        {"lower": 0.25, "upper": 0.75},
    )
    eligible_quartiles = quartiles.filter(
        (col("count") >= rules.min_documents) | (col("pool.level") == len(GROUP_KEYS))
    )

    def compute_bounds(signal: QualitySignal) -> Column:
        margin = rules.fence * greatest(
            col("upper") - col("lower"), lit(signal.min_spread)
        )
        low = col("lower") - margin if signal.has_floor else lit(0.0)
        bounds = struct(low.alias("low"), (col("upper") + margin).alias("high"))
        return F.max(when(col("signal") == signal.name, bounds)).alias(signal.name)

    rollup_bounds = materialize(
        eligible_quartiles.groupBy("pool").agg(
            struct(*map(compute_bounds, rules.signals)).alias("fences")
        )
    )
    candidates = lookup_join(
        sketches.select(*GROUP_KEYS)
        .distinct()
        .withColumn("pool", explode(rollup_groups)),
        rollup_bounds,
        ["pool"],
    )
    return (
        candidates.groupBy(*GROUP_KEYS)
        .agg(min_by("fences", "pool.level").alias("fences"))
        .select(*GROUP_KEYS, "fences.*")
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``reasons`` and ``kept`` to ``metrics``. Groups missing from ``thresholds`` use only the base rules."""

    def get_failure_reason(signal: QualitySignal) -> Column:
        bounds = col(signal.name)
        return when(
            ~_signal_ratio(signal).between(bounds["low"], bounds["high"]), signal.name
        )

    joined = lookup_join(
        metrics, materialize(thresholds), GROUP_KEYS, "left", null_safe=True
    )
    assessed = joined.select(
        *metrics.columns,
        array_compact(array(*map(get_failure_reason, rules.signals))).alias("reasons"),
    )
    return assessed.withColumn("kept", ~col("base_failed") & (size("reasons") == 0))


def _signal_ratio(signal: QualitySignal) -> Column:
    return try_divide(signal.part, signal.whole)


def _rollup_group(level: int) -> Column:
    """Build a rollup key with the last ``level`` group columns set to null."""
    retained_keys = GROUP_KEYS[: len(GROUP_KEYS) - level]
    fields = (
        when(lit(name in retained_keys), col(name)).alias(name) for name in GROUP_KEYS
    )
    return struct(lit(level).alias("level"), *fields)
