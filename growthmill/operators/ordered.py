"""Skew-tolerant running aggregates: cumulative sums, row numbering, forward fill and as-of joins.

A regular window sends all rows of a key to one task. Here hot keys are split into consecutive slices, each with
its own window, and a small prefix table supplies the aggregate of the preceding slices. Rows are shuffled once.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from growthmill.operators.joins import join_null_safe
from growthmill.operators.skew import SLICE, SlicePlan, find_hot_keys, plan_slices
from growthmill.workspace import materialize

TIE_BREAK = "_tie_break"
IS_EVENT = "_is_event"
IS_GAP = "_is_gap"
PREVIOUS_EVENT = "_previous_event"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate that can be computed per slice and merged. Rows with a null ``value`` are ignored.

    ``so_far`` is the window function, and ``of_slice`` the equivalent aggregate over a whole slice, given each row's
    value and sort key. ``join`` merges the partial results of an earlier and a later range of rows.
    """

    value: Column
    so_far: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    join: Callable[[Column, Column], Column]
    includes_current_row: bool = True

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate as an expression over an ordered window."""
        frame_end = Window.currentRow if self.includes_current_row else -1
        return self.so_far(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Return a cumulative sum aggregate."""
    return RunningAggregate(
        value,
        so_far=F.sum,
        of_slice=lambda values, _: F.sum(values),
        join=lambda earlier, later: coalesce(earlier + later, earlier, later),
    )


def running_last(value: Column) -> RunningAggregate:
    """Return a running aggregate of the last non-null value. Wrap the value in a struct to include nulls."""
    return RunningAggregate(
        value,
        so_far=functools.partial(last, ignorenulls=True),
        of_slice=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        join=lambda earlier, later: coalesce(later, earlier),
    )


def running_first(value: Column) -> RunningAggregate:
    """Return a running aggregate of the first non-null value. Wrap the value in a struct to include nulls."""
    return RunningAggregate(
        value,
        so_far=functools.partial(first, ignorenulls=True),
        of_slice=lambda values, sort_key: min_by(
            values, when(values.isNotNull(), sort_key)
        ),
        join=coalesce,
    )


def running_max_before(value: Column) -> RunningAggregate:
    """Return a running maximum aggregate that excludes the current row."""
    return RunningAggregate(
        value,
        so_far=F.max,
        of_slice=lambda values, _: F.max(values),
        join=greatest,
        includes_current_row=False,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add or replace a column for each of ``aggregates``, computed per key up to the current row.

    ``order_by`` is ascending with nulls first, and tied rows must be interchangeable. Null is treated as a regular
    key value. With no ``keys``, the aggregates run over the entire table.
    """
    order_by = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    hot_keys = find_hot_keys(df, keys, order_by)
    if not hot_keys:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: agg.over(key_window) for name, agg in aggregates.items()}
        )

    plan = plan_slices(df, keys, order_by, hot_keys)
    if plan.has_heavy_ties:
        df, order_by = _with_tie_break(df, hot_keys.matches(keys)), [
            *order_by,
            col(TIE_BREAK),
        ]
        plan = plan_slices(df, keys, order_by, hot_keys)

    sliced_df = plan.assign(df)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    partials_df = sliced_df.withColumns(
        {f"_within_{name}": agg.over(slice_window) for name, agg in aggregates.items()}
    )
    # Safe to broadcast: at most one row per hot key and slice boundary, both of which have fixed limits.
    prefixes_df = broadcast(
        _compute_slice_prefixes(
            sliced_df.filter(hot_keys.matches(keys)), keys, order_by, aggregates, plan
        )
    )

    def merge_partials(name: str) -> Column:
        combined = aggregates[name].join(
            col(f"_carried_{name}"), col(f"_within_{name}")
        )
        return combined.cast(partials_df.schema[f"_within_{name}"].dataType).alias(name)

    output_columns = [
        name for name in dict.fromkeys([*df.columns, *aggregates]) if name != TIE_BREAK
    ]
    joined_df = join_null_safe(partials_df, prefixes_df, [*keys, SLICE], "left")
    return joined_df.select(
        *(
            merge_partials(name) if name in aggregates else name
            for name in output_columns
        )
    )


def _with_tie_break(df: DataFrame, is_hot: Column) -> DataFrame:
    """Add ids to hot-key rows so slice boundaries can split ties. Materializing the ids keeps them stable."""
    numbered_df = materialize(
        df.filter(is_hot).withColumn(TIE_BREAK, monotonically_increasing_id())
    )
    return df.filter(~is_hot).unionByName(numbered_df, allowMissingColumns=True)


def _compute_slice_prefixes(
    hot_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
    plan: SlicePlan,
) -> DataFrame:
    """For each slice of a hot key, compute every aggregate over that key's preceding slices."""
    prefix_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    has_value = functools.reduce(
        operator.or_, (agg.value.isNotNull() for agg in aggregates.values())
    )
    values_df = hot_df.filter(has_value).select(
        *keys,
        SLICE,
        struct(*order_by).alias("_place"),
        *(agg.value.alias(name) for name, agg in prefix_aggs.items()),
    )
    # A slice that starts at a boundary needs a row even if it has no non-null values.
    placeholders_df = plan.slices_after_cuts(hot_df.sparkSession, keys)
    per_slice_df = (
        values_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(*keys, SLICE)
        .agg(
            *(
                agg.of_slice(col(name), col("_place")).alias(name)
                for name, agg in prefix_aggs.items()
            )
        )
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_slice_df.withColumns(
        {
            name: agg.so_far(col(name)).over(prefix_window)
            for name, agg in prefix_aggs.items()
        }
    )


def forward_fill(
    df: DataFrame, column: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls with the last non-null value, with unlimited lookback. Leading nulls remain null.

    Only rows that need filling are shuffled in full; the others send just their keys, sort columns and value.
    """
    is_missing = col(column).isNull()
    required_columns = {*keys, *order_by, column}
    masked_df = df.withColumns(
        {
            name: when(is_missing, df[name])
            for name in df.columns
            if name not in required_columns
        }
    )
    filled_df = with_running_aggregates(
        masked_df.withColumn(IS_GAP, is_missing),
        keys,
        order_by,
        {column: running_last(col(column))},
    )
    return df.filter(~is_missing).unionByName(filled_df.filter(IS_GAP).drop(IS_GAP))


def asof_join(
    events: DataFrame,
    histories: Mapping[str, DataFrame],
    keys: Sequence[str],
    time_col: str,
    deduplicate_events: bool = False,
) -> DataFrame:
    """Join each event to the latest row of each history table at or before the event time.

    Each history becomes a struct column, named as in ``histories``, that holds its non-key columns and is null if
    the key has no row at or before the event. Timestamp ties resolve to the greatest row, compared column by
    column with nulls lowest. A history without ``time_col`` applies at all times. Null keys never match. Events
    and histories are unioned into one timeline, so the cost is a sort rather than a per-key cross join.

    With ``deduplicate_events``, only one event is kept per key and timestamp, without an additional shuffle.
    """
    timeline_df = events.withColumn(IS_EVENT, lit(True))
    for name, history in histories.items():
        match_columns = [*keys, time_col] if time_col in history.columns else list(keys)
        payload = struct(*(column for column in history.columns if column not in keys))
        versions_df = history.dropna(subset=match_columns).select(
            *match_columns, lit(False).alias(IS_EVENT), payload.alias(name)
        )
        timeline_df = timeline_df.unionByName(versions_df, allowMissingColumns=True)
    aggregates = {name: running_last(col(name)) for name in histories}
    event_filter = col(IS_EVENT)
    if deduplicate_events:
        aggregates[PREVIOUS_EVENT] = running_max_before(
            when(event_filter, col(time_col))
        )
        event_filter &= coalesce(col(PREVIOUS_EVENT) < col(time_col), lit(True))
    matched_df = with_running_aggregates(
        timeline_df, keys, [time_col, IS_EVENT, *histories], aggregates
    )
    return matched_df.filter(event_filter).drop(IS_EVENT, PREVIOUS_EVENT)
