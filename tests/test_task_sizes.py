"""Task count, not task size, must grow with click volume, even when the session has few shuffle partitions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from growthmill.operators import skew
from growthmill.streaming.clicks import DistinctClicks, hourly_activity
from growthmill.streaming.distinct_log import DistinctLog
from tests.support import assert_rows, make_df, largest_partition_share, physical_plan

ROWS_PER_TASK = 400


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(skew, "GROUPED_ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def shuffled(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture the DataFrames that `spread_by_keys` repartitions for aggregation."""
    captured_dfs = []

    def spread_and_capture(*args):
        captured_dfs.append(skew.spread_by_keys(*args))
        return captured_dfs[-1]

    for module in ("clicks", "distinct_log"):
        monkeypatch.setattr(
            f"growthmill.streaming.{module}.spread_by_keys", spread_and_capture
        )
    return captured_dfs


def make_clicks(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Generate one click for each second of the day in [start, end), cycling through 1,000 job IDs."""
    timestamp_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01 00:00:00')"
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id % 1000 AS job_id", f"{timestamp_expr} AS date_time"
    )


def count_pre_aggregation_partitions(df: DataFrame) -> int:
    """Return the largest shuffle partition count before the first aggregation, or 0 if no hash shuffle precedes it."""
    pre_aggregation_plan = re.split(r"\(\d+\) \w*Aggregate", physical_plan(df))[0]
    return max(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", pre_aggregation_plan)),
        default=0,
    )


def test_large_batch_is_deduplicated_against_history_with_bounded_task_size(
    at_scale, tmp_path, monkeypatch
):
    job = DistinctClicks(at_scale, str(tmp_path))
    appended_dfs = []
    original_append = job.table.append
    monkeypatch.setattr(
        job.table,
        "append",
        lambda df, batch: appended_dfs.append(df) or original_append(df, batch),
    )
    job.apply(make_clicks(at_scale, 0, 12_000), "history")
    new_clicks = make_clicks(at_scale, 12_000, 13_000)
    job.apply(
        make_clicks(at_scale, 0, 2_000).union(new_clicks).union(new_clicks),
        "redelivery",
    )

    history, redelivery = appended_dfs
    assert 12_000 * largest_partition_share(history) < 1.25 * ROWS_PER_TASK
    assert (
        count_pre_aggregation_partitions(redelivery) >= (12_000 + 4_000) / ROWS_PER_TASK
    )
    assert_rows(job.read(), make_clicks(at_scale, 0, 13_000).collect())


def test_hourly_activity_counts_jobs_with_bounded_task_size(at_scale):
    hourly_counts = hourly_activity(make_clicks(at_scale, 0, 14_800))
    assert count_pre_aggregation_partitions(hourly_counts) >= 14_800 / ROWS_PER_TASK
    full_hours = [(f"2025-01-01 0{hour}:00:00", 3_600, 1_000) for hour in range(4)]
    assert_rows(hourly_counts, [*full_hours, ("2025-01-01 04:00:00", 400, 400)])


def test_heavily_duplicated_rows_are_split_across_partitions(
    at_scale, tmp_path, shuffled
):
    hot_rows = [(-1, "2025-01-01 08:00:00"), (None, "2025-01-01 08:00:00")]
    other_clicks = make_clicks(at_scale, 0, 2_000)
    log = DistinctLog(
        at_scale, str(tmp_path), "job_id bigint, date_time timestamp_ntz", "date_time"
    )
    log.add(
        other_clicks.union(make_df(at_scale, "job_clicks", hot_rows * 2_000)), "flood"
    )
    assert largest_partition_share(*shuffled) < 0.15
    assert_rows(log.read(), [*other_clicks.collect(), *hot_rows])


def test_hot_job_id_is_split_across_partitions(at_scale, shuffled):
    hot_key_clicks = make_clicks(at_scale, 0, 3_000).selectExpr(
        "7L AS job_id", "date_time"
    )
    hourly_counts = hourly_activity(
        make_clicks(at_scale, 0, 3_700).union(hot_key_clicks)
    )
    assert largest_partition_share(*shuffled) < 0.15
    assert_rows(
        hourly_counts,
        [("2025-01-01 00:00:00", 6_600, 1_000), ("2025-01-01 01:00:00", 100, 100)],
    )
