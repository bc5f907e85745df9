"""Streaming jobs must match the batch result despite out-of-order data and mid-batch failures."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from growthmill.plans.acquisition.sql import FIRST_INSTALLS
from growthmill.plans.billing.sql import DAILY_JOB_REVENUE
from growthmill.plans.subscriptions.sql import SUBSCRIPTION_STATES
from growthmill.sources.feeds import Feed, replay_table
from growthmill.sources.tables import read_tables, table_path
from growthmill.streaming import jobs, sql
from growthmill.streaming.clicks import ClickRevenue, DistinctClicks, hourly_activity
from growthmill.streaming.experiment import ConversionMonitor
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    sample_data_dir,
    write_tables,
)

OLD_TIMESTAMP = 1_000_000_000

# Job name -> (result table, reference SQL, optional transform applied before the comparison).
EXPECTED = {
    "click-revenue": ("revenue", DAILY_JOB_REVENUE, None),
    "distinct-clicks": ("clicks", sql.HOURLY_DISTINCT_CLICKS, hourly_activity),
    "first-installs": ("first_installs", FIRST_INSTALLS, None),
    "install-activations": ("activations", sql.INSTALL_ACTIVATIONS, None),
    "subscription-states": ("subscriptions", SUBSCRIPTION_STATES, None),
    "conversion-monitor": ("figures", sql.CONVERSION_WITH_ERROR, None),
}


@pytest.mark.parametrize("job", jobs.LIVE_JOBS)
def test_result_matches_sql_after_out_of_order_data_and_restarts(
    spark, tmp_path, stopped_while_writing, job
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    _, feeds, static_tables = jobs.LIVE_JOBS[job]
    result_table, reference_sql, transform = EXPECTED[job]

    def write_input_part(table_names, part, num_parts):
        for name in table_names:
            table = pq.read_table(table_path(sample_data_dir("sf0.001"), name))
            indices = random.Random(name).sample(range(len(table)), len(table))
            (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(pa.array(indices[part::num_parts])),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )

    def run_job():
        return jobs.run(spark, job, str(data_dir), str(output_dir), files_per_batch=1)

    original_conf = spark.conf.getAll
    write_input_part(static_tables, 0, num_parts=1)
    write_input_part(feeds, 0, num_parts=3)
    write_input_part(feeds, 1, num_parts=3)
    with stopped_while_writing(f"/out/{result_table}/", "batch-1"):
        run_job()
    run_job()
    # Simulate a second failure, after the tables are written but before Spark commits the batch to the checkpoint.
    for commit_file in (output_dir / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    write_input_part(feeds, 2, num_parts=3)
    for late_file in data_dir.glob("*/2.parquet"):
        os.utime(late_file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    result = run_job()
    assert_matches_sql(
        transform(result) if transform else result, str(data_dir), reference_sql
    )
    assert spark.conf.getAll == original_conf


def test_stream_config_does_not_leak_into_shared_session(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", pytest.fail)
    query = ConversionMonitor(spark, str(tmp_path)).start(
        replay_table(spark, awkward_data, "ab_users").stream()
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2


def test_start_raises_when_table_exists_without_checkpoint(spark, tmp_path):
    job = DistinctClicks(spark, str(tmp_path))
    job.apply(make_df(spark, "job_clicks", [(1, "2025-01-01")]), "batch-0")
    with pytest.raises(RuntimeError, match="start afresh"):
        job.start(Feed(spark, str(tmp_path), "job_clicks").stream())


def test_small_batch_is_deduplicated_against_large_log(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    (clicks,) = read_tables(session, sample_data_dir("sf0.01"), "job_clicks")
    job = DistinctClicks(session, str(tmp_path))
    job.apply(clicks, "history")
    existing_row = job.read().first()
    new_row = (-1, existing_row["date_time"])
    job.apply(
        make_df(session, "job_clicks", [tuple(existing_row), new_row, new_row]), "small"
    )
    assert_rows(job.table.read_batch("small").drop("day"), [new_row])


def test_small_batch_uses_only_prices_for_its_job_ids(spark, tmp_path):
    session = spark.newSession()
    data_dir = write_tables(tmp_path / "data")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    for name in ("job_clicks", "jobs", "price_log"):
        table = pq.read_table(table_path(sample_data_dir("sf0.01"), name))
        pq.write_table(
            table[-200:] if name == "job_clicks" else table, table_path(data_dir, name)
        )
    clicks, *price_tables = read_tables(
        session, data_dir, "job_clicks", "jobs", "price_log"
    )
    revenue_job = ClickRevenue(session, str(tmp_path / "out"), *price_tables)
    revenue_job.apply(clicks, "only")
    assert_matches_sql(revenue_job.read(), data_dir, DAILY_JOB_REVENUE)
