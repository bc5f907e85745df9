"""Refresh stored cohort LTV incrementally, without a full recompute."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    create_map,
    explode,
    flatten,
    least,
    lit,
    when,
)

from growthmill.functions.dates import month_start
from growthmill.functions.numbers import MONEY_TOTAL_TYPE, money_sum, null_to_zero
from growthmill.operators.joins import lookup_join
from growthmill.operators.reshaping import union_by_name
from growthmill.plans.ltv import cohorts
from growthmill.plans.ltv.cohorts import (
    COHORT_PERIOD_KEY,
    EVENT_COLUMNS,
    OBSERVED_PERIODS,
)
from growthmill.plans.subscriptions.events import PURCHASE, value_for_events
from growthmill.sources.commits import listing_once
from growthmill.sources.stored import KeyedTable, StoredTable
from growthmill.workspace import (
    materialize,
    materialize_and_measure,
    run_concurrently,
    scratch_scope,
)


class LtvStore:
    """Tables for events, first purchases and LTV, refreshed one batch of new events at a time.

    New events are added to their cohort-period totals. Historical events are reprocessed only for users whose first
    purchase is new or backdated by the batch: their revenue is retracted from the old cohort and added to the new one.
    Events are partitioned by month, so reads are pruned to the observed months of those users' cohorts. The buyers
    table, with one narrow row per buyer, is scanned once per batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        event_schema = "uuid string, event_timestamp timestamp_ntz, revenue_usd decimal(12,2), event_month date"
        self._events = StoredTable(
            spark,
            f"{path}/events",
            event_schema,
            ["event_month"],
            sort_by=["event_timestamp"],
        )
        self._buyers = KeyedTable(
            spark,
            f"{path}/buyers",
            "uuid string, first_purchase_ts timestamp_ntz",
            ["uuid"],
        )
        self._ltv = StoredTable(
            spark,
            f"{path}/ltv",
            "cohort_month date, period_index int, events bigint, "
            f"period_revenue {MONEY_TOTAL_TYPE}, ltv_actual {MONEY_TOTAL_TYPE}",
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current LTV table, or its state before the given batch."""
        return self._ltv.read(before)

    @listing_once()
    @scratch_scope()
    def refresh(self, new_events: DataFrame, batch: str) -> None:
        """Merge new events. Replaying a batch is a no-op; an interrupted batch must be retried before any other."""
        committed = self._ltv.batches()
        if batch in committed:
            return
        if interrupted := set(self._events.batches()) - {*committed, batch}:
            raise RuntimeError(
                f"Finish the stopped refresh {interrupted.pop()!r} before starting another."
            )

        events = new_events.dropna(subset="uuid").withColumn(
            "event_month", month_start(col("event_timestamp"))
        )
        (buyers, scan_bounds), _ = run_concurrently(
            self.spark,
            [
                lambda: self._buyers_among(events, batch),
                lambda: self._events.append(events, batch),
            ],
        )
        changed_buyers = buyers.filter(_first_purchase_changed())
        tasks = [
            lambda: self._buyers.upsert(changed_buyers, batch),
            lambda: _compute_cohort_deltas(events, buyers),
        ]
        if committed:
            tasks.append(lambda: self._moves(changed_buyers, batch, **scan_bounds))
        _, *deltas = run_concurrently(self.spark, tasks)
        period_totals = (
            union_by_name([self.read(before=batch), *deltas])
            .groupBy(*COHORT_PERIOD_KEY)
            .agg(
                F.sum("events").alias("events"),
                null_to_zero(money_sum("period_revenue")).alias("period_revenue"),
            )
            .filter(col("events") > 0)
        )
        self._ltv.replace(cohorts.with_cumulative_ltv(period_totals), batch)

    def _buyers_among(
        self, events: DataFrame, batch: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Return the batch's users who have ever purchased, with their updated and previous first purchase times.

        Also return scan bounds for changed buyers: their cohorts' observed ``months`` and their ``earliest`` purchase.
        """
        users = materialize(
            events.groupBy("uuid").agg(
                F.min(value_for_events("event_timestamp", PURCHASE)).alias("offered")
            )
        )
        existing_buyers = self._buyers.read_keys(users, before=batch).toDF(
            "uuid", "replaced_ts"
        )
        first_purchase_ts = least("offered", "replaced_ts").alias("first_purchase_ts")
        buyers = users.join(existing_buyers, "uuid", "left").select(
            "uuid", first_purchase_ts, "replaced_ts"
        )
        cohort_months = (
            month_start(col(name)) for name in ("first_purchase_ts", "replaced_ts")
        )
        observed_months = array(
            *(
                add_months(month, period)
                for month in cohort_months
                for period in range(OBSERVED_PERIODS)
            )
        )
        return materialize_and_measure(
            buyers.dropna(subset="first_purchase_ts"),
            months=array_compact(
                array_distinct(
                    flatten(
                        collect_set(when(_first_purchase_changed(), observed_months))
                    )
                )
            ),
            earliest=F.min(
                when(_first_purchase_changed(), col("first_purchase_ts"))
            ).cast("string"),
        )

    def _moves(
        self,
        changed_buyers: DataFrame,
        batch: str,
        months: Collection[dt.date],
        earliest: str | None,
    ) -> DataFrame:
        is_in_range = col("event_timestamp") >= lit(earliest).cast("timestamp_ntz")
        history = lookup_join(
            self._events.read(batch, months).filter(is_in_range).select(*EVENT_COLUMNS),
            changed_buyers,
            ["uuid"],
        )
        first_purchase_by_sign = create_map(
            lit(-1), "replaced_ts", lit(1), "first_purchase_ts"
        )
        signed_events = cohorts.with_cohort_period(
            history.select(
                *EVENT_COLUMNS,
                explode(first_purchase_by_sign).alias("events", "first_purchase_ts"),
            )
        )
        return signed_events.select(
            *COHORT_PERIOD_KEY,
            "events",
            (col("events") * col("revenue_usd")).alias("period_revenue"),
        )


def _first_purchase_changed() -> Column:
    return ~col("first_purchase_ts").eqNullSafe(col("replaced_ts"))


def _compute_cohort_deltas(events: DataFrame, buyers: DataFrame) -> DataFrame:
    cohort_events = cohorts.assign_cohorts(events.select(*EVENT_COLUMNS), buyers)
    return cohort_events.select(
        *COHORT_PERIOD_KEY,
        lit(1).alias("events"),
        col("revenue_usd").alias("period_revenue"),
    )
