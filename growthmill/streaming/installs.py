"""Streaming jobs for the install and card feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from growthmill.operators.audits import has_multiple_values
from growthmill.operators.joins import join_within_days, lookup_join
from growthmill.operators.reshaping import count_rows, union_by_name
from growthmill.plans.acquisition.attribution import ATTRIBUTION_DAYS, first_installs
from growthmill.sources.stored import AggregateTable, StoredTable
from growthmill.sources.tables import SCHEMAS
from growthmill.streaming.distinct_log import DistinctLog
from growthmill.streaming.live_table import LiveTable, get_rocksdb_state_config
from growthmill.workspace import materialize, materialize_and_measure, run_concurrently


class FirstInstalls(LiveTable):
    """Maintain each user's first install, excluding contested install IDs (those shared by multiple users).

    Streaming state tracks which IDs are contested and the table keeps a running minimum, so a typical batch does
    not scan the install history. However, an ID can become contested long after it was attributed. Its installs are
    then retracted, and the affected users' next installs are looked up in the history from that ID's earliest date.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._history = StoredTable(
            spark, f"{path}/installs", SCHEMAS["installs"], sort_by=["installed_date"]
        )
        self._contested = StoredTable(
            spark, f"{path}/contested_ids", "install_id bigint"
        )
        schema = "user_id string, install_id bigint, installed_date date, traffic_source string, os string"
        self.table = AggregateTable(
            spark, f"{path}/first_installs", schema, self._earliest_uncontested
        )

    def stream_settings(self) -> Mapping[str, str]:
        return get_rocksdb_state_config(self.spark)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Union each batch's installs with one row of cumulative statistics per install ID in the batch."""
        (installs,) = streams
        id_stats = installs.groupBy("install_id").agg(
            has_multiple_values("user_id").alias("is_contested"),
            count("*").alias("rows_so_far"),
            F.min("installed_date").alias("installed_date"),
        )
        return union_by_name([installs, id_stats])

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        installs = batch_df.filter(col("rows_so_far").isNull()).select(
            *self._history.columns
        )
        contested = batch_df.filter("is_contested").select(
            "install_id", "rows_so_far", "installed_date"
        )
        batch_counts = count_rows(installs, ["install_id"], "rows_in_batch")
        seen_in_earlier_batch = col("rows_so_far") > col("rows_in_batch")
        newly_contested, metrics = materialize_and_measure(
            contested.join(
                self._contested.read(before=batch_id), "install_id", "left_anti"
            ).join(batch_counts, "install_id"),
            since=F.min(when(seen_in_earlier_batch, col("installed_date"))),
        )
        uncontested = lookup_join(
            installs, contested.select("install_id"), ["install_id"], "left_anti"
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._history.append(uncontested, batch_id),
                lambda: self._contested.append(newly_contested, batch_id),
            ],
        )
        fallbacks = (
            [self._fallbacks(newly_contested, metrics["since"], batch_id)]
            if metrics["since"]
            else []
        )
        self.table.upsert(
            union_by_name([self._history.read_batch(batch_id), *fallbacks]), batch_id
        )

    def _fallbacks(
        self, newly_contested: DataFrame, since: dt.date, batch_id: str
    ) -> DataFrame:
        """Return the remaining uncontested installs of users affected by a newly contested ID.

        Installs before ``since`` can be skipped: a user who has one already has the correct first install.
        """
        recent_installs = self._history.read(before=batch_id).filter(
            col("installed_date") >= since
        )
        retracted = lookup_join(
            recent_installs.select("install_id", "user_id"),
            newly_contested,
            ["install_id"],
            "left_semi",
        )
        affected_users = materialize(retracted.select("user_id").distinct())
        candidates = lookup_join(
            recent_installs, affected_users, ["user_id"], "left_semi", null_safe=True
        )
        return lookup_join(
            candidates,
            self._contested.read(),
            ["install_id"],
            "left_anti",
            sample_from=recent_installs,
        )

    def _earliest_uncontested(self, installs: DataFrame) -> DataFrame:
        """Return each user's earliest uncontested install.

        An ID is retracted only once its batch is fully committed, because the fallbacks are written last.
        """
        pending_batches = set(self._contested.batches()) - set(self.table.batches())
        retracted_ids = self._contested.read(before=min(pending_batches, default=None))
        return first_installs(
            lookup_join(installs, retracted_ids, ["install_id"], "left_anti")
        )


class InstallActivations(LiveTable):
    """Join each install to the cards its user activates within ``days``, regardless of arrival order.

    Pass the install stream first and the card stream second. Each side's new rows are joined to the other side's
    stored rows within the date window, so every match is emitted in exactly one batch without streaming state.
    """

    def __init__(
        self, spark: SparkSession, path: str, days: int = ATTRIBUTION_DAYS
    ) -> None:
        super().__init__(spark, path)
        self.days = days
        install_schema = "user_id string, install_id bigint, installed_date date"
        self._installs = DistinctLog(
            spark, f"{path}/installs", install_schema, "installed_date"
        )
        self._cards = DistinctLog(
            spark, f"{path}/cards", SCHEMAS["cards"], "activated_card_date"
        )
        self.table = StoredTable(
            spark,
            f"{path}/activations",
            f"{install_schema}, activated_card_date date, credit_limit_amount decimal(12,2), days_to_activation int",
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        installs, cards = streams
        events = union_by_name(
            [installs.select("user_id", "install_id", "installed_date"), cards]
        )
        return events.filter(col("user_id").isNotNull())

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        # Each log keeps only rows where its date column is non-null, which splits the union back into two feeds.
        install_dates, card_dates = run_concurrently(
            self.spark,
            [
                lambda: self._installs.add(batch_df, batch_id),
                lambda: self._cards.add(batch_df, batch_id),
            ],
        )
        candidate_cards = self._cards.read(
            self._within_reach(install_dates, direction=1)
        )
        earlier_installs = self._installs.read(
            self._within_reach(card_dates, direction=-1), before=batch_id
        )
        matches = run_concurrently(
            self.spark,
            [
                lambda: self._match(self._installs.added_by(batch_id), candidate_cards),
                lambda: self._match(earlier_installs, self._cards.added_by(batch_id)),
            ],
        )
        self.table.append(union_by_name(matches), batch_id)

    def _within_reach(self, days: Iterable[dt.date], direction: int) -> set[dt.date]:
        ordinals = {
            day.toordinal() + direction * offset
            for day in days
            for offset in range(self.days + 1)
        }
        return {
            dt.date.fromordinal(ordinal)
            for ordinal in ordinals
            if 1 <= ordinal <= dt.date.max.toordinal()
        }

    def _match(self, installs: DataFrame, cards: DataFrame) -> DataFrame:
        pairs = join_within_days(
            installs,
            cards,
            ["user_id"],
            "installed_date",
            "activated_card_date",
            self.days,
        )
        return pairs.withColumn(
            "days_to_activation", datediff("activated_card_date", "installed_date")
        )
