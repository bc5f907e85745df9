"""Acquisition queries over a data directory containing ``installs``, ``cards`` and ``costs``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from growthmill.operators.audits import count_conflicts_by_owner
from growthmill.plans import REPORTING_DAY
from growthmill.plans.acquisition import attribution, feed_checks, metrics, report
from growthmill.sources.tables import read_table, read_tables
from growthmill.workspace import create_scratch_folder


def _load_clean_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.clean_installs(read_table(spark, data_dir, "installs"))


def _load_first_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.first_installs(_load_clean_installs(spark, data_dir))


def _load_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.deduplicate_cards(read_table(spark, data_dir, "cards"))


def _load_conversion_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.conversion_detail(
        _load_first_installs(spark, data_dir), read_table(spark, data_dir, "cards")
    )


def _load_attribution_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _load_first_installs(spark, data_dir),
        _load_distinct_cards(spark, data_dir),
        read_table(spark, data_dir, "costs"),
    )


def acquisition_report(
    spark: SparkSession, data_dir: str, today: dt.date = REPORTING_DAY
) -> DataFrame:
    """Run the full marketing report in a scratch directory and return its ROI table."""
    return report.run(
        spark, data_dir, create_scratch_folder(spark, "acquisition"), today
    )


def clean_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs without conflicting IDs or duplicates, and register the ``installs_clean`` temp view."""
    cleaned_installs = _load_clean_installs(spark, data_dir)
    cleaned_installs.createOrReplaceTempView(attribution.CLEAN_INSTALLS_VIEW)
    return cleaned_installs


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated cards and register the ``cards_clean`` temp view."""
    distinct_cards = _load_distinct_cards(spark, data_dir)
    distinct_cards.createOrReplaceTempView(attribution.CLEAN_CARDS_VIEW)
    return distinct_cards


def install_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return install IDs shared by multiple users, along with their user IDs."""
    return feed_checks.install_id_conflicts(read_table(spark, data_dir, "installs"))


def install_id_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return install ID conflicts as one row per ID and user, which keeps row size bounded."""
    return count_conflicts_by_owner(
        read_table(spark, data_dir, "installs"), "install_id", "user_id"
    )


def install_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of users linked by shared install IDs."""
    return feed_checks.find_identity_clusters(read_table(spark, data_dir, "installs"))


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which the install, card or spend feed has no rows."""
    return feed_checks.find_missing_dates(
        _load_clean_installs(spark, data_dir),
        *read_tables(spark, data_dir, "cards", "costs"),
    )


def reinstall_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reinstall rate by date and traffic source."""
    cleaned_installs = _load_clean_installs(spark, data_dir)
    return metrics.reinstall_rate_daily(
        cleaned_installs, attribution.first_installs(cleaned_installs)
    )


def reinstall_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traffic sources by reinstall rate."""
    return metrics.reinstall_rate_by_source(reinstall_rate_daily(spark, data_dir))


def conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-day install-to-card conversion rate by install date."""
    return metrics.conversion_daily(_load_conversion_detail(spark, data_dir))


def conversion_daily_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-day install-to-card conversion rate by install date and operating system."""
    return metrics.conversion_daily_by_os(_load_conversion_detail(spark, data_dir))


def conversion_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operating systems by 7-day install-to-card conversion rate."""
    return metrics.conversion_by_os(_load_conversion_detail(spark, data_dir))


def conversion_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall 3-day install-to-card conversion rate."""
    return metrics.conversion_overall(
        _load_first_installs(spark, data_dir), read_table(spark, data_dir, "cards")
    )


def activation_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days to first card activation for each traffic source."""
    return metrics.activation_delays(
        _load_first_installs(spark, data_dir), read_table(spark, data_dir, "cards")
    )


def cac_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquisition cost per card for each daily cohort, lowest first."""
    return metrics.cac_by_cohort(*_load_attribution_inputs(spark, data_dir))


def recent_activations(
    spark: SparkSession, data_dir: str, today: dt.date = REPORTING_DAY
) -> DataFrame:
    """Count the cards activated between ten days ago and ``today``, inclusive."""
    return metrics.recent_activations(_load_distinct_cards(spark, data_dir), today)


def approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of cards with a credit limit above 0 and above 60."""
    return metrics.approval_rates(_load_distinct_cards(spark, data_dir))


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first install, reinstall count, and cards and revenue in the 7-day attribution window."""
    attributed = attribution.attribute_first_touch(
        _load_first_installs(spark, data_dir), _load_distinct_cards(spark, data_dir)
    )
    return attributed.withColumnRenamed("cards", "cards_7d")


def roi_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROI per traffic source and overall, without writing the full report."""
    return metrics.sort_with_total_last(
        metrics.roi_by_source(*_load_attribution_inputs(spark, data_dir))
    )


def acquisition_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, new users, cards, revenue and cost per card by date and traffic source."""
    scorecard = metrics.daily_scorecard(*_load_attribution_inputs(spark, data_dir))
    return scorecard.withColumnRenamed("cards", "cards_7d")


def approx_distinct_installers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users for each traffic source."""
    return metrics.source_reach(read_table(spark, data_dir, "installs"))
