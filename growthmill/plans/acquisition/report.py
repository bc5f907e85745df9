"""Batch job that writes the marketing report: data quality audits, cleaned inputs and acquisition metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from growthmill.operators.audits import duplicate_counts, count_conflicts_by_owner
from growthmill.operators.reshaping import union_with_label
from growthmill.plans import REPORTING_DAY
from growthmill.plans.acquisition import attribution, feed_checks, metrics
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import read_table, table_path

INPUTS = ("installs", "cards", "costs")


def run(
    spark: SparkSession, input_dir: str, output_dir: str, today: dt.date = REPORTING_DAY
) -> DataFrame:
    """Write the report and return its ROI table.

    Cleaned installs and first installs are expensive to compute, so each is written once and reused across metrics.
    The cleaned tables are also registered as the temp views ``installs_clean`` and ``cards_clean``.
    """
    report = ReportFolder(
        spark, output_dir, [table_path(input_dir, name) for name in INPUTS], today=today
    )
    raw_tables = {name: read_table(spark, input_dir, name) for name in INPUTS}
    installs, cards, costs = raw_tables.values()

    prepared = report.write_all(
        installs_clean=lambda: attribution.clean_installs(installs),
        cards_clean=lambda: attribution.deduplicate_cards(cards),
        duplicates=lambda: union_with_label(
            {name: duplicate_counts(table) for name, table in raw_tables.items()}
        ),
        install_id_conflicts=lambda: count_conflicts_by_owner(
            installs, "install_id", "user_id"
        ),
    )
    cleaned_installs = prepared["installs_clean"]
    distinct_cards = prepared["cards_clean"]
    cleaned_installs.createOrReplaceTempView(attribution.CLEAN_INSTALLS_VIEW)
    distinct_cards.createOrReplaceTempView(attribution.CLEAN_CARDS_VIEW)
    first_installs = report.write(
        "first_installs", lambda: attribution.first_installs(cleaned_installs)
    )

    results = report.write_all(
        roi_by_source=lambda: metrics.roi_by_source(
            first_installs, distinct_cards, costs
        ),
        cac_by_cohort=lambda: metrics.cac_by_cohort(
            first_installs, distinct_cards, costs
        ),
        conversion_detail=lambda: metrics.conversion_detail(first_installs, cards),
        conversion_overall=lambda: metrics.conversion_overall(first_installs, cards),
        reinstall_rate_daily=lambda: metrics.reinstall_rate_daily(
            cleaned_installs, first_installs
        ),
        missing_dates=lambda: feed_checks.find_missing_dates(
            cleaned_installs, cards, costs
        ),
        recent_activations=lambda: metrics.recent_activations(distinct_cards, today),
        approval_rates=lambda: metrics.approval_rates(distinct_cards),
    )
    report.write_all(
        conversion_daily=lambda: metrics.conversion_daily(results["conversion_detail"]),
        conversion_daily_by_os=lambda: metrics.conversion_daily_by_os(
            results["conversion_detail"]
        ),
        conversion_by_os=lambda: metrics.conversion_by_os(results["conversion_detail"]),
        reinstall_rate_by_source=lambda: metrics.reinstall_rate_by_source(
            results["reinstall_rate_daily"]
        ),
    )
    return metrics.sort_with_total_last(results["roi_by_source"])
