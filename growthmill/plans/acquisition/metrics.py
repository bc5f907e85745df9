"""Reinstall, conversion, customer acquisition cost (CAC) and ROI metrics.

The metrics intentionally use three different card attribution rules:

===========  ==========  =========================
Metric       Cards       Activated before install
===========  ==========  =========================
Conversion   all rows    included
CAC          distinct    included
ROI          distinct    excluded
===========  ==========  =========================
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    desc,
    greatest,
    lit,
    when,
)

from growthmill.functions.numbers import (
    money_ratio,
    money_sum,
    null_to_zero,
    rounded_percent,
)
from growthmill.operators.reshaping import count_rows, union_by_name
from growthmill.operators.sketches import estimate_cumulative_distinct
from growthmill.plans.acquisition.attribution import (
    ATTRIBUTION_DAYS,
    REVENUE,
    REVENUE_SHARE,
    attribute_first_touch,
    with_card_activations,
)

TOTAL_LABEL = "total"


def _select_new_users(first_installs: DataFrame, *extra_cols: str) -> DataFrame:
    return first_installs.select(
        *dict.fromkeys(["user_id", "installed_date", *extra_cols])
    )


def roll_up_rates(rates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Re-aggregate rates to a coarser grain. The last three columns must be denominator, numerator and percentage."""
    denominator_col, numerator_col, rate_col = rates.columns[-3:]
    sums = rates.groupBy(*group_cols).agg(
        F.sum(denominator_col).alias(denominator_col),
        F.sum(numerator_col).alias(numerator_col),
    )
    return sums.withColumn(
        rate_col, rounded_percent(col(numerator_col), col(denominator_col))
    )


def reinstall_rates(
    cleaned_installs: DataFrame, first_installs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the percentage of installs in each group that are reinstalls.

    Subtracting first installs from total installs avoids ranking the installs of high-volume users.
    """
    total = col("total_installs")
    reinstalls = col("reinstall_count")
    return (
        union_by_name(
            [
                cleaned_installs.select(*group_cols, lit(1).alias("install")),
                first_installs.select(*group_cols, lit(1).alias("first")),
            ]
        )
        .groupBy(*group_cols)
        .agg(
            count("install").alias("total_installs"),
            count("first").alias("first_installs"),
        )
        .select(
            *group_cols, total, (total - col("first_installs")).alias("reinstall_count")
        )
        .withColumn("reinstall_rate_percent", rounded_percent(reinstalls, total))
    )


def reinstall_rate_daily(
    cleaned_installs: DataFrame, first_installs: DataFrame
) -> DataFrame:
    """Compute the reinstall rate by date and traffic source."""
    rates = reinstall_rates(
        cleaned_installs, first_installs, ["installed_date", "traffic_source"]
    )
    return rates.orderBy("installed_date", asc_nulls_last("traffic_source"))


def reinstall_rate_by_source(daily_rates: DataFrame) -> DataFrame:
    """Roll up :func:`reinstall_rate_daily` by traffic source, highest rate first."""
    rates = roll_up_rates(daily_rates, ["traffic_source"])
    return rates.orderBy(
        desc("reinstall_rate_percent"), asc_nulls_last("traffic_source")
    )


def conversion_rates(
    first_installs: DataFrame,
    cards: DataFrame,
    group_cols: Sequence[str],
    days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Compute the conversion rate from first install to a card activated no later than ``days`` days after it.

    The grain is an install-card pair, so a user's second card increases both numerator and denominator.
    """
    total = null_to_zero(F.sum(greatest("cards", lit(1))))
    activated = null_to_zero(F.sum("cards"))
    return (
        with_card_activations(
            _select_new_users(first_installs, *group_cols),
            cards,
            days,
            count_earlier=True,
        )
        .groupBy(*group_cols)
        .agg(
            total.alias("total_installs"),
            activated.alias(f"activated_within_{days}d"),
            rounded_percent(activated, total).alias("conversion_rate_percent"),
        )
    )


def conversion_detail(first_installs: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute 7-day conversion by install date and OS, including null OS. Feeds the daily and per-OS tables."""
    return conversion_rates(first_installs, cards, ["installed_date", "os"])


def conversion_daily(detail: DataFrame) -> DataFrame:
    """Roll up conversion rates by install date."""
    return roll_up_rates(detail, ["installed_date"]).orderBy("installed_date")


def conversion_daily_by_os(detail: DataFrame) -> DataFrame:
    """Return conversion rates by install date and OS, excluding first installs with a null OS."""
    return detail.filter(col("os").isNotNull()).orderBy("installed_date", "os")


def conversion_by_os(detail: DataFrame) -> DataFrame:
    """Roll up conversion rates by OS, highest first, excluding first installs with a null OS."""
    return roll_up_rates(detail.filter(col("os").isNotNull()), ["os"]).orderBy(
        desc("conversion_rate_percent"), "os"
    )


def conversion_overall(
    first_installs: DataFrame, cards: DataFrame, days: int = 3
) -> DataFrame:
    """Return a single row with the conversion rate of all first installs within ``days`` days."""
    return conversion_rates(first_installs, cards, [], days).withColumnRenamed(
        "total_installs", "total_first_installs"
    )


def activation_delays(first_installs: DataFrame, cards: DataFrame) -> DataFrame:
    """Count users by source and days from first install to first card, to help choose an attribution window.

    The delay is negative if the card predates the install. ``cumulative_pct`` is the cumulative percentage of the
    source's activated users.
    """
    first_cards = (
        cards.groupBy("user_id")
        .agg(F.min("activated_card_date").alias("activated"))
        .dropna()
    )
    delay_days = datediff("activated", "installed_date").alias("days_to_activation")
    counts = count_rows(
        first_installs.join(first_cards, "user_id"),
        ["traffic_source", delay_days],
        "users",
    )
    # Each source has one row per distinct delay, so a window partition is bounded by twice the date range in days.
    source_window = Window.partitionBy("traffic_source")
    cumulative_users = F.sum("users").over(source_window.orderBy("days_to_activation"))
    total_users = F.sum("users").over(source_window)
    return counts.withColumn(
        "cumulative_pct", rounded_percent(cumulative_users, total_users)
    )


def cac_by_cohort(
    first_installs: DataFrame,
    distinct_cards: DataFrame,
    costs: DataFrame,
    days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Compute spend per activated card for each daily cohort, lowest first. Dates with no spend rows are omitted."""
    spend = costs.groupBy(col("cost_date").alias("cohort_date")).agg(
        money_sum("cost_amount").alias("total_cost")
    )
    activations = (
        with_card_activations(
            _select_new_users(first_installs), distinct_cards, days, count_earlier=True
        )
        .groupBy(col("installed_date").alias("cohort_date"))
        .agg(F.sum("cards").alias("activated_users"))
    )
    return (
        spend.join(activations, "cohort_date", "left")
        .fillna({"activated_users": 0})
        .withColumn("cac", money_ratio(col("total_cost"), col("activated_users")))
        .orderBy(asc_nulls_last("cac"), "cohort_date")
    )


def recent_activations(
    distinct_cards: DataFrame, today: dt.date, days: int = 10
) -> DataFrame:
    """Return a single row counting the cards activated between ``days`` days ago and ``today``, inclusive."""
    is_recent = col("activated_card_date").between(today - dt.timedelta(days), today)
    return distinct_cards.filter(is_recent).agg(
        count("*").alias(f"activated_cards_last_{days}_days")
    )


def approval_rates(
    distinct_cards: DataFrame, thresholds: Sequence[int] = (0, 60)
) -> DataFrame:
    """Return a single row with the count and percentage of cards whose credit limit exceeds each threshold.

    Cards with a null limit are included in the denominator.
    """
    aggregations = [count("*").alias("total_users")]
    for threshold in thresholds:
        suffix = f"_above_{threshold}" if threshold else ""
        approved = F.sum(when(col("credit_limit_amount") > threshold, 1).otherwise(0))
        aggregations.append(approved.alias(f"approved{suffix}_users"))
        aggregations.append(
            rounded_percent(approved, count("*")).alias(
                f"approval_rate{suffix}_percent"
            )
        )
    return distinct_cards.agg(*aggregations)


def roi_by_source(
    first_installs: DataFrame,
    distinct_cards: DataFrame,
    costs: DataFrame,
    days: int = ATTRIBUTION_DAYS,
    revenue_share: Decimal = REVENUE_SHARE,
) -> DataFrame:
    """Compute ROI per traffic source and overall, using first-touch revenue attribution.

    Spend and revenue with a null source stay in separate rows because they may be unrelated. A real source could
    also be named ``total``, so ``is_total`` flags the grand total row.
    """
    cost = col("total_cost")
    revenue = col("total_revenue")
    attributed = attribute_first_touch(
        _select_new_users(first_installs, "traffic_source"),
        distinct_cards,
        days,
        revenue_share,
    )
    source_spend = costs.groupBy("traffic_source").agg(
        money_sum("cost_amount").alias("total_cost")
    )
    source_revenue = (
        attributed.filter(col("cards") > 0)
        .groupBy("traffic_source")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    source_totals = source_spend.join(
        source_revenue, "traffic_source", "full"
    ).withColumns(
        {
            "total_cost": null_to_zero(cost),
            "total_revenue": null_to_zero(revenue).cast(REVENUE),
        }
    )
    grand_total = source_totals.agg(
        lit(TOTAL_LABEL), money_sum(cost), F.sum(revenue).cast(REVENUE), lit(True)
    )
    all_totals = source_totals.withColumn("is_total", lit(False)).union(grand_total)
    return all_totals.withColumn("roi", money_ratio(revenue - cost, cost))


def sort_with_total_last(roi: DataFrame) -> DataFrame:
    """Sort an ROI table by source for display, with the grand total last, and drop the ``is_total`` flag."""
    return roi.orderBy("is_total", asc_nulls_last("traffic_source"), "total_cost").drop(
        "is_total"
    )


def daily_scorecard(
    first_installs: DataFrame, distinct_cards: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute spend, new users, cards, revenue and CAC for each date and source with new users or spend."""
    attributed = attribute_first_touch(
        _select_new_users(first_installs, "traffic_source"), distinct_cards
    )
    new_users = attributed.withColumns(
        {"cohort_date": col("installed_date"), "new_user": lit(1)}
    )
    return (
        union_by_name([new_users, costs.withColumnRenamed("cost_date", "cohort_date")])
        .groupBy("cohort_date", "traffic_source")
        .agg(
            null_to_zero(money_sum("cost_amount")).alias("total_cost"),
            count("new_user").alias("first_installs"),
            null_to_zero(F.sum("cards")).alias("cards"),
            null_to_zero(F.sum("revenue")).cast(REVENUE).alias("total_revenue"),
        )
        .withColumn("cac", money_ratio(col("total_cost"), col("cards")))
    )


def source_reach(installs: DataFrame) -> DataFrame:
    """Compute raw install counts and approximate daily and cumulative distinct users by traffic source and date."""
    reach = estimate_cumulative_distinct(
        installs, ["traffic_source"], "installed_date", "user_id"
    )
    return reach.toDF(
        "traffic_source",
        "installed_date",
        "install_rows",
        "daily_users",
        "users_to_date",
    )
