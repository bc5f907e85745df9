"""First-touch attribution: clean raw installs and cards, then attribute cards to each user's first install."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, struct

from growthmill.functions.numbers import money_sum, null_to_zero
from growthmill.operators.audits import find_conflicting_keys
from growthmill.operators.joins import lookup_join
from growthmill.operators.ranking import nulls_last

CLEAN_INSTALLS_VIEW = "installs_clean"
CLEAN_CARDS_VIEW = "cards_clean"

ATTRIBUTION_DAYS = 7

# Fraction of a card's credit limit earned as revenue.
REVENUE_SHARE = Decimal("0.01")
REVENUE = "decimal(24,4)"


def clean_installs(installs: DataFrame) -> DataFrame:
    """Drop all rows whose install ID maps to multiple users, then remove exact duplicates."""
    conflicting_ids = find_conflicting_keys(installs, "install_id", "user_id")
    return lookup_join(
        installs, conflicting_ids, ["install_id"], "left_anti"
    ).distinct()


def deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Remove exact duplicate rows."""
    return cards.distinct()


def first_installs(cleaned_installs: DataFrame) -> DataFrame:
    """Return each user's earliest install and the number of subsequent ``reinstalls``.

    Same-day ties are broken by install ID, traffic source and OS, nulls last. Null user IDs count as one user.
    """
    install = struct(
        "installed_date", "install_id", *nulls_last("traffic_source"), *nulls_last("os")
    )
    return (
        cleaned_installs.groupBy("user_id")
        .agg(F.min(install).alias("first"), (count("*") - 1).alias("reinstalls"))
        .select(
            "user_id",
            "first.install_id",
            "first.installed_date",
            "first.traffic_source",
            "first.os",
            "reinstalls",
        )
    )


def with_card_activations(
    first_installs: DataFrame, cards: DataFrame, days: int, count_earlier: bool
) -> DataFrame:
    """Add the number of ``cards`` activated within ``days`` of each first install and their total ``credit_limits``.

    ``count_earlier`` also includes cards activated before the install. Every row of ``cards`` counts, so deduplicate
    it first if the metric requires. Every column of ``first_installs`` is a grouping key, so pass only those needed.
    """
    # Pre-aggregate by day to limit the join input to one row per user and date.
    daily_activations = (
        cards.filter(
            col("user_id").isNotNull() & col("activated_card_date").isNotNull()
        )
        .groupBy(col("user_id").alias("holder"), "activated_card_date")
        .agg(
            count("*").alias("cards"),
            money_sum("credit_limit_amount").alias("credit_limits"),
        )
    )
    delay_days = datediff("activated_card_date", "installed_date")
    in_window = delay_days <= days if count_earlier else delay_days.between(0, days)
    return (
        first_installs.join(
            daily_activations, (col("user_id") == col("holder")) & in_window, "left"
        )
        .groupBy(*first_installs.columns)
        .agg(
            null_to_zero(F.sum("cards")).alias("cards"),
            null_to_zero(money_sum("credit_limits")).alias("credit_limits"),
        )
    )


def attribute_first_touch(
    first_installs: DataFrame,
    distinct_cards: DataFrame,
    days: int = ATTRIBUTION_DAYS,
    revenue_share: Decimal = REVENUE_SHARE,
) -> DataFrame:
    """Attribute to each first install the ``cards`` activated 0 to ``days`` days later and their ``revenue``."""
    attributed = with_card_activations(
        first_installs, distinct_cards, days, count_earlier=False
    )
    return attributed.withColumn(
        "revenue", (col("credit_limits") * lit(revenue_share)).cast(REVENUE)
    ).drop("credit_limits")
