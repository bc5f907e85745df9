"""Data quality checks for the install, card and spend feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from growthmill.operators.audits import summarize_key_conflicts, find_missing_days
from growthmill.operators.components import connected_components
from growthmill.operators.joins import lookup_join


def install_id_conflicts(installs: DataFrame) -> DataFrame:
    """Return install IDs shared by multiple users, listing each row's user ID, ordered by descending user count."""
    conflicts = summarize_key_conflicts(installs, "install_id", "user_id").toDF(
        "install_id", "user_count", "user_ids"
    )
    return conflicts.orderBy(desc("user_count"), "install_id")


def find_identity_clusters(installs: DataFrame) -> DataFrame:
    """Cluster users who are linked, directly or transitively, by shared install IDs.

    Linking each user to the install ID's minimum user ID gives the same connected components as linking every pair.
    """
    install_users = installs.select("install_id", "user_id").dropna()
    shared_ids = (
        install_users.groupBy("install_id")
        .agg(F.min("user_id").alias("smallest"), F.max("user_id").alias("largest"))
        .filter(col("smallest") != col("largest"))
    )
    edges = lookup_join(install_users, shared_ids, ["install_id"]).select(
        "user_id", "smallest"
    )
    return connected_components(edges).toDF("user_id", "cluster_id", "cluster_users")


def find_missing_dates(
    cleaned_installs: DataFrame, cards: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return the dates on which a feed has no rows. A date with only conflicting install IDs counts as missing."""
    return find_missing_days(
        {
            "installs": cleaned_installs.select("installed_date"),
            "cards": cards.select("activated_card_date"),
            "costs": costs.select("cost_date"),
        }
    )
