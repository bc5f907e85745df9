"""Shared constants and column expressions for billing events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRIAL, PURCHASE, CANCELLATION, REFUND = EVENT_NAMES = (
    "trial",
    "purchase",
    "cancellation",
    "refund",
)

# Composite key that identifies a subscription by user and product.
SUBSCRIPTION_KEY = ["uuid", "product_id"]


def is_event(*event_names: str) -> Column:
    """Return a predicate that is true when ``event_name`` exactly matches one of ``event_names``."""
    return col("event_name").isin(*event_names)


def value_for_events(column: str, *event_names: str) -> Column:
    """Return ``column`` for the given event names and null otherwise, for conditional aggregation."""
    return when(is_event(*event_names), col(column))
