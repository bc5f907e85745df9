"""Skew-tolerant equi-joins and joins with special null semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_date,
    when,
)
from pyspark.sql.types import AtomicType

from growthmill.operators.skew import (
    HotKeys,
    find_hot_keys,
    can_broadcast,
    get_shuffle_partition_count,
)

SALT_COLUMN = "_salt"
MAX_SALTS = 4_096


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` of any size. Supports inner, left, semi and anti joins.

    A lookup within the session's broadcast threshold needs no shuffle and therefore no skew handling. Otherwise,
    hot keys are salted to spread their rows across tasks, and only their lookup rows are replicated for each salt.
    Spark's own skew handling does not cover a lookup that was just aggregated on the join key, the usual case here.

    ``sample_from`` is a table that is cheaper to sample and has the same hot keys as ``facts``. The salt hashes
    every atomic column of ``facts``, so select only the required columns first.
    """
    keys = list(keys)
    hot_keys = (
        HotKeys()
        if can_broadcast(lookup)
        else find_hot_keys(facts if sample_from is None else sample_from, keys)
    )
    if hot_keys:
        salt_count = min(MAX_SALTS, get_shuffle_partition_count(facts))
        # The partition id spreads out duplicate rows. Unlike a random salt, this hash is stable across task retries.
        atomic_columns = [
            field.name
            for field in facts.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salt = pmod(F.hash(spark_partition_id(), *atomic_columns), lit(salt_count))
        facts = facts.withColumn(
            SALT_COLUMN, when(hot_keys.matches(keys), salt).otherwise(0)
        )

        lookup_is_hot = hot_keys.matches(
            [col(key).try_cast(facts.schema.toNullable()[key].dataType) for key in keys]
        )
        last_salt = when(lookup_is_hot, salt_count - 1).otherwise(0)
        lookup = lookup.withColumn(SALT_COLUMN, explode(sequence(lit(0), last_salt)))
        keys.append(SALT_COLUMN)
    joined_df = (
        join_null_safe(facts, lookup, keys, how)
        if null_safe
        else facts.join(lookup, keys, how)
    )
    return joined_df.select(
        *facts.columns,
        *(name for name in joined_df.columns if name not in facts.columns),
    ).drop(SALT_COLUMN)


def join_within_days(
    starts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_date_col: str,
    event_date_col: str,
    days: int,
) -> DataFrame:
    """Join each start row to the events with the same key that occur 0 to ``days`` days later.

    Dates are grouped into buckets one window long, and the bucket is added to the join key. Rows of a hot key are
    therefore compared only with nearby events rather than the key's entire history.
    """

    def date_bucket(date: Column) -> Column:
        return floor(unix_date(date) / (days + 1))

    start_buckets = array_distinct(
        array(
            date_bucket(date_sub(event_date_col, days)),
            date_bucket(col(event_date_col)),
        )
    )
    candidates_df = lookup_join(
        starts.withColumn("_span", date_bucket(col(start_date_col))),
        events.withColumn("_span", explode(start_buckets)),
        [*keys, "_span"],
    )
    return candidates_df.filter(
        datediff(event_date_col, start_date_col).between(0, days)
    ).drop("_span")


def null_aware_anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``excluded_df``, following SQL ``NOT IN`` semantics.

    Null means unknown: null keys are dropped unless ``excluded_df`` is empty, and a null in it excludes every row.
    Spark plans ``NOT IN`` by broadcasting the entire list regardless of size; this uses a regular anti join.
    """
    excluded_count, non_null_count = excluded_df.agg(count("*"), count(key)).first()
    if excluded_count == 0:
        return df
    if non_null_count < excluded_count:
        return df.filter(lit(False))
    return lookup_join(
        df.filter(col(key).isNotNull()),
        excluded_df.select(key).distinct(),
        [key],
        "left_anti",
    )
