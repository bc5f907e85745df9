"""Sliced running computations against a plain window, pandas and a search through all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, lit

from growthmill.operators.ordered import (
    asof_join,
    running_first,
    forward_fill,
    running_last,
    running_sum,
    with_running_aggregates,
)
from tests.support import assert_rows, make_df, largest_partition_share


@pytest.fixture(scope="module")
def rows(at_scale):
    """Two hot keys, one of them null, whose values are so rare that most slices have none."""
    return at_scale.range(30_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 4 < 2 THEN 'hot' WHEN id % 4 = 2 THEN string(id % 101) END AS key",
        "TIMESTAMP_NTZ'2024-03-10 02:00:00' + make_dt_interval(0, 0, 0, (id * 7919 % 30011) * 0.000001) AS time",
        "if(id % 1777 < 2, id, NULL) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_slices_give_the_results_of_one_window(rows, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("time")
    sliced = with_running_aggregates(
        rows,
        keys,
        ["time"],
        {"a": running_sum(value), "b": running_last(value), "c": running_first(value)},
    )
    plain = rows.select(
        "*",
        *(
            f.over(window)
            for f in (F.sum(value), last(value, True), first(value, True))
        ),
    )
    assert_rows(sliced, plain.collect())
    assert largest_partition_share(sliced) < 0.3


def test_a_mass_of_copies_is_numbered_by_many_tasks(at_scale):
    copies = at_scale.range(20_000, numPartitions=4).selectExpr(
        "1 AS key", "if(id < 19000, 5, id - 19500) AS time"
    )
    numbered = with_running_aggregates(
        copies, ["key"], ["time"], {"number": running_sum(lit(1))}
    )
    in_order = numbered.toPandas().sort_values("number")
    assert list(in_order.columns) == ["key", "time", "number"]
    assert in_order["number"].tolist() == list(range(1, 20_001))
    assert in_order["time"].is_monotonic_increasing
    assert largest_partition_share(numbered) < 0.3


def test_forward_fill_equals_pandas_despite_gaps_in_the_order(at_scale):
    table = at_scale.range(4_000).selectExpr(
        "-id * id * id AS position",
        "if(id % 997 = 3 OR id < 50, string(id), NULL) AS value",
        "id AS payload",
    )
    expected = table.toPandas().sort_values("position").ffill()
    assert_rows(
        forward_fill(table, "value", ["position"]), expected.itertuples(index=False)
    )


@pytest.mark.parametrize("once_per_instant", [False, True])
def test_asof_join_equals_a_search_of_the_whole_history(at_scale, once_per_instant):
    chance = random.Random(1)
    keys = [1] * 12 + [2, 3, 4, None]
    events = [(chance.choice(keys), chance.randrange(300)) for _ in range(12_000)] + [
        (9, 5),
        (1, None),
    ]
    history = [
        (chance.choice(keys), chance.randrange(20, 90), chance.choice([None, 1, 2, 3]))
        for _ in range(80)
    ]

    def in_force(key, time):
        if key is None or time is None:
            return None
        earlier = [
            (when, price)
            for owner, when, price in history
            if owner == key and when <= time
        ]
        return max(
            earlier, key=lambda change: (change[0], change[1] or 0), default=None
        )

    joined = asof_join(
        make_df(at_scale, "key int, time int", events),
        {
            "change": make_df(
                at_scale, "key int, time int, price int", [*history, (1, None, 7)]
            )
        },
        ["key"],
        "time",
        once_per_instant,
    )
    actual = [
        (key, time, change and tuple(change)) for key, time, change in joined.collect()
    ]
    kept = set(events) if once_per_instant else events
    assert_rows(actual, [(key, time, in_force(key, time)) for key, time in kept])
