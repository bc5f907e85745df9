"""Tests comparing connected components with an in-memory breadth-first search."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from growthmill.operators import components
from growthmill.operators.components import connected_components
from tests.support import assert_rows, make_df


def reference_components(edges) -> list[tuple]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst and None not in (src, dst):
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    labelled_nodes = []
    while neighbours:
        members, frontier = set(), {next(iter(neighbours))}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - members
            )
        component_id = min(members)
        labelled_nodes += [(node, component_id, len(members)) for node in members]
    return labelled_nodes


def test_long_chain_and_star_graph_across_partitions(at_scale):
    rng = random.Random(5)
    edges = [
        *itertools.pairwise(rng.sample(range(1_000), 1_000)),
        *((99_999, leaf) for leaf in range(10_000, 18_000)),
        *(
            (rng.randrange(2_000, 3_000), rng.randrange(2_000, 3_000))
            for _ in range(400)
        ),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        make_df(at_scale, "one bigint, other bigint", edges).repartition(8)
    )
    assert_rows(components_df, reference_components(edges))


def test_partitions_larger_than_chunk_size(spark):
    session = spark.newSession()
    rng = random.Random(6)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)]
    edges += [(9_999, leaf) for leaf in range(800, 1_300)]
    components_df = connected_components(
        make_df(session, "one bigint, other bigint", edges), edges_at_once=200
    )
    assert_rows(components_df, reference_components(edges))


@pytest.mark.parametrize("batches", [10, 1_000])
def test_chunk_size_is_bounded_regardless_of_partition_size(batches, monkeypatch):
    chunk_sizes = []
    original_collapse = components._collapse
    monkeypatch.setattr(
        components,
        "_collapse",
        lambda edges: chunk_sizes.append(len(edges)) or original_collapse(edges),
    )
    edge_batches = (
        pa.record_batch({"node": [10**6] * 10, "target": range(10 * n, 10 * n + 10)})
        for n in range(batches)
    )
    assert (
        sum(map(len, components._contract_in_chunks(edge_batches, 25))) == 10 * batches
    )
    assert max(chunk_sizes) <= 25 + 10


def test_orders_strings_by_code_point_and_ignores_self_loops_and_nulls(spark):
    edges = [
        ("é", "z"),
        ("z", "Z"),
        ("z", "é"),
        ("😀", "\N{FULLWIDTH TILDE}"),
        ("", "a"),
        ("x", "x"),
        ("y", None),
    ]
    assert_rows(
        connected_components(make_df(spark, "one string, other string", edges)),
        reference_components(edges),
    )


def test_no_edges(spark):
    assert_rows(
        connected_components(make_df(spark, "one string, other string", [])), []
    )
