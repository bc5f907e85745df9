"""Tests comparing pointer doubling with a sequential traversal of each node's ancestors."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from growthmill.operators.hierarchy import trace_ancestry
from tests.support import assert_rows, make_df


def make_chain(ids, last_parent):
    return dict(zip(ids, [*ids[1:], last_parent]))


def make_edge_case_hierarchy() -> dict:
    """Build a chain deeper than Spark's recursion limit, an orphaned chain and three cycles, with random subtrees."""
    rng = random.Random(3)
    ids = rng.sample(range(-500, 500), 600)
    parents = (
        make_chain(ids[:130], None)
        | make_chain(ids[130:150], 9_999)
        | {ids[150]: ids[150]}
    )
    parents |= make_chain(ids[151:175], ids[167]) | make_chain(ids[175:180], ids[175])
    for node in ids[180:]:
        parents[node] = rng.choice(list(parents))
    return parents


FORESTS = {
    "tangle": make_edge_case_hierarchy(),
    "a long loop beside a shallow tree": {0: None}
    | make_chain(list(range(60, 0, -1)), 41),
    "a short loop under many nodes": {1: 2, 2: 3, 3: 1}
    | dict.fromkeys(range(-200, 0), 2),
    "chains as long as a pass reaches": make_chain([1, 2, 3, 4], None)
    | make_chain([5, 6, 7, 8], 99),
}


def check_forest(spark, parents):
    roots, defects, subtree_totals = [], [], Counter()
    for node in parents:
        path = [node]
        while (ancestor := parents[path[-1]]) in parents and ancestor not in path:
            path.append(ancestor)
        if ancestor is None:
            roots.append((node, path[-1], len(path) - 1))
            subtree_totals.update(dict.fromkeys(path, node if node % 3 else 0))
        elif ancestor not in parents:
            defects.append((node, "missing_parent", ancestor))
        else:
            defects.append(
                (
                    node,
                    "in_loop" if ancestor == node else "under_loop",
                    min(path[path.index(ancestor) :]),
                )
            )

    ancestry = trace_ancestry(
        make_df(spark, "id bigint, parent bigint", parents.items())
    )
    amounts_df = make_df(
        spark,
        "id bigint, amount bigint",
        [(node, node) for node in parents if node % 3],
    )
    assert_rows(ancestry.roots(), roots)
    assert_rows(ancestry.defects(), defects)
    assert_rows(
        ancestry.subtree_sums(amounts_df),
        [(node, node if node % 3 else 0, subtree_totals[node]) for node, _, _ in roots],
    )


@pytest.mark.parametrize("name", FORESTS)
def test_roots_defects_and_subtree_sums(spark, name):
    check_forest(spark, FORESTS[name])


def test_skewed_parent_key_with_broadcast_disabled(at_scale):
    check_forest(at_scale, {1: None, 2: 1} | dict.fromkeys(range(3, 9_000), 2))
