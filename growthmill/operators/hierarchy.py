"""Traversal of parent-child hierarchies of any depth, including those with missing parents and cycles.

Traversal uses pointer doubling: each pass replaces a node's current ancestor with that ancestor's ancestor, so a
chain of length ``d`` takes ``log2(d)`` self-joins and keeps one row per node. A recursive query would take ``d``
passes and never terminate on a cycle. Inputs have the columns ``id`` (unique, non-null) and ``parent``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from growthmill.functions.numbers import null_to_zero
from growthmill.operators.joins import lookup_join
from growthmill.workspace import materialize, materialize_and_measure

CLIMBING = "climbing"
ROOTED = "rooted"
BROKEN = "broken"


@dataclass(frozen=True)
class Ancestry:
    """The result of traversing every node's parent chain.

    ``passes[k]`` holds each node's ``ancestor`` after ``2**k`` steps (or the end of its chain, if shorter), the
    step count as ``depth`` and the minimum id visited as ``lowest``. ``state`` distinguishes a root from a missing
    parent. ``looping`` counts the nodes still unresolved after the last pass, which are in or below a cycle.
    """

    passes: list[DataFrame]
    looping: int

    def roots(self) -> DataFrame:
        """Return ``id``, ``root`` and ``depth`` for nodes that reach a root. A root maps to itself at depth 0."""
        return self._ending(ROOTED).select("id", col("ancestor").alias("root"), "depth")

    def defects(self) -> DataFrame:
        """Return ``id``, ``problem`` and ``cause`` for nodes that do not reach a root.

        For ``missing_parent``, the cause is the missing id. For ``in_loop`` and ``under_loop``, it is the
        smallest id in the cycle.
        """
        orphans_df = self._ending(BROKEN).select(
            "id", lit("missing_parent").alias("problem"), col("ancestor").alias("cause")
        )
        if not self.looping:
            return orphans_df
        return orphans_df.union(
            _classify_cycles(
                self._ending(CLIMBING), self.looping, reach=2 ** (len(self.passes) - 1)
            )
        )

    def subtree_sums(self, amounts: DataFrame) -> DataFrame:
        """Return each rooted node's ``own`` amount and the ``total`` including all its descendants.

        ``amounts`` has ``id`` and ``amount``, with at most one row per id. Step ``k`` adds each node's partial sum
        to its ancestor ``2**k`` levels up. Every distance is a unique sum of distinct powers of two, so each amount
        reaches each ancestor exactly once, without building a transitive closure table.
        """
        own_df = (
            self._ending(ROOTED)
            .join(amounts, "id", "left")
            .select("id", null_to_zero("amount").alias("own"))
        )
        sums_df = own_df.withColumn("total", col("own"))
        for paths_df in self.passes[:-1]:
            sums_df = (
                sums_df.join(paths_df.filter(f"state = '{CLIMBING}'"), "id", "left")
                .selectExpr(
                    "posexplode(array(id, ancestor)) AS (passed_up, id)", "own", "total"
                )
                .filter("id IS NOT NULL")
                .groupBy("id")
                .agg(
                    expr("max(own) FILTER (WHERE passed_up = 0) AS own"),
                    expr("sum(total) AS total"),
                )
            )
        return sums_df

    def _ending(self, state: str) -> DataFrame:
        return self.passes[-1].filter(col("state") == state)


def trace_ancestry(nodes: DataFrame) -> Ancestry:
    """Follow each node's parent chain until it reaches a root, a missing parent or a cycle."""
    is_root = col("parent").isNull()
    paths_df = nodes.select(
        "id",
        coalesce("parent", "id").alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        col("id").alias("lowest"),
        when(is_root, ROOTED).otherwise(CLIMBING).alias("state"),
    )
    metric_exprs = {
        "climbing": count_if(col("state") == CLIMBING),
        "longest": null_to_zero(F.max(when(col("state") != CLIMBING, col("depth")))),
    }
    passes = [paths_df]
    while True:
        paths_df, metrics = materialize_and_measure(
            _double_paths(paths_df), **metric_exprs
        )
        max_resolvable_depth = 2 ** len(passes) - 1
        passes.append(paths_df)
        # Depths are contiguous: if no resolved chain reaches this pass's maximum depth, no longer chain exists.
        if metrics["climbing"] == 0 or metrics["longest"] < max_resolvable_depth:
            return Ancestry(passes, metrics["climbing"])


def _double_paths(paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved node's path with the path of its current ancestor."""
    # Resolved nodes join on their own id; joining on the root id would skew entire trees onto a single key.
    keyed_df = paths_df.selectExpr(
        "*", f"state = '{CLIMBING}' AS climbing", "if(climbing, ancestor, id) AS wanted"
    )
    lookup_df = paths_df.selectExpr(
        "id AS wanted", "struct(ancestor, depth, lowest, state) AS above"
    )
    return lookup_join(keyed_df, lookup_df, ["wanted"], "left").selectExpr(
        "id",
        "if(climbing, coalesce(above.ancestor, ancestor), ancestor) AS ancestor",
        "if(climbing, depth + coalesce(above.depth, 0), depth) AS depth",
        "least(above.lowest, lowest) AS lowest",
        f"coalesce(above.state, '{BROKEN}') AS state",
    )


def _classify_cycles(paths_df: DataFrame, node_count: int, reach: int) -> DataFrame:
    """Classify unresolved nodes as in or below a cycle, doubling paths until each covers its entire cycle."""
    while reach < node_count and not _has_covered_cycles(paths_df):
        paths_df = materialize(_double_paths(paths_df))
        reach = 2 * reach
    cycle_nodes_df = _get_reached_nodes(paths_df)
    cycle_ids_df = cycle_nodes_df.select(
        col("id").alias("ancestor"), col("lowest").alias("cause")
    )
    return (
        lookup_join(paths_df.select("id", "ancestor"), cycle_ids_df, ["ancestor"])
        .join(
            cycle_nodes_df.select("id", lit("in_loop").alias("problem")), "id", "left"
        )
        .select("id", coalesce("problem", lit("under_loop")).alias("problem"), "cause")
    )


def _get_reached_nodes(paths_df: DataFrame) -> DataFrame:
    """Return the nodes that are the current endpoint of at least one path."""
    return paths_df.join(
        paths_df.select(col("ancestor").alias("id")).distinct(), "id", "left_semi"
    )


def _has_covered_cycles(paths_df: DataFrame) -> bool:
    """Return whether every reached node is the ancestor of a reached node with the same ``lowest`` id.

    If so, the ancestor mapping permutes these nodes, so they are exactly the cycle nodes and each holds its
    cycle's smallest id.
    """
    reached_df = _get_reached_nodes(paths_df)
    endpoints_df = reached_df.select(col("ancestor").alias("id"), "lowest").distinct()
    return reached_df.join(endpoints_df, ["id", "lowest"], "left_anti").isEmpty()
