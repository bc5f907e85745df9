"""Connected components for graphs with high-degree nodes and long chains.

The algorithm alternates the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), neither of which adds edges. Small-star is replaced by contracting each partition's edges locally in
bounded chunks, which makes at least as much progress and eliminates most iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from growthmill.operators.joins import lookup_join
from growthmill.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_AT_ONCE = 1_000_000


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGES_AT_ONCE
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component`` (minimum node ID) and component ``size``.

    Self-loops and edges with a null endpoint are ignored. Each task buffers about ``edges_at_once`` edges in
    memory, regardless of partition size.
    """
    src, dst = (col(name) for name in edges.columns)
    links = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("target")
    )
    while True:
        # Contract before the shuffle so that a high-degree node shuffles only one edge per partition.
        sorted_links = (
            _contract_partitions(links, edges_at_once)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        links = materialize(_contract_partitions(sorted_links, edges_at_once))
        if _is_star_forest(links):
            return _label_stars(links)
        links = _apply_large_star(links)


def _contract_partitions(links: DataFrame, edges_at_once: int) -> DataFrame:
    return links.mapInArrow(
        lambda batches: _contract_in_chunks(batches, edges_at_once), links.schema
    )


def _contract_in_chunks(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks.

    The largest node's edge carries over to the next chunk, so that a node's sorted edges merge across chunk boundaries.
    """
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges > edges_at_once:
            stars = _collapse(pa.Table.from_batches(buffer))
            yield stars[:-1]
            buffer, num_edges = [stars[-1:]], 1
    if num_edges:
        yield _collapse(pa.Table.from_batches(buffer))


def _collapse(links: pa.Table) -> pa.RecordBatch:
    """Contract each component into a star rooted at its minimum node, returning edges sorted by node."""
    nodes = pc.unique(
        pa.chunked_array([*links["node"].chunks, *links["target"].chunks])
    ).sort()
    endpoints = np.stack(
        [pc.index_in(column, value_set=nodes).to_numpy() for column in links.columns]
    )
    parents = np.arange(len(nodes))
    while ((labels := parents[endpoints])[0] != labels[1]).any():
        np.minimum.at(parents, labels.max(axis=0), labels.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    leaves = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(parents[leaves])], schema=links.schema
    )


def _apply_large_star(links: DataFrame) -> DataFrame:
    """Apply large-star: redirect each edge to its target's minimum out-neighbor, if it has one."""
    min_neighbors = links.groupBy("node").agg(F.min("target")).toDF("target", "onward")
    joined = lookup_join(links, min_neighbors, ["target"], "left")
    return joined.select("node", coalesce("onward", "target").alias("target"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root (only incoming edges) or a leaf (a single edge, outgoing)."""
    endpoints = links.select(posexplode(array("node", "target")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        bool_or(col("side") == 0).alias("points"), count("*").alias("edges")
    )
    return degrees.filter(col("points") & (col("edges") > 1)).isEmpty()


def _label_stars(links: DataFrame) -> DataFrame:
    leaves = links.toDF("node", "component")
    sizes = leaves.groupBy("component").agg((count("*") + 1).alias("size"))
    roots = sizes.select(col("component").alias("node"), "component", "size")
    return lookup_join(leaves, sizes, ["component"]).union(roots)
