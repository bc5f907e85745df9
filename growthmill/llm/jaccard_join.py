"""Exact Jaccard self-join on word shingles, using pigeonhole filtering of parity sketches.

1. Documents with identical shingle sets form an equivalence class. Only its smallest id, the *representative*,
   becomes a candidate.
2. The blocks of every sketch (see :mod:`growthmill.llm.parity_sketch`) are counted over the corpus, per size band.
   A set that may differ from its matches in ``d`` shingles uses its ``d + 1`` rarest blocks as join keys. Two similar
   sets always share one of those, while frequent boilerplate blocks are skipped.
3. One of the sets that join on a block is chosen as the *pivot*, and all sets with the same pivot form its
   neighbourhood. A text is therefore shuffled once per pivot, not once per block or per pair.
4. Tasks compare bounded-size tiles of a neighbourhood: by Hamming distance first, then by exact intersection.

Block frequencies, bucket sizes and match counts are not capped, so no similar pair is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from growthmill.llm.corpus import deduplicate_by_id
from growthmill.llm.parity_sketch import (
    BLOCK_SURPLUS,
    SPARE_BLOCKS,
    Similarity,
    find_verified_pairs,
)
from growthmill.llm.sparse_join import sparse_join
from growthmill.llm.words import slice_text_batches
from growthmill.operators.components import connected_components
from growthmill.operators.joins import lookup_join
from growthmill.operators.skew import find_hot_keys
from growthmill.workspace import frugally, materialize, materialize_and_measure

# A tile compares two chunks of a neighbourhood, each with about this much text. Every text adds a fixed overhead in
# bytes, which also bounds the number of texts in a chunk.
CHUNK_BYTES = 4 * 2**20
BYTES_PER_TEXT = 2**10

# Fraction of documents sampled to detect hot blocks. It affects only how work is partitioned, not the result.
HOT_BLOCK_SAMPLE = 0.05


def find_similarity_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``representative``.

    ``component_id`` is the smallest id in the document's connected component. Texts already known to be connected are
    not compared, so a large cluster of near-duplicates takes linear work, plus comparing its outliers with the rest.

    A null or wordless text has no shingles and forms its own component. Long texts are not truncated. Rows are
    deduplicated by id, keeping the greatest text. A row with a null id matches nothing and has a null component.
    Other columns are ignored, and empty input returns no rows.
    """
    return _assign_groups(_prepare_texts(docs), similarity, chunk_bytes)


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives (``doc_id < other_id``), and each document's ``representative``.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer :func:`find_similarity_groups`
    unless the pairs themselves are needed. Both functions handle edge cases the same way.
    """
    texts = _prepare_texts(docs)
    classes = _group_identical_sets(texts, similarity)
    members = _build_candidate_neighbourhoods(texts, classes, similarity)
    tiles = _build_outlier_tiles(
        members.withColumns({"group": col("doc_id"), "is_outlier": lit(True)}),
        chunk_bytes,
    )
    pairs = _verify_tiles(tiles, texts, similarity, every_link=True).distinct()
    return pairs, classes.select("doc_id", "n_shingles", "representative")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_similarity_groups`, with all its columns.

    Rows that share an id are deduplicated. Rows with a null id or without words are all kept.
    """
    docs = deduplicate_by_id(docs)
    groups = _assign_groups(
        docs.select(col("doc_id").cast("bigint"), "text"), similarity, CHUNK_BYTES
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    duplicates = groups.filter("doc_id != component_id")
    return sparse_join(
        rows, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))


def _assign_groups(
    texts: DataFrame, similarity: Similarity, chunk_bytes: int
) -> DataFrame:
    with frugally(texts.sparkSession):
        classes = _group_identical_sets(texts, similarity)
        components = _find_components(
            texts,
            _build_candidate_neighbourhoods(texts, classes, similarity),
            similarity,
            chunk_bytes,
        )
        roots = materialize(
            components.select(col("node").alias("representative"), "component")
        )
    return lookup_join(classes, roots, ["representative"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
        "representative",
    )


def _find_components(
    texts: DataFrame, members: DataFrame, similarity: Similarity, chunk_bytes: int
) -> DataFrame:
    candidates = materialize(
        sparse_join(texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi")
    )

    # Compare within chunks first. This resolves all but the largest neighbourhoods, and connects most members of those.
    chunk_counts = members.groupBy("pivot").agg(
        ceil(F.sum("weight") / chunk_bytes).alias("chunks")
    )
    large, metrics = materialize_and_measure(
        chunk_counts.filter("chunks > 1"), count=count("*")
    )
    components = connected_components(
        _verify_tiles(_build_pivot_tiles(members, large), candidates, similarity)
    )
    if metrics["count"]:
        labelled = _flag_outliers(
            lookup_join(members, large, ["pivot"], "left_semi"), components
        )
        cross_chunk_edges = _verify_tiles(
            _build_outlier_tiles(labelled, chunk_bytes), candidates, similarity
        )
        components = connected_components(
            cross_chunk_edges.union(components.select("node", "component"))
        )
    return components


def _group_identical_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's ``n_shingles``, its ``weight`` in a chunk, and its shingle set's ``representative``."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = similarity.sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "weight": pc.add(
                        pc.binary_length(batch["text"]).cast(pa.int64()), BYTES_PER_TEXT
                    ),
                    "fingerprint": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                }
            )

    fingerprints = materialize(
        texts.mapInArrow(
            compute_fingerprints,
            "doc_id long, n_shingles long, weight long, fingerprint binary",
        )
    )
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    can_match = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative = when(can_match, col("first_id")).otherwise(col("doc_id"))
    joined = lookup_join(fingerprints, min_ids, ["fingerprint"])
    return materialize(
        joined.select(
            "doc_id", "n_shingles", "weight", representative.alias("representative")
        )
    )


def _explode_sketch_blocks(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document, size band and sketch ``block``."""

    def compute_block_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sketches = [
                (doc_id, band, similarity.block_keys(shingles, band))
                for doc_id, shingles in zip(
                    batch["doc_id"].to_pylist(), similarity.sets(batch["text"])
                )
                for band in similarity.bands(len(shingles))
            ]
            if sketches:
                doc_ids, bands, keys = zip(*sketches)
                sizes = [len(block_keys) for block_keys in keys]
                yield pa.record_batch(
                    {
                        "doc_id": np.repeat(doc_ids, sizes),
                        "band": np.repeat(bands, sizes),
                        "block": np.concatenate(keys),
                    }
                )

    return texts.filter(col("doc_id").isNotNull()).mapInArrow(
        compute_block_keys, "doc_id long, band long, block long"
    )


def _find_shared_blocks(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the blocks that occur more than once, with their ``frequency``, using one shuffle.

    Frequency is only used to rank blocks, and any ranking that is consistent across documents is correct. Hot blocks
    are therefore not counted: they are salted to avoid skew and ranked last.
    """
    hot_keys = find_hot_keys(
        _explode_sketch_blocks(texts.sample(HOT_BLOCK_SAMPLE, seed=0), similarity),
        ["block"],
    )
    is_hot = hot_keys.matches(["block"])
    salt_columns = [when(is_hot, col("doc_id"))] if hot_keys else []
    occurrence_count = count("*").over(Window.partitionBy("block", *salt_columns))
    frequency = when(is_hot, np.iinfo(np.int64).max).otherwise(occurrence_count)
    return (
        _explode_sketch_blocks(texts, similarity)
        .withColumn("frequency", frequency)
        .filter("frequency > 1")
    )


def _build_candidate_neighbourhoods(
    texts: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return distinct rows of ``pivot``, ``doc_id`` and ``weight``, such that any two similar sets share a pivot."""

    def max_distance(size: Column) -> Column:
        return floor(size * (100 - similarity.percent) / similarity.percent)

    rarest_first = sort_array(collect_list(struct("frequency", "block")))["block"]
    shared_blocks = (
        _find_shared_blocks(texts, similarity)
        .groupBy("doc_id", "band")
        .agg(rarest_first.alias("shared"))
    )
    block_count = floor(BLOCK_SURPLUS * max_distance(col("band"))) + SPARE_BLOCKS
    # Blocks unique to a document are the rarest. They count towards the prefix length but cannot match anything.
    n_unshared = block_count - F.size("shared")
    prefix_length = max_distance(least("n_shingles", "band")) + 1 - n_unshared
    probes = materialize(
        shared_blocks.join(classes.filter("doc_id = representative"), "doc_id").select(
            "doc_id",
            "weight",
            n_unshared.alias("unshared"),
            explode(
                F.slice("shared", 1, greatest(prefix_length, lit(0)).cast("int"))
            ).alias("block"),
        )
    )
    # The set with the fewest unshared blocks is closest to the centre of a near-duplicate cluster.
    pivot = F.min(struct("unshared", "doc_id"))["doc_id"]
    pivots = (
        probes.groupBy("block")
        .agg(pivot.alias("pivot"), count("*").alias("sets"))
        .filter("sets > 1")
    )
    return materialize(
        lookup_join(probes, pivots, ["block"])
        .select("pivot", "doc_id", "weight")
        .distinct()
    )


def _build_pivot_tiles(members: DataFrame, large: DataFrame) -> DataFrame:
    """Build one tile per chunk to compare its members. The pivot is replicated to every chunk to connect them."""
    n_chunks = coalesce("chunks", lit(1))
    own_chunk = array(pmod(xxhash64("doc_id"), n_chunks))
    chunk_ids = when(
        col("doc_id") == col("pivot"), sequence(lit(0), n_chunks - 1)
    ).otherwise(own_chunk)
    assigned = lookup_join(members, large, ["pivot"], "left").select(
        "pivot", "doc_id", explode(chunk_ids).alias("chunk")
    )
    return assigned.withColumns(
        {"other_chunk": col("chunk"), "seeks": lit(True), "group": col("doc_id")}
    )


def _flag_outliers(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's current ``group``, and flag members outside the largest group of their neighbourhood."""
    joined = members.join(
        components.select(col("node").alias("doc_id"), "component"), "doc_id", "left"
    )
    grouped = materialize(
        joined.select(*members.columns, coalesce("component", "doc_id").alias("group"))
    )
    largest_group = F.max(struct("count", "group"))["group"]
    main_groups = (
        grouped.groupBy("pivot", "group")
        .count()
        .groupBy("pivot")
        .agg(largest_group.alias("main"))
    )
    return materialize(
        lookup_join(grouped, main_groups, ["pivot"]).withColumn(
            "is_outlier", col("group") != col("main")
        )
    )


def _build_outlier_tiles(members: DataFrame, chunk_bytes: int) -> DataFrame:
    """Build tiles that pair every outlier with every other member. Outlier chunks are numbered first."""
    is_outlier = col("is_outlier")
    n_outlier_chunks = col("outlying")
    n_main_chunks = col("rest")
    own_chunk = col("own")

    def count_chunks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / chunk_bytes)

    counts = members.groupBy("pivot").agg(
        count_chunks(is_outlier).alias("outlying"),
        count_chunks(~is_outlier).alias("rest"),
    )
    id_hash = xxhash64("doc_id")
    assigned = (
        lookup_join(members, counts.filter(n_outlier_chunks > 0), ["pivot"])
        .withColumn(
            "own",
            when(is_outlier, pmod(id_hash, n_outlier_chunks)).otherwise(
                n_outlier_chunks + pmod(id_hash, n_main_chunks)
            ),
        )
        .withColumn(
            "met",
            explode(
                sequence(
                    lit(0),
                    n_outlier_chunks + when(is_outlier, n_main_chunks).otherwise(0) - 1,
                )
            ),
        )
    )
    return assigned.select(
        "pivot",
        "doc_id",
        least(own_chunk, "met").alias("chunk"),
        greatest(own_chunk, "met").alias("other_chunk"),
        (own_chunk <= col("met")).alias("seeks"),
        "group",
    )


def _verify_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity, every_link: bool = False
) -> DataFrame:
    """Return each tile's verified pairs: all of them with ``every_link``, otherwise enough to preserve connectivity."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("seeks", "descending"), ("doc_id", "ascending")])
        shingle_sets = [
            shingles
            for batch in slice_text_batches(tile.to_batches())
            for shingles in similarity.sets(batch["text"])
        ]
        groups = None if every_link else tile["group"].to_numpy()
        index_pairs = list(
            find_verified_pairs(
                shingle_sets, pc.sum(tile["seeks"]).as_py(), groups, similarity
            )
        )
        id_pairs = tile["doc_id"].to_numpy()[
            np.array(index_pairs, np.int64).reshape(-1, 2)
        ]
        return pa.table(
            {"doc_id": id_pairs.min(axis=1), "other_id": id_pairs.max(axis=1)}
        )

    by_tile = tiles.join(texts, "doc_id").groupBy("pivot", "chunk", "other_chunk")
    return materialize(by_tile.applyInArrow(verify_tile, "doc_id long, other_id long"))
