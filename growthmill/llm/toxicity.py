"""Train and apply a toxicity classifier that is regularised to ignore which identity group a text mentions.

Abusive text often names its target, so a standard classifier learns to treat identity terms as toxic, and a filter
built on it removes harmless texts about those groups. To counter this, training swaps the identity terms in labelled
sentences and penalises any change in score.

Sampling, feature counting and selection, counterfactual generation and vectorisation run in Spark. Only the vectors,
bounded by :class:`TrainingConfig`, are collected to the driver for fitting. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    crc32,
    desc,
    lit,
    log,
    make_valid_utf8,
    transform,
    xxhash64,
    zeroifnull,
)

from growthmill.llm.corpus import null_to_empty
from growthmill.llm.counterfactuals import IDENTITY_TERMS, generate_counterfactual_pairs
from growthmill.llm.toxicity_model import (
    CsrMatrix,
    ToxicityModel,
    fit_weights,
    extract_text_features,
    vectorise,
)
from growthmill.llm.words import offsets, group_indices, slice_text_batches
from growthmill.workspace import frugally, materialize, materialize_and_measure

THRESHOLD = 0.3

# Minimum G-test statistic for a feature's association with the label (significance level 0.001).
MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample limits.

    Training uses at most ``max_documents`` labelled documents and ``max_swaps`` counterfactual pairs, both sampled by
    hash, and the ``max_features`` features most strongly associated with the label. ``fairness`` is the weight of the
    counterfactual penalty; 0 disables it.
    """

    fairness: float = 1.0
    max_documents: int = 20_000
    max_swaps: int = 100_000
    max_features: int = 5_000
    prior_spread: float = 1.0
    steps: int = 500
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null labels and ids are skipped, and null text is treated as empty. Identical texts are deduplicated and count as
    toxic if any copy is labelled toxic. With no labels, every text scores 0.1. Other columns are ignored.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_documents
    )
    labelled = (
        _prepare_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample, totals = materialize_and_measure(
        labelled, texts=F.count("*"), toxic=count_if(col("toxic") == 1)
    )

    with frugally(docs.sparkSession):
        features, g_statistics = _select_features(
            sample, totals["texts"], totals["toxic"], config.max_features
        )
        vectors, targets = _collect_labelled_vectors(sample, features)
        swap_deltas = _collect_swap_vectors(sample, features, config)
    # Features more strongly associated with the label get a wider prior, which allows larger weights.
    prior_std = config.prior_spread * np.sqrt(g_statistics / MIN_G_STATISTIC)
    weights, bias = fit_weights(
        vectors, targets, swap_deltas, prior_std, config.fairness, config.steps
    )
    return ToxicityModel(features, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` in [0, 1], and ``predicted`` (1 if ``score >= threshold``).

    Null or empty text is scored as having no features, and long texts are not truncated. Each row is scored on its
    ``text`` alone, even if its id is null or duplicated. Other columns are ignored; empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    with frugally(docs.sparkSession):
        scored = materialize(
            _prepare_texts(docs).mapInArrow(
                score_batches, "doc_id bigint, score double"
            )
        )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether ``doc_id`` falls in the deterministic 25% holdout set reserved for model evaluation."""
    return crc32(doc_id.cast("string")) % 4 == 2


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(null_to_empty("text")).alias("text"),
    )


def _select_features(
    sample: DataFrame, n_texts: int, n_toxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with the label, in ascending hash order, and their G statistics."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            bags = extract_text_features(batch["text"])
            features, inverse, doc_freq = np.unique(
                bags.values, return_inverse=True, return_counts=True
            )
            toxic_freq = np.bincount(
                inverse, batch["toxic"].to_numpy()[group_indices(bags.bounds)]
            ).astype(np.int64)
            yield pa.record_batch(
                {"feature": features, "texts": doc_freq, "toxic": toxic_freq}
            )

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(zeroifnull(count * log(lit(count))) for count in counts)

    grouped = sample.mapInArrow(
        count_features, "feature bigint, texts bigint, toxic bigint"
    ).groupBy("feature")
    doc_freq = F.sum("texts")
    toxic_freq = F.sum("toxic")
    cells = sum_xlogx(
        toxic_freq,
        doc_freq - toxic_freq,
        n_toxic - toxic_freq,
        n_texts - n_toxic - doc_freq + toxic_freq,
        n_texts,
    )
    margins = sum_xlogx(doc_freq, n_texts - doc_freq, n_toxic, n_texts - n_toxic)
    significant = grouped.agg(
        F.round(2 * (cells - margins), 6).alias("evidence")
    ).filter(col("evidence") >= MIN_G_STATISTIC)
    selected = (
        significant.orderBy(desc("evidence"), "feature")
        .limit(limit)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _collect_labelled_vectors(
    sample: DataFrame, features: np.ndarray
) -> tuple[CsrMatrix, np.ndarray]:
    table = sample.select(
        "toxic", xxhash64("text").alias("order"), _vectorise_column("text", features)
    ).toArrow()
    table = table.sort_by("order")
    return _to_sparse_matrix(table["text"]), table["toxic"].to_numpy()


def _collect_swap_vectors(
    sample: DataFrame, features: np.ndarray, config: TrainingConfig
) -> CsrMatrix:
    """Collect the original minus the swapped vector for each counterfactual pair, omitting unchanged entries."""
    pairs = generate_counterfactual_pairs(sample, config.identity_terms).withColumn(
        "order", xxhash64("sentence", "swapped")
    )
    sampled = pairs.orderBy("order").limit(config.max_swaps)
    vectors = sampled.select(
        "order",
        _vectorise_column("sentence", features),
        _vectorise_column("swapped", features),
    )
    negated = transform(
        array_except("swapped", "sentence"),
        lambda entry: entry.withField("value", -entry["value"]),
    )
    deltas = vectors.select(
        "order", concat(array_except("sentence", "swapped"), negated).alias("change")
    )
    return _to_sparse_matrix(deltas.toArrow().sort_by("order")["change"])


def _vectorise_column(name: str, features: np.ndarray) -> Column:
    @arrow_udf("array<struct<column:bigint,value:double>>")
    def vectorise_udf(texts: pa.Array) -> pa.Array:
        slices = (
            vectorise(batch["text"], features)
            for batch in slice_text_batches([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            pa.ListArray.from_arrays(
                bounds,
                pa.StructArray.from_arrays([columns, values], ["column", "value"]),
            )
            for columns, values, bounds in slices
        )

    return vectorise_udf(name).alias(name)


def _to_sparse_matrix(vectors: pa.ChunkedArray) -> CsrMatrix:
    entries = pc.list_flatten(vectors)
    columns, values = (
        pc.struct_field(entries, name).to_numpy() for name in ("column", "value")
    )
    return CsrMatrix(columns, values, offsets(pc.list_value_length(vectors).to_numpy()))
