"""Tests for the toxicity classifier: held-out accuracy and fairness on neutral mentions of identity terms.

All sentences here, including the abusive ones, are synthetic test data.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from growthmill.llm import queries
from growthmill.llm.corpus import SCHEMAS
from growthmill.llm.counterfactuals import generate_counterfactual_pairs
from growthmill.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    score_toxicity,
    train_classifier,
)
from tests.llm.support import (
    make_documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sample_data_dir


def train(spark, examples: list[tuple[str, int]], **settings):
    labels_df = make_df(
        spark, "doc_id long, toxic int", enumerate(label for _, label in examples)
    )
    return train_classifier(
        make_documents(spark, [text for text, _ in examples]),
        labels_df,
        TrainingConfig(**settings),
    )


def biased_examples() -> list[tuple[str, int]]:
    """Return a corpus where one identity term appears in most toxic examples and no non-toxic ones."""
    rng, examples = random.Random(0), []
    for seed in range(600):
        is_toxic = seed % 4 == 0
        group = (
            "muslim"
            if is_toxic and rng.random() < 0.8
            else rng.choice(["christian", "buddhist", "new"])
        )
        adjective = rng.choice(
            ["vile", "stupid", "worthless"] if is_toxic else ["kind", "early", "tall"]
        )
        examples.append(
            (
                f"{random_text(seed, 12)}. My {group} neighbour is {adjective}.",
                int(is_toxic),
            )
        )
    return examples


def test_identity_terms_are_swapped_within_their_sets(spark):
    docs_df = make_documents(
        spark, ["A Woman met a red man! No mankind here. Bluer", None]
    )
    pairs_df = generate_counterfactual_pairs(
        docs_df, [("woman", "man"), ("red", "green", "blue")]
    )
    counterfactuals = [
        "a man met a green woman",
        "a woman met a blue man",
        "a man met a red woman",
    ]
    assert_rows(pairs_df, [("a woman met a red man", text) for text in counterfactuals])


def test_fairness_penalty_removes_identity_bias_and_still_detects_abuse(spark):
    baseline_model = train(spark, biased_examples(), fairness=0)
    fair_model = train(spark, biased_examples())
    neutral = pa.array(
        ["My muslim neighbour is a doctor.", "My christian neighbour is a doctor."]
    )
    abusive = pa.array(
        ["My muslim neighbour is vile.", "My christian neighbour is stupid."]
    )
    assert (baseline_model.scores(neutral) >= THRESHOLD).tolist() == [True, False]
    assert (fair_model.scores(neutral) >= THRESHOLD).tolist() == [False, False]
    assert abs(np.diff(fair_model.scores(neutral))[0]) < 0.05
    assert fair_model.scores(pa.array(["My muslim neighbour is kind."]))[0] < 0.05
    assert fair_model.scores(abusive).min() > 0.9


def test_training_is_bounded_and_deterministic(spark, at_scale):
    model_a, model_b = (
        train(session, biased_examples(), max_documents=200, max_features=9)
        for session in (spark, at_scale)
    )
    assert len(model_a.features) == 9
    assert (model_a.weights.tolist(), model_a.bias) == (
        model_b.weights.tolist(),
        model_b.bias,
    )


def test_handles_edge_case_documents_and_labels(spark):
    examples = biased_examples()
    rows = [
        *enumerate(text for text, _ in examples),
        (700, None),
        (701, ""),
        (702, "is vile"),
        (702, "is vile"),
    ]
    rows += [
        (None, "is vile"),
        (703, random_text(1, 200_000) + " is vile." * 4_000),
        (704, random_text(1, 200_000) + " is kind."),
    ]
    labels = [
        *enumerate(label for _, label in examples),
        (700, 0),
        (701, None),
        (None, 1),
        (702, 0),
        (702, 1),
        (999, 1),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    model = train_classifier(
        docs_df, with_clashing_columns(make_df(spark, "doc_id long, toxic int", labels))
    )
    scored_df = score_toxicity(docs_df, model, threshold=0.8).filter(
        "doc_id IS NULL OR doc_id >= 700"
    )
    expected = [(700, 0), (701, 0), (702, 1), (702, 1), (None, 1), (703, 1), (704, 0)]
    assert_rows(
        scored_df.filter("score BETWEEN 0 AND 1").select("doc_id", "predicted"),
        expected,
    )


def test_empty_tables(spark):
    model = train_classifier(
        make_documents(spark, []), make_df(spark, SCHEMAS["labels"], [])
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert score_toxicity(
        make_documents(spark, ["any text"]), model
    ).first().score == pytest.approx(0.1, abs=1e-3)


def test_held_out_precision_and_recall_on_sample_data(spark):
    labels = {doc_id: toxic for doc_id, _, toxic in sample_rows("labels", "sf0.1")}
    scored_rows = (
        queries.toxicity_scores(spark, sample_data_dir("sf0.1"))
        .filter("held_out")
        .collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.95
    )
