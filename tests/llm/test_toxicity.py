"""Tests for the positive-unlabelled (PU) toxicity classifier. The toxic terms are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import corpus, make_edge_case_rows, prose, words
from tests.support import collect_dicts, create_df, collect_sorted_tuples
from tillguard.llm import queries
from tillguard.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    fit_toxicity_to_labels,
    compute_risk_gradients,
    score_toxicity,
)

INSULTS = ["blorfy", "blorfer", "zonkhead", "gribble", "fizzpot"]
LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def insulting(count, seed):
    rng = random.Random(seed)
    tokens = words(count, seed)
    for _ in range(3 + count // 30):
        tokens.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def documents(spark):
    """Return a corpus in which every tenth document is toxic."""
    return corpus(
        spark,
        [(insulting if n % 10 == 0 else prose)(40 + n % 50, n) for n in range(600)],
    )


@pytest.fixture(scope="module")
def model(spark, documents):
    positives_df = create_df(
        spark,
        {"doc_id": "bigint"},
        [(n,) for n in (*range(0, 300, 10), 0, None, 77777)],
    )
    return fit_toxicity(documents, positives_df, prior=0.1, sample_rows=400)


def test_flags_unlabelled_toxic_documents_without_false_positives(documents, model):
    flagged = collect_sorted_tuples(
        score_toxicity(documents, model).filter("predicted = 1"), "doc_id"
    )
    assert flagged == [(n,) for n in range(0, 600, 10)]


@pytest.mark.parametrize("unlabelled_margin", [1.0, -6.0])
def test_non_negative_risk_gradients_match_finite_differences(unlabelled_margin):
    is_positive, prior = np.arange(7) < 3, 0.3
    margins = np.where(is_positive, 2.0, unlabelled_margin) + np.arange(7) / 10

    def compute_risk(logits):
        scores = 1 / (1 + np.exp(-logits))
        negative_risk = scores[~is_positive].mean() - prior * scores[is_positive].mean()
        assert (negative_risk < 0) == (unlabelled_margin < 0)
        return prior * (1 - scores[is_positive]).mean() + max(negative_risk, 0)

    numerical_gradients = [
        (compute_risk(margins + step) - compute_risk(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert compute_risk_gradients(margins, is_positive, prior) == pytest.approx(
        numerical_gradients, abs=1e-8
    )


def test_edge_case_rows_are_scored_without_truncation_and_keep_columns(spark, model):
    edge_case_df = corpus(
        spark, make_edge_case_rows(f"{prose(60_000, 1)} {' '.join(INSULTS * 1500)}")
    )
    scored = collect_sorted_tuples(score_toxicity(edge_case_df, model))
    assert [(doc_id, predicted) for doc_id, _, predicted in scored] == [
        *((doc_id, 0) for doc_id in (9001, 9002, 9003, 9004, 9004, 9005)),
        (9005, 1),
        (None, 0),
        (None, 0),
    ]
    assert 0 <= scored[0][1] == scored[1][1] < 0.5
    assert collect_sorted_tuples(
        drop_toxic(edge_case_df, model)
    ) == collect_sorted_tuples(edge_case_df.filter("coalesce(length(text), 0) < 100"))
    assert score_toxicity(edge_case_df.limit(0), model).isEmpty()


def test_training_handles_edge_case_rows_and_labels(spark):
    edge_case_df = corpus(spark, make_edge_case_rows(prose(100, 1)))
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [
            (9001, 1),
            (9004, 1),
            (9004, 0),
            (9005, None),
            (None, 1),
            (9002, 0),
            (9003, 7),
        ],
    )
    assert all(
        0 <= score <= 1
        for _, score, _ in collect_sorted_tuples(
            score_toxicity(
                edge_case_df, fit_toxicity_to_labels(edge_case_df, labels_df)
            )
        )
    )


@pytest.mark.parametrize(("size", "labels"), [(5, []), (5, [(1, 0)]), (0, [(1, 1)])])
def test_model_trained_without_positives_predicts_non_toxic(spark, size, labels):
    model = fit_toxicity_to_labels(
        corpus(spark, ["some text"] * size), create_df(spark, LABEL_SCHEMA, labels)
    )
    assert collect_sorted_tuples(
        score_toxicity(corpus(spark, [insulting(9, 1)]), model)
    ) == [(0, 0.0, 0)]


def test_predicts_held_out_sample_labels(spark, sample_folder):
    scored = collect_dicts(queries.toxicity_scores(spark, sample_folder))
    true_labels = dict(
        collect_sorted_tuples(
            queries.table(spark, sample_folder, "labels"), "doc_id", "toxic"
        )
    )
    assert len(scored) == queries.table(spark, sample_folder, "documents").count()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored
    )
    outcomes = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in scored
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert np.mean([predicted for label, predicted in outcomes if label]) > 0.8
    assert np.mean([predicted for label, predicted in outcomes if not label]) < 0.03
