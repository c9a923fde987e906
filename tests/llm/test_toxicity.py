"""Tests for toxicity scoring and filtering. The abusive texts are synthetic."""

import zlib

import numpy as np
import pytest

from ludex.llm import queries
from ludex.llm.label_model import fit_label_model
from ludex.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.support import table_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def is_toxic(number: int) -> bool:
    return number % 8 == 0


def text_of(number: int) -> str:
    """Generate a document. Toxic ones contain lexicon insults plus an unknown one, or words with an unlisted stem."""
    abuse = (
        "idiot, Moron! pathetic blockhead"
        if number % 16
        else f"grmpf{number} grmpfa GRMPFO"
    )
    return f"{generate_text(number, 40 + number % 50)} {abuse * is_toxic(number)}"


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(
        spark,
        [
            *enumerate(map(text_of, range(800))),
            *enumerate(EDGE_CASE_TEXTS, 1001),
            (None, "x"),
        ],
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(number, int(is_toxic(number))) for number in range(300)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (5000, 1),
    ]
    return train_toxicity(docs, table(spark, labels, LABELS_SCHEMA), max_examples=500)


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    vote_probs = np.array(
        [[0.02, 0.05, 0.2, 0.03, 0.1, 0.6], [0.8, 0.6, 0.7, 0.5, 0.9, 0.1]]
    )
    votes = rng.random((len(y_true), 6)) < vote_probs[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 2] ^ (rng.random(len(y_true)) < 0.02)])
    predicts_toxic = np.arange(7) != 5
    vote_patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    fitted = fit_label_model(
        vote_patterns, predicts_toxic, counts, np.zeros((len(vote_patterns), 2))
    )

    accuracies = [(y_true[votes[:, i]] == predicts_toxic[i]).mean() for i in range(7)]
    assert fitted.accuracies == pytest.approx(accuracies, abs=0.02)
    assert fitted.correlations[2, 6] > 0.9 and abs(fitted.correlations[0, 4]) < 0.05
    assert (
        np.average(
            abs(fitted.posteriors - np.bincount(inverse.ravel(), y_true) / counts),
            weights=counts,
        )
        < 0.01
    )


def test_classifies_unlabeled_documents_including_mined_stems(docs, model):
    scores = score_toxicity(docs, model).collect()
    assert {row.doc_id for row in scores if row.score >= 0.3} == set(
        filter(is_toxic, range(800))
    )
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark, docs):
    no_label_model = train_toxicity(docs, table(spark, [], LABELS_SCHEMA))
    texts = [
        generate_text(1, 30),
        f"{generate_text(1, 30)} blockhead blockhead blockhead",
        "you stupid, worthless loser",
    ]
    clean_score, learned_score, lexicon_score = (
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(corpus(spark, enumerate(texts)), no_label_model)
        )
    )
    assert clean_score < 0.3 <= min(learned_score, lexicon_score)


def test_detects_toxicity_at_end_of_long_text_and_scores_null_as_empty(spark, model):
    long_text = generate_text(1, 100_000)
    rows = [(1, long_text), (2, long_text + " idiot moron" * 2000), (3, None), (4, "")]
    clean_score, toxic_score, null_score, empty_score = (
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(corpus(spark, rows), model)
        )
    )
    assert clean_score < 0.3 <= toxic_score and null_score == empty_score < 0.3


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [(1, text_of(1)), (1, text_of(1)), (None, None)]
    assert collect_sorted_tuples(
        drop_toxic(corpus(spark, [*clean_rows, (1, text_of(8))]), model, 0.3)
    ) == collect_sorted_tuples(corpus(spark, clean_rows))


def test_f1_score_on_held_out_sample_documents(spark, store_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(store_dir, "labels")}
    rows = queries.toxicity_scores(spark, store_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        >= 0.9
    )
