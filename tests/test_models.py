"""Test that models outperform their baselines on held-out titles and handle minimal training data."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from ludex.models import segments
from ludex.models.prices import PriceModel
from ludex.models.reception import ReceptionModel
from ludex.models.tags import TagModel
from ludex.queries.inputs import records
from tests.support import (
    assert_same_rows,
    document,
    documents,
    select_columns,
    to_rows,
    table_rows,
    write_table,
)

MODELS = (TagModel, PriceModel, ReceptionModel)


def newest(data_dir) -> dict[str, dict]:
    sorted_rows = sorted(
        table_rows(data_dir, "game_records"),
        key=lambda row: (row["scraped_at"], row["record_id"]),
    )
    return {
        row["source_key"]: row for row in sorted_rows if row["source_key"] is not None
    }


def is_held_out(source_key: str) -> bool:
    return hashlib.sha256(source_key.encode()).hexdigest() < "4"


def check_train_test_split(rows, data_dir, is_labelled):
    """Assert that each title appears once in the correct split, and return the train and test rows."""
    expected = [
        {
            "source_key": key,
            "split": (
                ("test" if is_held_out(key) else "train")
                if is_labelled(title)
                else "unlabelled"
            ),
        }
        for key, title in newest(data_dir).items()
    ]
    assert_same_rows(select_columns(rows, ["source_key", "split"]), expected)
    return (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )


@pytest.mark.parametrize("model", MODELS)
def test_saved_model_reproduces_predictions(spark, awkward_dir, tmp_path, model):
    predictions_df = model(spark, str(tmp_path / "model")).train(
        records(spark, awkward_dir)
    )
    saved_model = model(spark, str(tmp_path / "model"))
    assert_same_rows(
        saved_model.predict(records(spark, awkward_dir)),
        predictions_df.select("source_key", "predicted").dropna(),
    )
    (report,) = to_rows(saved_model.report())
    assert report["metric"] == model.metric and None not in report.values()


@pytest.mark.parametrize("model", MODELS)
def test_prediction_requires_at_least_one_training_example(spark, tmp_path, model):
    titles = [document(i, review_summary="Mixed") for i in range(40)]
    held_out = [title for title in titles if is_held_out(title["source_key"])]
    train_example = next(title for title in titles if title not in held_out)
    untrained_rows = to_rows(
        model(spark, str(tmp_path / "none")).train(documents(spark, held_out))
    )
    assert [row["predicted"] for row in untrained_rows] == [None] * len(held_out) != []
    trained_rows = to_rows(
        model(spark, str(tmp_path / "one")).train(
            documents(spark, [train_example, *held_out])
        )
    )
    expected = {
        TagModel: "Co-op",
        PriceModel: pytest.approx(120.0),
        ReceptionModel: 0.0,
    }[model]
    assert all(row["predicted"] == expected for row in trained_rows)


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    titles = list(newest(awkward_dir).values())
    retagged = [
        title | {"game_tag": "Other"} if is_held_out(title["source_key"]) else title
        for title in titles
    ]
    before_df, after_df = (
        TagModel(spark, str(tmp_path / name))
        .train(documents(spark, rows))
        .select("source_key", "predicted")
        for name, rows in (("before", titles), ("after", retagged))
    )
    assert_same_rows(before_df, after_df)


def test_tag_model_fits_thousands_of_classes(spark, tmp_path):
    titles = [
        document(i, game_tag=f"tag{i}", description=f"word{i}") for i in range(4000)
    ]
    predictions_df = TagModel(spark, str(tmp_path / "model")).train(
        documents(spark, titles)
    )
    assert predictions_df.filter("split = 'train' and label != predicted").isEmpty()


def test_identical_points_are_assigned_to_same_segment(spark):
    segments_df = segments.assign_hardware_segments(
        documents(spark, [document(i) for i in range(7)])
    )
    assert [row.segment for row in segments_df.collect()] == [0] * 7


def exact_cosine_similarities(data_dir):
    titles = newest(data_dir)
    term_freqs = [
        Counter(map(str.lower, re.findall("[A-Za-z0-9]+", row["description"] or "")))
        for row in titles.values()
    ]
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    tfidf = np.array(
        [[counts[term] for term in doc_freqs] for counts in term_freqs], float
    )
    tfidf *= np.log(len(titles) / np.array(list(doc_freqs.values())))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True).clip(1e-12)
    similarities = tfidf @ tfidf.T
    np.fill_diagonal(similarities, 0)
    return {key: index for index, key in enumerate(titles)}, similarities


def check_and_score_neighbours(neighbours, data_dir) -> float:
    """Validate each neighbour pair and return the total similarity as a fraction of the exact top-5 total."""
    (key_to_index, similarities), neighbours_by_key = exact_cosine_similarities(
        data_dir
    ), defaultdict(list)
    for row in sorted(to_rows(neighbours), key=lambda row: row["place"]):
        assert (
            0
            < row["similarity"]
            == pytest.approx(
                similarities[
                    key_to_index[row["source_key"]], key_to_index[row["similar_key"]]
                ]
            )
        )
        neighbours_by_key[row["source_key"]].append(row)
    for key, index in key_to_index.items():
        top_k = neighbours_by_key[key]
        assert (
            len({row["similar_key"] for row in top_k})
            == len(top_k)
            == min(5, np.count_nonzero(similarities[index]))
        )
        assert [row["place"] for row in top_k] == list(range(1, len(top_k) + 1))
        assert top_k == sorted(top_k, key=lambda row: -row["similarity"])
    return (
        sum(row["similarity"] for top_k in neighbours_by_key.values() for row in top_k)
        / np.sort(similarities)[:, -5:].sum()
    )


def generate_word_ids(n_titles: int) -> list[np.ndarray]:
    """Generate synthetic word IDs for each title, following a Zipf distribution like natural language."""
    rng = np.random.default_rng(7)
    weights = 1 / np.arange(1, 301)
    return [
        rng.choice(300, rng.integers(1, 40), p=weights / weights.sum())
        for _ in range(n_titles)
    ]
