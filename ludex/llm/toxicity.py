"""A toxicity classifier trained with weak supervision.

1. Lexicon and regex labeling functions are applied to every document. If labeled documents are available,
   additional lexicons are mined from them to cover languages and slang missing from the built-in lists.
2. A generative label model estimates the accuracies and correlations of the labeling functions from their
   votes on the whole corpus, and maps each vote mask to a toxicity probability.
3. A logistic regression is trained on these soft labels. Its features also include stems that merely
   correlate with the soft labels, so it generalizes beyond the labeling functions.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludex.llm.arrays import to_list_array, chunk_text_batches
from ludex.llm.label_model import LabelModel, fit_label_model
from ludex.llm.shingles import shingle_sets
from ludex.llm.stems import WordBatch, mine_stems
from ludex.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    RegexLabeler,
    LabelingFunction,
    compute_vote_masks,
    build_labeling_functions,
    collect_stems,
)
from ludex.operators.skew import first_per_key
from ludex.scratch import materialize, materialize_and_count, scratch_scope
from ludex.session import configure_arrow_batch_size
from ludex.sources.tables import repartition_if_small

# Counts per distinct vote mask (up to 2 ** n for n labeling functions) are collected to the driver, so keep n small.
_MAX_VOTERS = 18
# L2 penalty strength, relative to the loss summed over all examples.
_REGULARIZATION = 1.0


class FeatureExtractor(NamedTuple):
    """Extracts classifier features: per-stem rates, the total stem rate and count, and a match flag per regex."""

    stems: Sequence[str]
    patterns: Sequence[RegexLabeler]

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.stems) + 2 + len(self.patterns)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero features of ``texts`` as ``row, feature, value`` arrays (COO format), sorted by row."""
        words = WordBatch(texts)
        rows, features, counts = words.count(self.stems)
        hits = np.bincount(rows, counts, len(texts))
        matches = [pattern.finds(texts) for pattern in self.patterns]
        summary = np.column_stack(
            [
                np.minimum(hits * words.rate_per_hit, 2) * 4,
                np.log(np.maximum(hits, 1)),
                *matches,
            ]
        )
        summary_rows, summary_cols = np.nonzero(summary)
        values = np.append(
            np.minimum(counts * words.rate_per_hit[rows], 2),
            summary[summary_rows, summary_cols],
        )
        rows = np.append(rows, summary_rows)
        features = np.append(features, len(self.stems) + summary_cols)
        order = np.argsort(rows, kind="stable")
        return rows[order], features[order], values[order]


class ToxicityModel(NamedTuple):
    """A trained linear classifier, with the labeling functions and label model used to train it."""

    features: FeatureExtractor
    weights: np.ndarray
    bias: float
    voters: Sequence[LabelingFunction]
    label_model: LabelModel


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labelers: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_examples: int = 30_000,
    max_stems: int = 1000,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id, text``) and possibly empty 0/1 ``labels`` (``doc_id, toxic``).

    The label model is fitted on the votes for all documents. Stems are mined from at most ``max_examples``
    labeled documents, and the classifier is fitted on at most as many documents with their posterior
    labels; both samples are selected by hash. Each mining pass adds at most ``max_stems`` stems.

    Null text is treated as empty. Label rows with a null or no matching document are ignored; if an id has
    several labels, the maximum is used. Duplicate rows each count in the label model but yield one training
    example. With no documents, the model predicts non-toxic for every input. Other columns are ignored.
    """
    texts = _prepare_texts(docs)
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("double").alias("label")
    ).dropna()
    with scratch_scope(docs.sparkSession):
        labels = materialize(
            labels.groupBy("doc_id").agg(F.max("label").alias("label"))
        )
        labeled_sample = _sample_examples(
            texts,
            labels.join(texts.select("doc_id").distinct(), "doc_id"),
            max_examples,
        )
        labelers = [
            *labelers,
            *build_labeling_functions(mine_stems(labeled_sample, max_stems)),
        ]
        if not 0 < len(labelers) <= _MAX_VOTERS:
            raise ValueError(
                f"Needs 1 to {_MAX_VOTERS} voters, the mined ones included, not {len(labelers)}."
            )

        vote_masks = materialize(
            texts.mapInArrow(
                partial(_apply_labeling_functions, labelers), "doc_id long, ballot long"
            )
        )
        label_model, posteriors = _fit_soft_labels(vote_masks, labels, labelers)
        doc_masks = (
            vote_masks.dropna().groupBy("doc_id").agg(F.max("ballot").alias("ballot"))
        )
        examples = _sample_examples(
            texts, doc_masks.join(F.broadcast(posteriors), "ballot"), max_examples
        )

        toxic_labelers = [labeler for labeler in labelers if labeler.says_toxic]
        stems = sorted(
            {*collect_stems(toxic_labelers), *mine_stems(examples, max_stems)}
        )
        features = FeatureExtractor(
            stems,
            [
                labeler
                for labeler in toxic_labelers
                if isinstance(labeler, RegexLabeler)
            ],
        )
        return ToxicityModel(
            features, *_fit_classifier(examples, features), labelers, label_model
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for each ``doc_id, text`` row: the toxicity probability, based only on its full text.

    Null text is scored as empty, and ids may be null or duplicated. Other columns are ignored.
    """
    return _prepare_texts(docs).select(
        "doc_id", _score(model, F.col("text")).alias("score")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_toxicity`` score is below ``threshold``."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(_score(model, _sanitize_text(F.col("text"))) < threshold)


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.nvl(text, F.lit("")))


def _prepare_texts(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    return repartition_if_small(
        docs.select(
            F.col("doc_id").cast("long"), _sanitize_text(F.col("text")).alias("text")
        ),
        "doc_id",
    )


def _score(model: ToxicityModel, text: Column) -> Column:
    features = model.features
    weights = model.weights
    bias = model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [np.empty(0)]
        for chunk in chunk_text_batches([pa.record_batch({"text": texts})]):
            rows, indices, values = features.of(chunk["text"])
            margins.append(
                bias + np.bincount(rows, weights[indices] * values, len(chunk))
            )
        return pa.array(np.exp(-np.logaddexp(0, -np.concatenate(margins))))

    return score(text)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``min_hash, text, label`` for at most ``max_examples`` ids, which also bounds the broadcast size.

    Texts are deduplicated by MinHash; otherwise every word of a heavily duplicated toxic text would look toxic.
    """
    sampled_labels = materialize(
        labels.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id")
    hashed = examples.mapInArrow(
        _add_min_hash, f"{examples.schema.toDDL()}, min_hash long"
    )
    return materialize(first_per_key(hashed, ["min_hash"], ["label", "text"]))


def _add_min_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        shingles, offsets = shingle_sets(chunk["text"], n_words=5)
        min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
        yield chunk.append_column(
            "min_hash", pa.array(np.where(np.diff(offsets) > 0, min_hashes, 0))
        )


def _apply_labeling_functions(
    labelers: Sequence[LabelingFunction], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "ballot": compute_vote_masks(labelers, chunk["text"]),
            }
        )


def _fit_soft_labels(
    vote_masks: DataFrame, labels: DataFrame, labelers: Sequence[LabelingFunction]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the posterior ``label`` for each observed vote mask (``ballot``)."""
    doc_counts = (
        vote_masks.groupBy("doc_id", "ballot").count().join(labels, "doc_id", "left")
    )
    count_exprs = [
        F.sum(F.when(F.col("label").eqNullSafe(label), F.col("count")).otherwise(0))
        for label in (None, 0, 1)
    ]
    counts = np.array(
        sorted(doc_counts.groupBy("ballot").agg(*count_exprs).collect()), np.int64
    ).reshape(-1, 4)
    votes = counts[:, :1] >> np.arange(len(labelers)) & 1 == 1
    model = fit_label_model(
        votes,
        np.array([labeler.says_toxic for labeler in labelers]),
        counts[:, 1],
        counts[:, 2:],
    )
    return model, vote_masks.sparkSession.createDataFrame(
        pa.table({"ballot": counts[:, 0], "label": model.posteriors})
    )


def _fit_classifier(
    examples: DataFrame, features: FeatureExtractor
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and bias.

    Each example is expanded into a toxic and a non-toxic row, weighted by its soft label. Coefficients are
    constrained to be non-negative, so adding abuse to a text cannot make it look less toxic.
    """
    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("chance", "double")
        .add("min_hash", "long")
    )
    vectors, n_examples = materialize_and_count(
        examples.mapInArrow(partial(_vectorize, features), schema)
    )
    if not n_examples:
        return np.zeros(features.size), -np.inf
    probability = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), "chance"))
    weighted_labels = F.stack(
        F.lit(2), F.lit(1.0), probability, F.lit(0.0), 1 - probability
    ).alias("label", "weight")
    # The sample is bounded, so sort it in one partition: a fixed summation order makes the weights bit-reproducible.
    train_df = (
        vectors.repartition(1)
        .sortWithinPartitions("min_hash")
        .select("features", weighted_labels)
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / n_examples,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, features.size, np.zeros(features.size)
        ),
    ).fit(train_df)
    return model.coefficients.toArray(), model.intercept


def _vectorize(
    features: FeatureExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract features as structs matching Spark's internal sparse vector layout."""
    for chunk in chunk_text_batches(batches):
        rows, indices, values = features.of(chunk["text"])
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        vector_type = np.zeros(len(chunk), np.int8)
        size = np.full(len(chunk), features.size, np.int32)
        fields = [
            vector_type,
            size,
            to_list_array(indices.astype(np.int32), offsets),
            to_list_array(values, offsets),
        ]
        vectors = pa.StructArray.from_arrays(
            fields, ["type", "size", "indices", "values"]
        )
        yield pa.record_batch(
            {
                "features": vectors,
                "chance": chunk["label"],
                "min_hash": chunk["min_hash"],
            }
        )
