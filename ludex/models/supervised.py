"""Base class for supervised models that predict one field of a title from its other fields."""

from abc import ABC, abstractmethod
from functools import partial
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ludex.operators.titles import newest_records
from ludex.schemas import DOUBLE, TEXT, struct
from ludex.scratch import materialize_and_count
from ludex.session import run_concurrently
from ludex.sources import folders

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# A title is held out if the SHA-256 of its source key starts with one of these digits, giving a stable 25% test split.
TEST_SPLIT_DIGITS = ("0", "1", "2", "3")

_REPORT_SCHEMA = struct(metric=TEXT, model=DOUBLE, baseline=DOUBLE)


class FittedModel(Protocol):
    """Interface for a fitted model, such as a ``PipelineModel``."""

    def transform(self, titles: DataFrame, /) -> DataFrame:
        """Add the columns that ``TitleModel.prediction`` reads."""

    def save(self, path: str, /) -> None:
        """Save the model in the format that ``TitleModel.load`` reads."""


class TitleModel(ABC):
    """Trains on the latest record of each title and saves ``model``, ``predictions`` and ``report`` to a folder."""

    fields: tuple[str, ...]
    metric: str
    prediction_type: DataType = DOUBLE

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    @abstractmethod
    def label(self) -> Column:
        """Return the column expression for the value to predict."""

    def is_labelled(self) -> Column:
        """Return a predicate for titles whose ``label`` is valid for training."""
        return F.col("label").isNotNull()

    @abstractmethod
    def inputs(self) -> dict[str, Column]:
        """Return the pipeline's input columns by name. They must not leak the label."""

    @abstractmethod
    def fit(self, examples: DataFrame) -> FittedModel:
        """Fit a model on a non-empty DataFrame with the ``inputs`` and ``label`` columns."""

    def load(self, path: str) -> FittedModel:
        """Load a saved model produced by ``fit``."""
        return PipelineModel.load(path)

    @abstractmethod
    def prediction(self) -> Column:
        """Return the expression that derives the predicted value from the pipeline's output."""

    @abstractmethod
    def evaluate(self, train: DataFrame, test: DataFrame) -> tuple[float, float]:
        """Return the ``metric`` on ``test`` for the model and for a constant baseline."""

    def train(self, records: DataFrame) -> DataFrame:
        """Train the model, publish the folder, and return ``source_key, split, label, predicted`` for every title."""
        is_held_out = F.substring(F.sha2("source_key", 256), 1, 1).isin(
            *TEST_SPLIT_DIGITS
        )
        split = F.when(
            self.is_labelled(), F.when(is_held_out, TEST).otherwise(TRAIN)
        ).otherwise(UNLABELLED)
        labelled = (
            self._titles(records)
            .withColumn("label", self.label())
            .withColumn("split", split)
        )
        base_cols = ("source_key", "split", "label")
        is_train = F.col("split") == TRAIN
        titles, n_train = materialize_and_count(
            labelled.select(*base_cols, *self.inputs()), where=is_train
        )
        model = self.fit(titles.filter(is_train)) if n_train else None
        predictions = self._apply(model, titles).select(*base_cols, "predicted")

        def write_results(staging_dir: str) -> None:
            predictions.write.parquet(f"{staging_dir}/predictions")
            saved_predictions = self._spark.read.schema(predictions.schema).parquet(
                f"{staging_dir}/predictions"
            )
            self._measure(saved_predictions, is_trained=bool(model)).write.json(
                f"{staging_dir}/report"
            )

        def write_outputs(staging_dir: str) -> None:
            save_tasks = [partial(model.save, f"{staging_dir}/model")] if model else []
            run_concurrently(
                self._spark, [partial(write_results, staging_dir), *save_tasks]
            )

        folders.publish(self._spark, self._folder, write_outputs)
        return self._spark.read.schema(predictions.schema).parquet(
            f"{self._folder}/predictions"
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Return ``source_key, predicted`` for titles in later crawls, predicting null if the training set was empty."""
        if not folders.exists(self._spark, f"{self._folder}/report"):
            raise FileNotFoundError(f"There is no saved model at {self._folder}")
        path = f"{self._folder}/model"
        model = self.load(path) if folders.exists(self._spark, path) else None
        return self._apply(model, self._titles(records)).select(
            "source_key", "predicted"
        )

    def report(self) -> DataFrame:
        """Return the held-out ``metric`` for the ``model`` and the ``baseline``."""
        return self._spark.read.schema(_REPORT_SCHEMA).json(f"{self._folder}/report")

    def _measure(self, predictions: DataFrame, is_trained: bool) -> DataFrame:
        train, test = (
            predictions.filter(F.col("split") == split) for split in (TRAIN, TEST)
        )
        scores = (
            self.evaluate(train, test)
            if is_trained and not test.isEmpty()
            else (None, None)
        )
        values = [F.lit(self.metric), *(F.lit(score).cast(DOUBLE) for score in scores)]
        return (
            self._spark.range(1, numPartitions=1)
            .select(*values)
            .toDF(*_REPORT_SCHEMA.names)
        )

    def _titles(self, records: DataFrame) -> DataFrame:
        return newest_records(records, *self.fields).withColumns(self.inputs())

    def _apply(self, model: FittedModel | None, titles: DataFrame) -> DataFrame:
        if model is None:
            return titles.withColumn(
                "predicted", F.lit(None).cast(self.prediction_type)
            )
        return model.transform(titles).withColumn("predicted", self.prediction())
