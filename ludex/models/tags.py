"""Predict a title's tag from its name and description."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import is_filled, words
from ludex.models.supervised import TitleModel
from ludex.operators.skew import fits_broadcast, lookup_join
from ludex.schemas import DOUBLE, TEXT, struct
from ludex.scratch import materialize
from ludex.sources.tables import repartition_if_small

SMOOTHING = 0.1

# Token appended to every title, so that titles with no in-vocabulary words get the default tag.
_BIAS_TOKEN = ""
_WEIGHTS_SCHEMA = struct(word=TEXT, tag=TEXT, gain=DOUBLE, gain_per_word=DOUBLE)


class TagWeights(NamedTuple):
    """Sparse weights with one row per observed (word, tag) pair, scaling to any number of words and tags.

    A tag's score is the sum of ``gain`` over a title's words, plus ``gain_per_word`` times the word count.
    """

    table: DataFrame

    def transform(self, titles: DataFrame) -> DataFrame:
        """Add the highest-scoring ``tag`` to each title."""
        title_hash = F.xxhash64("source_key").alias("title")
        n_words = F.size("words").alias("n_words")
        token = F.explode(F.array_append("words", _BIAS_TOKEN)).alias("word")
        tokens = repartition_if_small(titles, "source_key").select(
            title_hash, n_words, token
        )
        score = F.round(
            F.sum("gain") + F.max(F.col("n_words") * F.col("gain_per_word")), 9
        )
        scores = (
            _inner_join_lookup(tokens, self.table, "word")
            .groupBy("title", "tag")
            .agg(score.alias("score"))
        )
        best_tags = scores.groupBy("title").agg(
            F.max_by("tag", F.struct("score", "tag")).alias("tag")
        )
        return titles.select("*", title_hash).join(best_tags, "title")

    def save(self, path: str) -> None:
        """Write the weights to ``path`` as Parquet."""
        self.table.write.parquet(path)


def _inner_join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    return lookup_join(df, lookup, [join_key], "inner", fits_broadcast(lookup))


class TagModel(TitleModel):
    """Complement naive Bayes over the full vocabulary. Trains in one pass and is robust to class imbalance."""

    fields = ("game_tag", "name", "description")
    metric = "accuracy"
    prediction_type = TEXT

    def label(self) -> Column:
        return F.col("game_tag")

    def is_labelled(self) -> Column:
        return is_filled(F.col("label"))

    def inputs(self) -> dict[str, Column]:
        return {"words": words(F.concat_ws(" ", "name", "description"))}

    def fit(self, examples: DataFrame) -> TagWeights:
        """Weight each (word, tag) pair by how much rarer the word is in the titles of all other tags."""
        tokens = examples.select(
            F.col("label").alias("tag"), F.explode_outer("words").alias("word")
        )
        counts = materialize(
            tokens.groupBy("word", "tag").agg(F.count("word").alias("n"))
        )
        n_tokens, vocab_size = counts.agg(F.sum("n"), F.count_distinct("word")).first()
        by_word = counts.groupBy("word").agg(
            (F.sum("n") + SMOOTHING).alias("n_anywhere")
        )
        n_complement = n_tokens - F.sum("n") + SMOOTHING * (vocab_size + 1)
        by_tag = counts.groupBy("tag").agg(F.log(n_complement).alias("gain_per_word"))
        gain = F.log(F.col("n_anywhere") / (F.col("n_anywhere") - F.col("n")))
        weights = _inner_join_lookup(
            _inner_join_lookup(counts, by_word, "word"), by_tag, "tag"
        ).withColumn("gain", gain)
        bias = by_tag.orderBy(F.desc("gain_per_word"), F.desc("tag")).limit(1)
        bias = bias.withColumns({"word": F.lit(_BIAS_TOKEN), "gain": F.lit(0.0)})
        return TagWeights(
            materialize(weights.select(*_WEIGHTS_SCHEMA.names).unionByName(bias))
        )

    def load(self, path: str) -> TagWeights:
        return TagWeights(self._spark.read.schema(_WEIGHTS_SCHEMA).parquet(path))

    def prediction(self) -> Column:
        return F.col("tag")

    def evaluate(self, train: DataFrame, test: DataFrame) -> tuple[float, float]:
        majority_label = (
            train.groupBy("label")
            .count()
            .orderBy(F.desc("count"), "label")
            .first()
            .label
        )
        correct = [
            (F.col("label") == pred).cast("double")
            for pred in (F.col("predicted"), majority_label)
        ]
        return tuple(test.agg(*map(F.avg, correct)).first())
