"""Train the three title models on past crawls and score a new crawl with the saved models."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.models.prices import PriceModel
from ludex.models.reception import ReceptionModel
from ludex.models.tags import TagModel
from ludex.operators.skew import fits_broadcast, last_per_key, lookup_join
from ludex.operators.titles import RECENCY
from ludex.scratch import materialize
from ludex.session import run_concurrently

MODELS = {"tag": TagModel, "price": PriceModel, "reception": ReceptionModel}

_PREDICTION_COLUMNS = {
    "tag": "predicted_tag",
    "price": "predicted_price",
    "reception": "p_positive",
}
_CRAWL_ORDER = ("started_at", "crawl_id")


def latest_finished_crawl(runs: DataFrame) -> int | None:
    """Return the id of the latest completed crawl that retained its records."""
    finished = runs.filter(
        (F.col("kept") == "records") & F.col("finished_at").isNotNull()
    )
    return finished.agg(F.max_by("crawl_id", F.struct(*_CRAWL_ORDER))).first()[0]


def records_before(
    records: DataFrame, runs: DataFrame, crawl_id: int | None
) -> DataFrame:
    """Return the records of the crawls in ``runs`` that started before ``crawl_id``."""
    sort_key = F.struct(*_CRAWL_ORDER)
    cutoff = runs.filter(F.col("crawl_id") == crawl_id).agg(F.max(sort_key)).scalar()
    earlier_crawls = runs.filter(sort_key < cutoff).select("crawl_id")
    return lookup_join(
        records, earlier_crawls, ["crawl_id"], "inner", fits_broadcast(earlier_crawls)
    )


def train_models(records: DataFrame, folder: str) -> None:
    """Train all ``MODELS`` and save each to a new subfolder named after it."""
    spark = records.sparkSession
    run_concurrently(
        spark,
        [
            partial(model_cls(spark, f"{folder}/{name}").train, records)
            for name, model_cls in MODELS.items()
        ],
    )


def score_crawl(
    records: DataFrame, runs: DataFrame, crawl_id: int | None, folder: str
) -> DataFrame:
    """Score each title's latest record in a crawl with the models saved in ``folder``.

    ``is_new`` flags titles absent from all earlier crawls. No models are trained, and ``folder`` is not modified.
    """
    spark = records.sparkSession
    crawl_records = records.filter(F.col("crawl_id") == crawl_id).dropna(
        subset="source_key"
    )
    titles = materialize(last_per_key(crawl_records, ["source_key"], RECENCY))
    seen_keys = (
        records_before(records, runs, crawl_id)
        .select("source_key", F.lit(False).alias("is_new"))
        .distinct()
    )
    flagged = (
        titles.select("source_key", "crawl_id", "record_id")
        .join(seen_keys, "source_key", "left")
        .fillna(True)
    )
    predictions = (
        model_cls(spark, f"{folder}/{name}")
        .predict(titles)
        .withColumnRenamed("predicted", _PREDICTION_COLUMNS[name])
        for name, model_cls in MODELS.items()
    )
    return reduce(lambda acc, df: acc.join(df, "source_key"), predictions, flagged)
