"""Cluster titles into segments by their hardware requirements."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.hardware import cpu_level
from ludex.operators.titles import current_titles
from ludex.scratch import materialize, materialize_and_count
from ludex.session import run_concurrently

FEATURE_COLUMNS = ("ram_level", "disk_level", "cpu_level")
N_SEGMENTS = 5
N_STARTS = 4


def assign_hardware_segments(
    records: DataFrame, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Return the ``FEATURE_COLUMNS`` and k-means ``segment`` for each current title.

    Many titles have identical features, so k-means runs on the distinct points, weighted by title count.
    It is fitted with several seeds, and the model with the lowest training cost is used.
    """
    titles = current_titles(
        records, values=("minimum_ram_gb", "minimum_rom_gb", "cleaned_cpu")
    )
    points = materialize(
        titles.select(
            "source_key",
            F.log2(1 + F.col("minimum_ram_gb").cast("double")).alias("ram_level"),
            F.log2(1 + F.col("minimum_rom_gb").cast("double")).alias("disk_level"),
            cpu_level(F.col("cleaned_cpu")).alias("cpu_level"),
        )
    )
    distinct_points, n_distinct = materialize_and_count(
        points.groupBy(*FEATURE_COLUMNS).count().sortWithinPartitions(*FEATURE_COLUMNS)
    )
    if n_distinct < 2:
        return points.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    train_df = assembler.transform(distinct_points)
    estimators = [
        KMeans(k=n_segments, seed=seed, weightCol="count", predictionCol="segment")
        for seed in range(N_STARTS)
    ]
    models = run_concurrently(
        records.sparkSession,
        [partial(estimator.fit, train_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(points)).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the centroid and title count of each segment."""
    return segmented.groupBy("segment").agg(
        *[F.avg(name).alias(name) for name in FEATURE_COLUMNS],
        F.count("*").alias("n_titles")
    )
