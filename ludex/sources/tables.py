"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ludex.schemas import CATALOG_SCHEMAS, INPUT_SCHEMAS


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of input table ``name``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from a data folder."""
    return read_input(spark, f"{data_dir}/{name}.parquet", name)


def read_loaded_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four catalog tables written by earlier, unvalidated loads, keyed by catalog table name."""
    return {
        name: read_table(spark, data_dir, f"loaded_{name}") for name in CATALOG_SCHEMAS
    }


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row processing.

    A DataFrame with enough partitions to use at least half the cores is returned unchanged, so large
    inputs never incur this shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, partition_key)
