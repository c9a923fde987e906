"""Helpers for splitting, joining and unioning catalog tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from ludex.schemas import CATALOG_SCHEMAS

Tables = Mapping[str, DataFrame]


def split_tables(df: DataFrame) -> dict[str, DataFrame]:
    """Split ``df`` into the four catalog tables, each with one row per input row."""
    return {name: df.select(*schema.names) for name, schema in CATALOG_SCHEMAS.items()}


def join_tables(tables: Tables) -> DataFrame:
    """Join tables that are each unique on ``game_id`` into one wide row per game."""
    return reduce(lambda acc, df: acc.join(df, "game_id"), tables.values())


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
