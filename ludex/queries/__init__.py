"""Predefined queries that run the jobs: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that persist output write to a new
path in the session's shared directory and return the data read back from it. The ``*_sql`` modules
provide independent DuckDB SQL reference implementations for the tests to compare against.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "crawl",
    "catalog",
    "pages",
    "links",
    "cleaning",
    "files",
    "quality",
    "reports",
    "models",
    "steps",
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
