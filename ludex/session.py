"""SparkSession setup for the CLI, and library-specific session settings."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_BROADCAST_BYTES = "spark.ludex.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.ludex.maxGroupRows"
_DEFAULT_LIMITS = {MAX_BROADCAST_BYTES: 64 * 1024 * 1024, MAX_GROUP_ROWS: 100_000}

_MAX_CONCURRENT_ACTIONS = 8
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4_000_000)}
_SESSION_CONF = {
    "spark.ui.enabled": "false",
    # Loads and micro-batches reuse their plans, which together exceed the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ludex", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SESSION_CONF | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a size is already configured.

    Each batch is buffered several times off-heap. The setting is not restored because evaluation is lazy.
    """
    for name, value in get_unset_settings(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(name, value)


def get_size_threshold(spark: SparkSession, conf_key: str) -> int:
    """Return the size at which an operator switches strategy. Thresholds never affect results."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks overlap with other actions.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
