"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from ludex.session import is_local, temporary_settings
from ludex.sources.folders import temporary_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_scope.get() or _get_checkpoint_dir(spark).rstrip('/')}/ludex-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Lazy results that read it must not be used afterwards."""
    with temporary_folder(
        spark, _get_checkpoint_dir(spark), "ludex-run"
    ) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ludex-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage and lets later steps prune columns and plan with the actual table size.
    Scans read thousands of rows per batch from a file, so use a small ``rows_per_file`` for very large rows.
    """
    path = new_scratch_path(df.sparkSession, "step")
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the count of rows matching ``where`` (all rows by default)."""
    materialized = materialize(df)
    return (
        materialized,
        (materialized if where is None else materialized.filter(where)).count(),
    )


def run_and_materialize(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job and persist only its result, as a table under the checkpoint directory.

    Each step's shuffle files are deleted once its table is written, and intermediate tables when the job ends.
    """
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
