"""Atomic writes: output is written to a hidden staging folder and then renamed into place.

Readers never see partial output, and a folder exists only once its write has completed,
which makes jobs restartable. Nothing is ever overwritten. Like streaming checkpoints,
this relies on a file system that renames folders atomically.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ludex.session import run_concurrently

_ORIGIN_FILE = "_origin"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, using the session's default file system if none is given."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` that Spark does not treat as hidden, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(bytearray(text.encode()))


def _read_text(spark: SparkSession, path: str) -> str | None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising ``FileExistsError`` if ``target`` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it on exit."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def publish(
    spark: SparkSession,
    target: str,
    write: Callable[[str], None],
    origin: str | None = None,
) -> None:
    """Call ``write`` with a staging path, and rename that path to ``target`` only if the write succeeds.

    ``origin`` is lineage metadata identifying the input, which ``is_published`` checks.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(target)
    with temporary_folder(
        spark, file_system.makeQualified(hadoop_path).getParent().toString(), "_draft"
    ) as staging_dir:
        write(f"{staging_dir}/content")
        if origin:
            _write_text(spark, f"{staging_dir}/content/{_ORIGIN_FILE}", origin)
        rename(spark, f"{staging_dir}/content", target)


def is_published(spark: SparkSession, target: str, origin: str) -> bool:
    """Return whether ``target`` was published from ``origin``. Raise if it exists with a different or unknown origin."""
    if not exists(spark, target):
        return False
    if (stored_origin := _read_text(spark, f"{target}/{_ORIGIN_FILE}")) != origin:
        raise FileExistsError(
            f"{target} was made from {stored_origin or 'something unknown'}, not from {origin}"
        )
    return True


def validate_load_name(load: str) -> str:
    """Check that ``load`` is safe to use in a folder name and return it."""
    if not re.fullmatch(r"[\w.-]+", load):
        raise ValueError(
            f"A load's name may hold only letters, digits, '_', '.' and '-', unlike {load!r}"
        )
    return load


def get_load_path(folder: str, load: str) -> str:
    """Return the partition path for ``load`` in an append-only ``folder``."""
    return f"{folder}/load={validate_load_name(load)}"


def append_load(
    spark: SparkSession, folder: str, write: Callable[[str], None], load: str | None
) -> None:
    """Add one load to an append-only folder. Named loads are idempotent: an existing one is skipped."""
    target = get_load_path(folder, load or uuid.uuid4().hex)
    if not exists(spark, target):
        publish(spark, target, write)


def append_loads(
    rows: DataFrame,
    columns: Sequence[str | Column],
    folder: str,
    load: str | Column | None,
    file_format: str,
    **options: str,
) -> None:
    """Append ``columns`` of ``rows`` like ``append_load``, but ``load`` may also be a column naming each row's load.

    The input is scanned once regardless of the number of loads, which are then committed one at a time.
    """
    spark = rows.sparkSession
    if not isinstance(load, Column):
        append_load(
            spark,
            folder,
            rows.select(*columns).write.format(file_format).options(**options).save,
            load,
        )
        return
    with temporary_folder(spark, folder, "_draft") as staging_dir:
        output_df = rows.select(*columns, load.alias("load"))
        output_df.write.save(
            f"{staging_dir}/loads", file_format, partitionBy="load", **options
        )
        for name in sorted(
            set(list_names(spark, f"{staging_dir}/loads"))
            - set(list_names(spark, folder))
        ):
            rename(spark, f"{staging_dir}/loads/{name}", f"{folder}/{name}")


def append_rows(rows: DataFrame, folder: str, load: str | None = None) -> None:
    """Append ``rows`` as Parquet using ``append_load``."""
    append_load(rows.sparkSession, folder, rows.write.parquet, load)


def read_loads(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read all committed loads in an append-only folder, or return an empty DataFrame if there are none."""
    if not list_names(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.load(
        folder, file_format, schema, recursiveFileLookup=True, **options
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table as Parquet to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        [partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()],
    )


def read_tables(
    spark: SparkSession, folder: str, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Read the tables written by ``write_tables``."""
    return {
        name: spark.read.schema(schema).parquet(f"{folder}/{name}")
        for name, schema in schemas.items()
    }


def publish_tables(
    tables: Mapping[str, DataFrame], target: str
) -> dict[str, DataFrame]:
    """Publish several tables atomically and return DataFrames that read the published files."""
    spark = next(iter(tables.values())).sparkSession
    publish(spark, target, partial(write_tables, tables))
    return read_tables(spark, target, {name: df.schema for name, df in tables.items()})
