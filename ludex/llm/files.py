"""Binary file writes and byte-range reads from Spark tasks, in a folder shared by all executors."""

import uuid
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.arrays import run_boundaries
from ludex.scratch import materialize
from ludex.sources import folders

_PAGE_BYTES = 4096


class SharedFolder(NamedTuple):
    """A folder that tasks access through Arrow's local, HDFS or object-store file system."""

    uri: str

    def create(self, name: str) -> pa.NativeFile:
        """Create a file and return its output stream."""
        file_system, path = FileSystem.from_uri(self.uri)
        return file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access with ``read_at``."""
        file_system, path = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{path}/{name}")


class FileBackedArray:
    """A lazily read array of ``size`` entries of type ``dtype``, stored at ``offset`` in a file."""

    def __init__(self, file: pa.NativeFile, offset: int, dtype: str, size: int) -> None:
        self._file = file
        self._offset = offset
        self._dtype = np.dtype(dtype)
        self.size, self.n_bytes = size, size * self._dtype.itemsize

    def read(self) -> np.ndarray:
        """Read the entire array."""
        return self._read_range(0, self.size)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the entries at ``indices``, reading only the required pages and coalescing adjacent reads."""
        per_page = _PAGE_BYTES // self._dtype.itemsize
        pages, page_indices = np.unique(indices // per_page, return_inverse=True)
        runs = pairwise(run_boundaries(pages - np.arange(len(pages))))
        chunks = [
            self._read_range(pages[start] * per_page, (pages[end - 1] + 1) * per_page)
            for start, end in runs
        ]
        return np.concatenate([np.empty(0, self._dtype), *chunks])[
            page_indices * per_page + indices % per_page
        ]

    def _read_range(self, start: int, end: int) -> np.ndarray:
        n_bytes = (min(end, self.size) - start) * self._dtype.itemsize
        offset = start * self._dtype.itemsize
        return np.frombuffer(
            self._file.read_at(n_bytes, self._offset + offset), self._dtype
        )


def resolve_shared_folder(spark: SparkSession, path: str) -> SharedFolder:
    """Resolve ``path`` to a ``SharedFolder`` the same way Spark resolves paths."""
    return SharedFolder(folders.to_uri(spark, path))


def new_file_name(suffix: str) -> str:
    """Generate a file name unique to the current task attempt. Names sort by partition id."""
    return f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}{suffix}"


def write_files(
    spark: SparkSession, folder: str, write_fn: Callable[[SharedFolder], DataFrame]
) -> DataFrame:
    """Run a file-writing job and return its materialized manifest, which lists the files in a ``file`` column.

    Spark keeps the output rows of only one attempt per task. Only the files listed in those rows are
    committed to ``folder``, so failed and speculative attempts leave no orphan files.
    """
    with folders.temporary_folder(spark, folder, "_attempts") as staging_folder:
        manifest = materialize(write_fn(resolve_shared_folder(spark, staging_folder)))
        for name in manifest.agg(F.collect_set("file")).first()[0]:
            folders.rename(spark, f"{staging_folder}/{name}", f"{folder}/{name}")
    return manifest
