"""Versioned Parquet tables that support upserts by key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludex.operators.skew import last_per_key
from ludex.sources import folders
from ludex.sources.lookups import (
    WantedKeys,
    cluster_by_bucket,
    with_bucket_field,
    should_use_lookup,
)

_WHOLE, _CHANGES = "whole", "changes"


@dataclass(frozen=True)
class KeyedTables:
    """Merge-on-read tables that share ``keys`` and commit together, stored as ``<root>/<version>-<kind>/<table>``.

    Most versions are deltas holding only changed rows. Once the deltas reach ``max_change_ratio`` times
    the size of the latest snapshot, the next version is compacted into a new snapshot. This keeps
    compaction cost proportional to the volume of changes and bounds read amplification.
    Tables listed in ``looked_up`` are clustered for key lookups. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    schemas: Mapping[str, StructType]
    keys: Sequence[str]
    looked_up: Sequence[str] = ()
    max_change_ratio: float = 3

    def next_version(self) -> int:
        """Return the latest published version number plus one, or 0 if there is none."""
        return max(self._kinds(), default=-1) + 1

    def read(
        self, name: str, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read a table's current state, or its state prior to version ``before``.

        If ``only`` is given, the table is filtered to its keys before versions are merged, so a small
        batch scans little data and avoids shuffling the table.
        """
        paths = [f"{folder}/{name}" for folder in self._current_folders(before)]
        df = self._scan(name, paths, only)
        if len(paths) > 1:
            df = last_per_key(df, self.keys, ["_version"])
        return df.select(*self.schemas[name].names)

    def read_unmerged(self, name: str, covering: DataFrame) -> DataFrame:
        """Read the latest snapshot and its deltas unmerged, including at least the rows with keys in ``covering``.

        A table no larger than ``covering`` is returned unfiltered, which avoids scanning ``covering``.
        """
        paths = [f"{folder}/{name}" for folder in self._current_folders()]
        stored_bytes = sum(folders.size_in_bytes(self.spark, path) for path in paths)
        key_filter_df = covering if should_use_lookup(covering, stored_bytes) else None
        return self._scan(name, paths, key_filter_df).select(*self.schemas[name].names)

    def upsert(
        self,
        changes: Mapping[str, DataFrame],
        version: int | None = None,
        check: Callable[[str], None] | None = None,
    ) -> None:
        """Upsert ``changes`` (one row per key per table) as the next version, or as ``version`` if that is new.

        ``check`` is called with the staging folder after the write and may raise to abort the commit.
        """
        if version is None:
            version = self.next_version()
        elif version < self.next_version():
            return
        tables = {
            name: changes[name].select(*schema.names)
            for name, schema in self.schemas.items()
        }
        sizes = [
            folders.size_in_bytes(self.spark, folder)
            for folder in self._current_folders()
        ]
        kind = (
            _CHANGES
            if sizes and sum(sizes[1:]) < self.max_change_ratio * sizes[0]
            else _WHOLE
        )
        if kind == _WHOLE:
            tables = {
                name: changes_df.unionByName(
                    self.read(name).join(changes_df, list(self.keys), "left_anti")
                )
                for name, changes_df in tables.items()
            }
        tables |= {
            name: cluster_by_bucket(tables[name], self.keys) for name in self.looked_up
        }

        def write_and_validate(staging_dir: str) -> None:
            folders.write_tables(tables, staging_dir)
            if check:
                check(staging_dir)

        folders.publish(self.spark, f"{self.root}/{version}-{kind}", write_and_validate)

    def _scan(
        self, name: str, paths: Sequence[str], only: DataFrame | None
    ) -> DataFrame:
        if not paths:
            return folders.create_empty_df(self.spark, self.schemas[name])
        version = F.regexp_extract(
            "_metadata.file_path", r"/([0-9]+)-[a-z]+/[^/]+/[^/]+\z", 1
        ).cast("long")
        df = (
            self.spark.read.schema(with_bucket_field(self.schemas[name]))
            .parquet(*paths)
            .withColumn("_version", version)
        )
        return df if only is None else WantedKeys(only, self.keys).select_from(df)

    def _kinds(self) -> dict[int, str]:
        name_parts = (
            name.split("-") for name in folders.list_names(self.spark, self.root)
        )
        return {int(version): kind for version, kind in name_parts}

    def _current_folders(self, before: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and all subsequent deltas."""
        kinds = {
            version: kind
            for version, kind in self._kinds().items()
            if before is None or version < before
        }
        if kinds and _WHOLE not in kinds.values():
            raise FileNotFoundError(
                f"{self.root} has changes but no whole version for them to apply to"
            )
        snapshot_version = max(
            (version for version, kind in kinds.items() if kind == _WHOLE), default=0
        )
        return [
            f"{self.root}/{version}-{kind}"
            for version, kind in kinds.items()
            if version >= snapshot_version
        ]
