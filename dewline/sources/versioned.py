"""A versioned Parquet table with atomic commits."""

import json
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewline.sources import folders

MAX_FILE_ROWS = 20_000_000
_MANIFEST_FILE = "_pieces.json"


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored as `version=N` subfolders.

    Versions are immutable and committed atomically. A job can therefore read the table while
    writing the next version, a failed run leaves the last version readable, and micro-batch
    retries are idempotent when the batch id is used as the version.

    With `partition_by`, a commit overwrites only the partitions it has rows for. Each partition is
    written as a few files of bounded size, sorted by `sort_by`. A per-version manifest maps each
    partition to the version that stores it, so read cost does not grow with the number of
    versions.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    _written: list[int] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def versions(self) -> list[int]:
        """List the committed version numbers in ascending order."""
        return sorted(
            map(int, folders.partition_values(self.spark, self.folder, "version"))
        )

    def commit(
        self, df: DataFrame, version: int | None = None, replacing: Collection[str] = ()
    ) -> int:
        """Commit `df` as `version` (by default the next one), unless that version already exists.

        Partitions listed in `replacing` are overwritten even if `df` has no rows for them.
        """
        if version is None:
            version = max(self.versions(), default=0) + 1
        df = df.to(self._columns)
        if self.partition_by:
            # Rebalancing sends a small partition to one task and splits a large one across tasks.
            rebalanced_df = df.hint("rebalance", self.partition_by)
            sorted_df = rebalanced_df.sortWithinPartitions(
                self.partition_by, *self.sort_by
            )
            writer = sorted_df.write.partitionBy(self.partition_by)
        else:
            writer = df.write
        writer = writer.option("maxRecordsPerFile", MAX_FILE_ROWS)

        def write(location: str) -> None:
            writer.parquet(location)
            if self.partition_by:
                previous = self._pieces(self._last(version))
                manifest = {
                    name: v for name, v in previous.items() if name not in replacing
                }
                new_partitions = folders.partition_values(
                    self.spark, location, self.partition_by
                )
                manifest |= dict.fromkeys(new_partitions, version)
                folders.write_text(
                    self.spark, location, _MANIFEST_FILE, json.dumps(manifest)
                )

        if folders.write_atomic_if_absent(
            self.spark, self.folder, f"version={version}", write
        ):
            self._written.append(version)
        return version

    def read(self, version: int) -> DataFrame:
        """Read only the rows written in the given version."""
        return self._scan([self._location(version)])

    def read_all(self) -> DataFrame:
        """Read the rows of all versions, for tables used as an append-only log."""
        return self._scan(
            [self.folder] if folders.exists(self.spark, self.folder) else []
        )

    def latest(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding version `before`.

        The result is empty if there is none. With `partitions`, no others are listed or read.
        """
        manifest = self._pieces(self._last(before))
        selected = (
            manifest if partitions is None else sorted(manifest.keys() & partitions)
        )
        return self._scan([self._location(manifest[name], name) for name in selected])

    def superseded(self, before: int | None = None) -> list[str]:
        """List the folders that `latest` no longer reads. Cleanup is left to the table's owner."""
        manifest = self._pieces(self._last(before))
        return [
            self._location(version, name)
            for version in self.versions()
            if before is None or version < before
            for name, source_version in self._pieces(version).items()
            if source_version == version != manifest.get(name)
        ]

    def drop_own_history(self, version: int) -> None:
        """Delete older versions written by this instance that are not needed to retry `version`."""
        previous_version = self._last(version)
        retained = {version, previous_version, *self._pieces(previous_version).values()}
        for expired_version in [
            v for v in self._written if v < version and v not in retained
        ]:
            folders.delete_folder(self.spark, self._location(expired_version))
            self._written.remove(expired_version)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        partition_values = df.select(F.col(self.partition_by).cast("string")).distinct()
        return {row[0] for row in partition_values.collect()}

    @cached_property
    def _columns(self) -> StructType:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return schema.toNullable()

    def _last(self, before: int | None) -> int | None:
        # Fast path: streams usually need the previous batch, so avoid listing thousands of versions.
        if before is not None and folders.exists(
            self.spark, self._location(before - 1)
        ):
            return before - 1
        return max(
            (v for v in self.versions() if before is None or v < before), default=None
        )

    def _pieces(self, version: int | None) -> dict[str, int]:
        """Return the partition-to-version manifest as of `version`.

        An unpartitioned table has a single entry.
        """
        if version is None:
            return {}
        if not self.partition_by:
            return {"": version}
        return json.loads(
            folders.read_text(self.spark, f"{self._location(version)}/{_MANIFEST_FILE}")
        )

    def _location(self, version: int, partition: str = "") -> str:
        version_path = f"{self.folder}/version={version}"
        return (
            f"{version_path}/{self.partition_by}={partition}"
            if partition
            else version_path
        )

    def _scan(self, locations: list[str]) -> DataFrame:
        if not locations:
            null_columns = [
                F.lit(None).cast(col.dataType).alias(col.name) for col in self._columns
            ]
            return self.spark.range(0).select(*null_columns).filter(F.lit(False))
        reader = self.spark.read.schema(self._columns).option("basePath", self.folder)
        return reader.parquet(*locations).select(*self._columns.names)
