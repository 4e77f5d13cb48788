"""Versioned Parquet tables with atomic, idempotent writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopspan.plans.checkpoints import MeasuredFrame
from hopspan.sources.folders import (
    escape_glob,
    exists,
    list_matching_paths,
    publish_file,
)


class VersionedTable:
    """A Parquet table partitioned by `version`, compatible with any Parquet reader.

    Each version is written to a hidden staging directory and committed by renaming it. Like
    Structured Streaming checkpoints, this requires atomic renames and a single writer. Data is
    never overwritten or deleted. `split_by` adds a partition column within each version.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: str | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._split_by = split_by
        self._columns = StructType.fromDDL(schema).fieldNames()

    def has(self, version: int) -> bool:
        return exists(self._spark, self._folder(version))

    def latest(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        version_dirs = list_matching_paths(
            self._spark, f"{escape_glob(self._path)}/version=*"
        )
        return max(
            (int(version_dir.rpartition("=")[2]) for version_dir in version_dirs),
            default=-1,
        )

    def write(self, version: int, rows: DataFrame) -> None:
        """Write the table's columns from `rows` as `version`, unless that version exists."""
        if not self.has(version):
            staging_path = f"{self._path}/_attempt-{uuid.uuid4().hex}"
            rows.select(*self._columns).write.parquet(
                staging_path, partitionBy=self._split_by
            )
            publish_file(self._spark, staging_path, self._folder(version))

    def write_next(self, rows: DataFrame) -> None:
        """Write `rows` as the next version."""
        self.write(self.latest() + 1, rows)

    def merge(
        self,
        version: int,
        changes: MeasuredFrame,
        keys: Sequence[str],
        delete_if: str = "false",
    ) -> None:
        """Apply `changes` to the previous version as upserts or deletes and write `version`."""
        previous = self.read(version - 1)
        unchanged = previous.join(
            changes.select(*keys).for_join(), list(keys), "left_anti"
        )
        upserts = changes.frame.where(f"NOT ({delete_if})").select(*self._columns)
        self.write(version, unchanged.unionByName(upserts))

    def read(self, version: int) -> DataFrame:
        """Read a single version. Version 0 reads as empty until it is written."""
        paths = (
            [escape_glob(self._folder(version))]
            if version > 0 or self.has(version)
            else []
        )
        return (
            self._spark.read.schema(self._schema).parquet(*paths).select(*self._columns)
        )

    def read_latest(self) -> DataFrame:
        return self.read(self.latest())

    def read_all(self) -> DataFrame:
        """Read all versions, including the `version` partition column."""
        paths = [escape_glob(self._path)] if exists(self._spark, self._path) else []
        return self._spark.read.schema(f"{self._schema}, version bigint").parquet(
            *paths
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/version={version}"
