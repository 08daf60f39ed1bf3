"""Upserts on plain Parquet, so that jobs can update a few rows without a full table rewrite."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from dugout.errors import DataError
from dugout.operators.joins import lookup_join, semi_join
from dugout.sources import storage
from dugout.sources.storage import join_path

VERSION = "table_version"
BUCKET = "key_bucket"

_IS_KEY = "is_table_key"
_KEY_ORDER = "table_key"
_N_BUCKETS = "table_buckets"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as a snapshot plus versioned change sets, one directory each.

    A change set replaces all earlier rows with a matching key, using null-safe equality. A
    version is visible only after its write commits, so an interrupted write leaves the previous
    version readable. Writes are idempotent: rewriting a version overwrites it without creating
    duplicates. Concurrent writers are not supported.

    The table is compacted into a new snapshot once at least ``snapshot_after`` change sets total
    a quarter of the last snapshot's size, which keeps rewrite cost proportional to rows changed.

    With ``n_buckets``, each version is hash-partitioned on the first key column so that
    ``look_up`` can prune partitions. The bucket count is fixed when the table is created.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    snapshot_after: int = 16
    n_buckets: int = 1

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table, reading its schema and key from the Parquet metadata."""
        schema = cls(spark, path, StructType(), ())._stored_schema()
        if schema is None:
            raise DataError(f"no version of a table has been committed in {path}")
        key_columns = tuple(field.name for field in schema if field.metadata[_IS_KEY])
        return cls(
            spark, path, schema, tuple(schema[0].metadata.get(_KEY_ORDER, key_columns))
        )

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if nothing has been committed."""
        return max(
            self._versions("snapshots") + self._versions("changes"), default=None
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0."""
        self._write(df, "snapshots", 0)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit a change set, by default as the next version, and return the written rows."""
        if version is None:
            version = (self.latest_version() or 0) + 1
        written_df = self._write(df, "changes", version)
        if self._is_snapshot_due(version):
            self._write(self.read(version), "snapshots", version)
        return written_df

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._merge(version, buckets=None)

    def look_up(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return rows matching ``keys_df`` on the first key column, reading only their buckets."""
        if not any(self._parts(version)):
            return self.read(version)
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        return semi_join(self._merge(version, buckets), keys_df, self.key[0])

    def _merge(self, version: int | None, buckets: list[int] | None) -> DataFrame:
        snapshot_versions, change_versions = self._parts(version)
        snapshot_df = self._scan("snapshots", snapshot_versions, buckets)
        changes_df = self._scan("changes", change_versions, buckets)
        if len(snapshot_versions) + len(change_versions) <= 1:
            return (snapshot_df if snapshot_versions else changes_df).drop(VERSION)
        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max(VERSION).alias("_newest")
        )
        df = lookup_join(
            snapshot_df.unionByName(changes_df),
            latest_versions_df,
            self.key,
            nulls_match=True,
        )
        return df.filter(f"_newest IS NULL OR _newest = {VERSION}").drop(
            VERSION, "_newest"
        )

    def _is_snapshot_due(self, version: int) -> bool:
        snapshot_versions, change_versions = self._parts(version)
        if len(change_versions) < self.snapshot_after:
            return False
        return 4 * self._size("changes", change_versions) >= self._size(
            "snapshots", snapshot_versions
        )

    def _parts(self, version: int | None) -> tuple[list[int], list[int]]:
        """Return the last snapshot version, if any, and later change versions up to ``version``."""
        snapshot_versions = self._versions("snapshots", up_to=version)[-1:]
        return snapshot_versions, self._versions(
            "changes", max(snapshot_versions, default=-1), version
        )

    def _versions(
        self, subdir: str, after: int = -1, up_to: int | None = None
    ) -> list[int]:
        names = storage.child_names(self.spark, join_path(self.path, subdir))
        all_versions = sorted(
            int(name.partition("=")[2]) for name in names if name.startswith(VERSION)
        )
        versions_in_range = [
            v for v in all_versions if v > after and (up_to is None or v <= up_to)
        ]
        return [
            v
            for v in versions_in_range
            if storage.is_complete(self.spark, self._folder(subdir, v))
        ]

    def _scan(
        self, subdir: str, versions: list[int], buckets: list[int] | None
    ) -> DataFrame:
        schema = StructType([*self.schema, StructField(VERSION, LongType())])
        if not versions:
            return storage.empty_table(self.spark, schema)
        if self._bucket_count > 1:
            schema.add(BUCKET, LongType())
        reader = self.spark.read.schema(schema).option(
            "basePath", join_path(self.path, subdir)
        )
        df = reader.parquet(*(self._folder(subdir, version) for version in versions))
        if self._bucket_count > 1 and buckets is not None:
            df = df.filter(col(BUCKET).isin(buckets))
        return df.drop(BUCKET)

    def _write(self, df: DataFrame, subdir: str, version: int) -> DataFrame:
        table_metadata = {_KEY_ORDER: list(self.key), _N_BUCKETS: self._bucket_count}
        columns = [
            col(name).alias(name, metadata={_IS_KEY: name in self.key} | table_metadata)
            for name in self.schema.names
        ]
        df = df.select(*columns)
        version_dir = self._folder(subdir, version)
        if self._bucket_count == 1:
            return storage.write_table(df, version_dir)
        bucketed_df = df.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
        return storage.write_table(
            bucketed_df, version_dir, partition_by=[BUCKET]
        ).drop(BUCKET)

    def _bucket(self) -> Column:
        key_field = self.schema[self.key[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)),
            lit(self._bucket_count),
        )

    @cached_property
    def _bucket_count(self) -> int:
        schema = self._stored_schema()
        return (
            self.n_buckets if schema is None else schema[0].metadata.get(_N_BUCKETS, 1)
        )

    def _stored_schema(self) -> StructType | None:
        for subdir in ("changes", "snapshots"):
            for version in reversed(self._versions(subdir)):
                version_dir = self._folder(subdir, version)
                # An empty bucketed version has no data files to read the schema from.
                if set(storage.child_names(self.spark, version_dir)) - {
                    storage.SUCCESS_MARKER
                }:
                    return self.spark.read.parquet(version_dir).drop(BUCKET).schema
        return None

    def _size(self, subdir: str, versions: list[int]) -> int:
        return sum(
            storage.size_in_bytes(self.spark, self._folder(subdir, v)) for v in versions
        )

    def _folder(self, subdir: str, version: int) -> str:
        return join_path(self.path, subdir, f"{VERSION}={version}")
