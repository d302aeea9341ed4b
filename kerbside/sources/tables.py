"""Versioned Parquet tables with atomic commits.

Every write goes to a new numbered directory and becomes visible only once its commit file exists.
A failed job therefore leaves the previous version readable, and readers are isolated from writers.
This module never deletes data; see ``superseded``. Concurrent writers to a table are not supported.
"""

import json
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.joins import prepare_for_skew_join, union_all
from kerbside.sources.files import MarkerFolder
from kerbside.sources.scratch import read_parquet_with_schema

_COMMIT_FILE = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v[0-9]{9}")


@dataclass(frozen=True)
class Version:
    """A table version: either a full snapshot or a delta containing only the changed keys.

    ``details`` holds a small amount of JSON metadata that is committed with the version.
    """

    spark: SparkSession
    path: str
    schema: StructType
    is_whole: bool
    details: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def release(self) -> str | None:
        """The release marker shared by versions that were committed together, if any."""
        return self.details.get("awaits")

    def rows(self) -> DataFrame:
        df = self.with_cleared_keys()
        return df if self.is_whole else df.filter(~F.col("_cleared")).drop("_cleared")

    def with_cleared_keys(self) -> DataFrame:
        return read_parquet_with_schema(self.spark, self.path, self.schema)

    def noting(self, **details) -> "Version":
        return replace(self, details=self.details | details)

    def commit(self) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "is_whole": self.is_whole,
            **self.details,
        }
        MarkerFolder(self.spark, self.path).publish(_COMMIT_FILE, json.dumps(metadata))


def commit_atomically(versions: Sequence[Version]) -> None:
    """Commit versions of sibling tables so that one release marker makes them all visible at once."""
    marker = f"../../_releases/{uuid.uuid4().hex}"
    for version in versions:
        version.noting(awaits=marker).commit()
    MarkerFolder(versions[0].spark, versions[0].path).create(marker)


class VersionedTable:
    """A table that is fully overwritten by each write."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._folder = MarkerFolder(spark, path)

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the committed rows. Raises ``FileNotFoundError`` if the table has no commits."""
        return self._combine(self._committed())

    def last_version(self) -> Version:
        return self._committed()[-1]

    def prepare(self, rows: DataFrame) -> Version:
        """Stage a full snapshot, which is not visible to readers until it is committed."""
        return self._write(rows, is_whole=True)

    def replace(self, rows: DataFrame, **details) -> DataFrame:
        """Overwrite the table's rows, schema and metadata, and return a scan of the new version."""
        version = self.prepare(rows).noting(**details)
        version.commit()
        return version.rows()

    def superseded(self) -> list[str]:
        """Return the version directories that new readers do not need, for a retention job to delete."""
        oldest_live_path = min(
            (version.path for version in self._live_versions()), default=""
        )
        paths = (f"{self.path}/{name}" for name in self._version_names())
        return [path for path in paths if path < oldest_live_path]

    def _committed(self) -> list[Version]:
        if not (versions := self._live_versions()):
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return versions

    def _combine(self, versions: list[Version]) -> DataFrame:
        if len(versions) > 1:
            raise ValueError(
                f"{self.path} holds changes by key; open it as a KeyedTable"
            )
        return versions[0].rows()

    def _write(self, rows: DataFrame, is_whole: bool) -> Version:
        version_number = (
            max((int(name[1:]) for name in self._version_names()), default=0) + 1
        )
        version = Version(
            self.spark, f"{self.path}/v{version_number:09d}", rows.schema, is_whole
        )
        self._save(rows, version.path)
        return version

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy(*self.partition_by).parquet(path)

    def _version_names(self) -> list[str]:
        return [
            name for name in self._folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _live_versions(self) -> list[Version]:
        """Return the latest committed full snapshot and the deltas committed since, oldest first."""
        versions = []
        for name in reversed(self._version_names()):
            if not self._folder.has(f"{name}/{_COMMIT_FILE}"):
                continue
            metadata = json.loads(self._folder.read(f"{name}/{_COMMIT_FILE}"))
            if "awaits" in metadata and not self._folder.has(
                f"{name}/{metadata['awaits']}"
            ):
                continue
            schema = StructType.fromJson(metadata.pop("schema"))
            is_whole = metadata.pop("is_whole")
            versions.insert(
                0,
                Version(self.spark, f"{self.path}/{name}", schema, is_whole, metadata),
            )
            if is_whole:
                break
        return versions


class KeyedTable(VersionedTable):
    """A merge-on-read table that supports upserts by key without rewriting unchanged rows.

    Keys must be non-null but need not be unique; the latest write to a key replaces all its rows.
    Beyond ``max_changes`` deltas, the table is compacted into a full snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        max_changes: int = 16,
    ):
        super().__init__(spark, path, partition_by)
        self.key = list(key)
        self.max_changes = max_changes

    def upsert(self, rows: DataFrame, clear: DataFrame | None = None) -> None:
        """Replace all rows for the keys in ``rows``, and delete keys that appear only in ``clear``.

        The operation is idempotent, which makes restarts safe.
        """
        self.prepare_upsert(rows, clear).commit()
        if self.n_changes() > self.max_changes:
            self.prepare(self.read().hint("rebalance", *self.partition_by)).commit()

    def prepare_upsert(
        self, rows: DataFrame, clear: DataFrame | None = None
    ) -> Version:
        """Stage an upsert, which is not visible to readers until it is committed."""
        if not self.exists():
            return self.prepare(rows)
        changes_df = rows.withColumn("_cleared", F.lit(False))
        if clear is not None:
            tombstones_df = clear.select(*self.key, F.lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._write(changes_df, is_whole=False)

    def n_changes(self) -> int:
        return len(self._committed()) - 1

    def versions_after(self, version_name: str | None) -> list[Version]:
        """Return the live versions after ``version_name``, or all of them if that version is not live."""
        versions = self._committed()
        live_names = [version.name for version in versions]
        return (
            versions[live_names.index(version_name) + 1 :]
            if version_name in live_names
            else versions
        )

    def _combine(self, versions: list[Version]) -> DataFrame:
        base, *deltas = versions
        if not deltas:
            return base.rows()
        changes_df = union_all(
            version.with_cleared_keys().withColumn("_age", F.lit(age))
            for age, version in enumerate(reversed(deltas))
        )
        latest_df = prepare_for_skew_join(
            changes_df.groupBy(self.key).agg(F.min("_age").alias("_age"))
        )
        upserted_df = changes_df.filter(~F.col("_cleared")).join(
            latest_df, [*self.key, "_age"], "left_semi"
        )
        unchanged_df = base.rows().join(latest_df, self.key, "left_anti")
        return unchanged_df.unionByName(upserted_df.drop("_age", "_cleared")).select(
            base.schema.names
        )


class DatePartitionedTable(VersionedTable):
    """A history table partitioned by ``dt``, in which a write rewrites only the affected partitions.

    Each commit maps every date to its directory, so reads scan only the requested partitions.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        version = self.last_version()
        partitions = version.details["folders"]
        paths = (
            f"{self.path}/{partitions[day]}"
            for day in partitions
            if dates is None or day in dates
        )
        return self.spark.read.schema(version.schema).parquet(*paths)

    def upsert(self, rows: DataFrame, keys_df: DataFrame) -> None:
        """Replace the rows matching ``keys_df`` with ``rows``, whose keys must all be in ``keys_df``."""
        affected_dates, partitions = collect_distinct_dates(keys_df), {}
        if self.exists():
            partitions = self.last_version().details["folders"]
            rows = rows.unionByName(
                self.read(affected_dates).join(keys_df, self.key, "left_anti")
            )
        version = self.prepare(rows)
        partitions = {
            day: path for day, path in partitions.items() if day not in affected_dates
        }
        for name in MarkerFolder(self.spark, version.path).names():
            if name.startswith("day="):
                partitions[name.removeprefix("day=")] = f"{version.name}/{name}"
        version.noting(folders=partitions).commit()

    def superseded(self) -> list[str]:
        partition_paths = (
            self.last_version().details["folders"].values() if self.exists() else ()
        )
        referenced_paths = {
            f"{self.path}/{path.partition('/')[0]}" for path in partition_paths
        }
        return [path for path in super().superseded() if path not in referenced_paths]

    def _save(self, rows: DataFrame, path: str) -> None:
        rebalanced_df = rows.withColumn("day", F.col("dt")).hint("rebalance", "day")
        rebalanced_df.write.partitionBy("day").parquet(path)


def collect_distinct_dates(rows: DataFrame) -> set[str]:
    """Collect the distinct ``dt`` values as strings. The result has at most one entry per calendar day."""
    return {
        row.dt for row in rows.select(F.col("dt").cast("string")).distinct().collect()
    }
