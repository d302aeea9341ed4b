"""Access the raw, string-typed tables of a GTFS feed by name."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.gtfs import (
    LINEAGE_COLUMNS,
    OPTIONAL_COLUMNS,
    RAW_TABLES,
    REQUIRED_MEMBERS,
    TABLE_SUFFIX,
)
from kerbside.sources.csv_files import read_csv_table
from kerbside.sources.files import MarkerFolder


class Feed:
    """Raw tables indexed by name and loaded lazily.

    IDs are unique only within a feed. When the tables contain multiple feeds or snapshots, ``scope``
    lists the columns that identify each one, and the warehouse adds them to every join and grouping key.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], scope: Sequence[str] = ()
    ):
        self._open_table = cache(load_table)
        self.scope = tuple(scope)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def open(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load tables concurrently, since each requires a file listing and a footer read."""
        names = list(names)
        with ThreadPoolExecutor() as pool:
            return dict(zip(names, pool.map(self._open_table, names)))

    def key(self, *columns: str) -> list[str]:
        """Return the composite key made of the scope columns followed by ``columns``."""
        return [*self.scope, *columns]

    def replacing(self, **overrides: DataFrame) -> "Feed":
        return Feed(
            lambda name: overrides[name] if name in overrides else self[name],
            self.scope,
        )

    def create_views(self, names: Sequence[str] = RAW_TABLES) -> None:
        """Register each table as the temporary view ``raw_<name>``."""
        for name, df in self.open(names).items():
            df.createOrReplaceTempView(f"raw_{name}")


def read_feed(spark: SparkSession, directory: str) -> Feed:
    """Read the feed in ``directory`` from raw ``<name>.parquet`` tables or extracted CSV files."""
    if not (csv_paths := list_csv_files(spark, directory)):
        return Feed(lambda name: spark.read.parquet(f"{directory}/{name}.parquet"))

    def load_csv_table(name: str) -> DataFrame:
        if name not in csv_paths:
            raise FileNotFoundError(f"{directory} has no {name}{TABLE_SUFFIX}")
        return read_csv_table(spark, csv_paths[name]).records

    return build_feed_from_source_tables(spark, load_csv_table)


def list_csv_files(spark: SparkSession, directory: str) -> dict[str, str]:
    """Map table names to paths for an extracted or exported feed; empty for any other directory."""
    csv_paths = {
        name.removeprefix("member=").removesuffix(TABLE_SUFFIX): f"{directory}/{name}"
        for name in MarkerFolder(spark, directory).names()
        if name.endswith(TABLE_SUFFIX)
    }
    return csv_paths if "stop_times" in csv_paths else {}


def build_feed_from_source_tables(
    spark: SparkSession, load_table: Callable[[str], DataFrame]
) -> Feed:
    """Build a feed from a publisher's source tables, filling in missing optional tables and columns."""

    def load_normalized_table(name: str) -> DataFrame:
        try:
            df = load_table(name).withColumnRenamed("date", "exception_date")
        except FileNotFoundError:
            if name + TABLE_SUFFIX in REQUIRED_MEMBERS:
                raise
            df = spark.range(0).drop("id")
        missing = [
            c
            for c in (*OPTIONAL_COLUMNS.get(name, ()), *LINEAGE_COLUMNS)
            if c not in df.columns
        ]
        return df.select(
            "*", *(F.lit(None).cast("string").alias(column) for column in missing)
        )

    return Feed(load_normalized_table)
