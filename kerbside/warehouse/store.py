"""Publish and read the warehouse models."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.counts import count_rows
from kerbside.operators.joins import union_all
from kerbside.session import run_concurrently
from kerbside.sources.feed import Feed
from kerbside.sources.tables import KeyedTable, Version, commit_atomically
from kerbside.warehouse.conversions import get_build_status, filter_buildable_feeds
from kerbside.warehouse.frequency import stop_frequency
from kerbside.warehouse.models import (
    FACT_TABLE,
    MART_TABLE,
    STAR_TABLES,
    STOP_DIMENSION,
    TABLES,
    VIEWS,
    AgencyModels,
)

# No stored table evaluates these casts on every row, so the build must validate them explicitly.
_VIEW_CAST_COLUMNS = {
    "stg_routes": "route_type",
    "stg_trips": "direction_id",
    "stg_stop_times": "stop_sequence",
}


class MartUnreadableError(RuntimeError):
    """No mart has been published, or its table is corrupt."""


class MartEmptyError(RuntimeError):
    """The published mart is empty, usually because no route matches the selected agency."""


class Warehouse:
    """The published dimensions, fact table and mart, each stored as a table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.builds = self.table("builds")

    def table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", ["feed_id"])

    def build(self, feed: Feed, agency_id: str) -> dict[str, DataFrame]:
        """Fully rebuild the five tables and register all eleven models as temporary views.

        A missing column or a malformed value in the agency's rows raises before any table is
        committed, so a failed build leaves the previous one in place.
        """
        models = AgencyModels(feed, agency_id)
        views = {name: models[name] for name in _VIEW_CAST_COLUMNS}
        views["stg_stop_times"] = models.with_malformed_sequence()
        cast_values_df = union_all(
            views[name].select(F.col(column).alias("value"))
            for name, column in _VIEW_CAST_COLUMNS.items()
        )
        validation_writer = cast_values_df.write.format("noop").mode("append")
        self.publish(models, validation_writer.save)
        return self.expose(models)

    def build_feeds(
        self, feeds: Feed, agency_id: str, upsert: bool = False, **metadata
    ) -> DataFrame:
        """Publish the buildable feeds, and return each feed's ``failure`` (null on success).

        With ``upsert``, the published rows of other feeds are preserved. ``metadata`` is committed
        with the build and returned by ``last_build``.
        """
        prepare = self.builds.prepare_upsert if upsert else self.builds.prepare
        builds_version = prepare(get_build_status(feeds, agency_id)).noting(
            agency_id=agency_id, **metadata
        )
        status_df = builds_version.rows()
        models = AgencyModels(filter_buildable_feeds(feeds, status_df), agency_id)
        self.publish(
            models, along_with=[builds_version], only=status_df if upsert else None
        )
        return status_df

    def last_build(self) -> dict:
        """Return the last ``build_feeds`` metadata, or ``{}`` if a table is missing or was replaced since."""
        try:
            builds_version, *table_versions = (
                self.table(name).last_version() for name in ("builds", *TABLES)
            )
        except FileNotFoundError:
            return {}
        return (
            builds_version.details
            if all(v.release == builds_version.release for v in table_versions)
            else {}
        )

    def built_feeds(self, feeds: Feed, agency_id: str) -> dict[str, DataFrame]:
        """Register and return the eleven models for all feeds published by ``build_feeds``."""
        return self.expose(
            AgencyModels(filter_buildable_feeds(feeds, self.builds.read()), agency_id)
        )

    def last_built_feeds(self, feeds: Feed, agency_id: str) -> dict[str, DataFrame]:
        """Return the eleven models for only the feeds written by the last ``build_feeds``."""
        models = AgencyModels(
            filter_buildable_feeds(feeds, self.builds.last_version().rows()), agency_id
        )
        latest_tables = {
            name: self.table(name).last_version().rows() for name in TABLES
        }
        return {name: models[name] for name in VIEWS} | latest_tables

    def publish(
        self,
        models: AgencyModels,
        *validations: Callable[[], None],
        along_with: Sequence[Version] = (),
        only: DataFrame | None = None,
    ) -> None:
        """Write the star schema, derive the mart from it, then commit all five tables atomically.

        ``validations`` run concurrently with the writes; if one raises, nothing is committed.
        ``along_with`` holds prepared versions of other tables under the root to include in the same
        commit. If ``only`` is given, the models are upserted, replacing just the feeds it lists.
        """

        def prepare_version(name: str, df: DataFrame) -> Version:
            table = self.table(name)
            return table.prepare(df) if only is None else table.prepare_upsert(df, only)

        write_tasks = [
            partial(prepare_version, name, models[name]) for name in STAR_TABLES
        ]
        star_versions = dict(
            zip(
                STAR_TABLES,
                run_concurrently(self.spark, call, [*write_tasks, *validations]),
            )
        )
        mart = stop_frequency(
            star_versions[FACT_TABLE].rows(),
            star_versions[STOP_DIMENSION].rows(),
            models.scope,
        )
        commit_atomically(
            [*along_with, *star_versions.values(), prepare_version(MART_TABLE, mart)]
        )

    def expose(self, models: AgencyModels) -> dict[str, DataFrame]:
        """Register the views of ``models`` and the stored tables as temporary SQL views."""
        published = {name: models[name] for name in VIEWS}
        published |= {name: self.table(name).read() for name in TABLES}
        for name, df in published.items():
            df.createOrReplaceTempView(name)
        return published

    def read_mart(self) -> DataFrame:
        """Read the published mart, raising ``MartUnreadableError`` or ``MartEmptyError`` if unusable."""
        try:
            mart = self.table(MART_TABLE).read()
            is_empty = mart.isEmpty()
        except Exception as error:
            raise MartUnreadableError(
                f"Cannot read the mart under {self.root}"
            ) from error
        if is_empty:
            raise MartEmptyError(f"The mart under {self.root} has no rows")
        return mart


def count_model_rows(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's ``kind``, row count and distinct row count."""
    kind = F.when(F.col("model").isin(*VIEWS), "view").otherwise("table").alias("kind")
    return count_rows(models, "model").select(
        "model", kind, "n_rows", "n_distinct_rows"
    )
