"""SCD Type 2 history of the route dimension: one version per period with unchanged attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.gtfs import MODEL_COLUMNS
from kerbside.history.changes import feed_date_window
from kerbside.sources.archives import HEADER, SNAPSHOT_KEY, read_snapshots
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import KeyedTable

ROUTE_KEY = ["feed_id", "route_id"]
STATE_COLUMNS = [name for name in MODEL_COLUMNS["routes"] if name != "route_id"]


class RouteHistory:
    """Route versions with ``valid_from`` and ``valid_to``, plus the processed snapshot dates."""

    def __init__(self, spark: SparkSession, root: str):
        self._versions = KeyedTable(spark, f"{root}/versions", ["feed_id"])
        self._dates = KeyedTable(spark, f"{root}/dates", SNAPSHOT_KEY)

    def read(self) -> DataFrame:
        return self._versions.read()

    def merge(self, snapshots: DataFrame) -> None:
        """Incrementally merge snapshots into the route versions without rereading earlier archives.

        Dates may arrive out of order and in batches of any size. Reprocessing a date is
        idempotent unless its archive was replaced, in which case the new archive takes precedence.
        """
        feed = read_snapshots(snapshots, {"routes": MODEL_COLUMNS["routes"]})
        new_dates = feed[HEADER].select(SNAPSHOT_KEY)
        dates = self._timeline(new_dates)
        trimmed_names = {
            name: F.trim(name) for name in ("route_short_name", "route_long_name")
        }
        routes = (
            feed["routes"]
            .fillna("")
            .withColumns(trimmed_names)
            .join(dates, SNAPSHOT_KEY)
        )
        observations = _route_observations(routes, F.col("dt"), F.col("next_dt"))
        if self._versions.exists():
            observations = observations.unionByName(self._stored_sightings(dates))
        # Write dates first: a failure between the upserts leaves the date looking unchanged until re-merged.
        self._dates.upsert(new_dates)
        self._versions.upsert(_versions(observations), clear=new_dates)

    def _timeline(self, new_dates: DataFrame) -> DataFrame:
        """Return all dates of the affected feeds, flagging new dates and their direct successors."""
        dates = new_dates.withColumn("is_new", F.lit(True))
        if self._dates.exists():
            existing_dates = self._dates.read().join(
                new_dates.select("feed_id"), "feed_id", "left_semi"
            )
            dates = dates.unionByName(existing_dates.withColumn("is_new", F.lit(False)))
        return materialize(
            dates.groupBy(SNAPSHOT_KEY)
            .agg(F.bool_or("is_new").alias("is_new"))
            .withColumn(
                "follows_new", F.lag("is_new", default=False).over(feed_date_window())
            )
            .withColumn("next_dt", F.lead("dt").over(feed_date_window()))
        )

    def _stored_sightings(self, dates: DataFrame) -> DataFrame:
        """Convert stored versions to observations, closing on each new date and reopening after it."""
        dt, is_new = F.col("dt"), F.col("is_new")
        existing_versions = self.read()
        version_starts = existing_versions.withColumn("dt", F.col("valid_from")).join(
            dates, SNAPSHOT_KEY
        )
        is_within_version = (dt > F.col("valid_from")) & F.coalesce(
            dt < F.col("valid_to"), F.lit(True)
        )
        splits = existing_versions.join(
            dates.filter(is_new | F.col("follows_new")), "feed_id"
        ).filter(is_within_version)
        return _route_observations(
            version_starts, F.when(~is_new, dt), F.col("valid_to")
        ).unionByName(
            _route_observations(splits, F.when(~is_new, dt), F.when(is_new, dt))
        )


def _route_observations(
    routes: DataFrame, observed_dt: Column, tombstone_dt: Column
) -> DataFrame:
    """Emit each route's ``state`` on ``observed_dt`` and a null state on ``tombstone_dt``.

    The null state is a tombstone marking a date by which the route may have been removed.
    """
    state = F.struct(*STATE_COLUMNS)
    observations = F.stack(
        F.lit(2), observed_dt, state, tombstone_dt, F.when(F.lit(False), state)
    )
    return (
        routes.select(*ROUTE_KEY, observations)
        .toDF(*ROUTE_KEY, "dt", "state")
        .dropna(subset="dt")
    )


def _versions(observations: DataFrame) -> DataFrame:
    """Build versions valid from one state change to the next, using the minimum state per date."""
    route_window = feed_date_window("route_id")
    return (
        observations.groupBy(*ROUTE_KEY, "dt")
        .agg(F.min("state").alias("state"))
        .withColumn(
            "changes", ~F.col("state").eqNullSafe(F.lag("state").over(route_window))
        )
        .filter("changes")
        .withColumn("valid_to", F.lead("dt").over(route_window))
        .filter(F.col("state").isNotNull())
        .select(*ROUTE_KEY, F.col("dt").alias("valid_from"), "valid_to", "state.*")
    )
