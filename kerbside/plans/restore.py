"""Rebuild the raw layer and the warehouse of every feed using only an archive store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.failures import signal_failed_feeds, signal_failure
from kerbside.ingest.landing import ArchiveStore
from kerbside.ingest.raw import TABLE_KEY, RawLayer
from kerbside.ingest.snapshots import find_feeds_without_snapshots
from kerbside.operators.counts import count_rows
from kerbside.warehouse.models import FACT_TABLE, TABLES, VIEWS
from kerbside.warehouse.store import Warehouse

_REPORT_COLUMNS = [
    "feed_id",
    "layer",
    "table_name",
    "dt",
    "status",
    "n_rows",
    "n_distinct_rows",
]


class RestoreJob:
    """Load and build stages under ``root``, in the daily job's layout. They share only storage."""

    def __init__(self, spark: SparkSession, root: str, agency_id: str):
        self.agency_id = agency_id
        self.raw = RawLayer(spark, f"{root}/raw")
        self.warehouse = Warehouse(spark, f"{root}/warehouse")

    def load(self, archives: ArchiveStore, dt: date | None = None) -> DataFrame:
        """Load each feed's latest snapshot, or the one dated ``dt``, and report raw row counts."""
        latest_dates = archives.newest_dates(rescan=True)
        if latest_dates.isEmpty():
            signal_failure(f"The archive store {archives.root} is empty")
        snapshots = archives.latest(latest_dates) if dt is None else archives.read(dt)
        self.raw.load(snapshots)
        missing_feeds = self.raw.absent_feeds.replace(
            find_feeds_without_snapshots(latest_dates, snapshots)
        )
        signal_failed_feeds(missing_feeds, f"No snapshot of {dt}")
        records = self.raw.records()
        counts = count_rows(
            {"raw": records}, "layer", by=TABLE_KEY, most_rows=records.count()
        )
        tables = self.raw.headers().withColumn("status", F.lit("restored"))
        return _build_layer_report(tables, counts.drop("layer"), "raw")

    def build(self) -> DataFrame:
        """Publish the models of the loaded feeds and report row counts for all eleven per feed."""
        feeds = self.raw.feeds()
        builds = self.warehouse.build_feeds(feeds, self.agency_id)
        signal_failed_feeds(builds.dropna(subset="failure"), "The build failed")
        models = self.warehouse.built_feeds(feeds, self.agency_id)
        status = (
            F.when(F.isnull("failure"), "restored")
            .otherwise("build_failed")
            .alias("status")
        )
        tables = builds.select(
            "*", status, F.explode(F.lit([*VIEWS, *TABLES])).alias("table_name")
        )
        n_visits = max(feeds["stop_times"].count(), models[FACT_TABLE].count())
        counts = count_rows(models, "table_name", by=["feed_id"], most_rows=n_visits)
        return _build_layer_report(tables, counts, "model")


def _build_layer_report(tables: DataFrame, counts: DataFrame, layer: str) -> DataFrame:
    is_restored = F.col("status") == "restored"
    count_cols = {
        name: F.when(is_restored, F.coalesce(name, F.lit(0)))
        for name in _REPORT_COLUMNS[-2:]
    }
    report = tables.join(counts, TABLE_KEY, "left").withColumns(
        {**count_cols, "layer": F.lit(layer)}
    )
    return report.select(_REPORT_COLUMNS)
