"""Feed history reports built from the delivery table in ``data_dir``.

Reports that persist tables write them under ``store``, which defaults to a new scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.defaults import AGENCY_ID
from kerbside.gtfs import MODEL_COLUMNS
from kerbside.history import changes, marts
from kerbside.history.routes import RouteHistory
from kerbside.ingest.snapshots import resolve_snapshots, split_latest
from kerbside.sources.archives import read_snapshots
from kerbside.sources.deliveries import read_deliveries
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import KeyedTable
from kerbside.warehouse.conversions import get_build_status


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's history: latest date, missing days and unchanged days."""
    return changes.build_snapshot_catalog(read_deliveries(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added or removed files and added, removed or reordered columns between snapshots."""
    return changes.detect_schema_drift(
        resolve_snapshots(read_deliveries(spark, data_dir))
    )


def timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips that were added, removed, rerouted, retimed or reassigned in each snapshot."""
    return changes.detect_timetable_changes(
        resolve_snapshots(read_deliveries(spark, data_dir))
    )


def route_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill the route history, merge each feed's latest snapshot, and return all versions."""
    history = RouteHistory(
        spark, f"{store or new_scratch_path(spark, 'history')}/route_history"
    )
    for snapshots in split_latest(resolve_snapshots(read_deliveries(spark, data_dir))):
        history.merge(snapshots)
    return history.read()


def snapshot_build_failures(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Return snapshots that are valid archives but cannot be built, with the failure reason."""
    feed = read_snapshots(
        resolve_snapshots(read_deliveries(spark, data_dir)), MODEL_COLUMNS
    )
    return get_build_status(feed, agency_id).dropna(subset="failure")


def frequency_backfill(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    dt: date | None = None,
    store: str | None = None,
) -> DataFrame:
    """Backfill marts for every feed and date, or reprocess only ``dt``, and return the history."""
    deliveries = read_deliveries(spark, data_dir)
    if dt is not None:
        deliveries = deliveries.filter(F.col("dt") == dt.isoformat())
    root = store or new_scratch_path(spark, "history")
    history = marts.FrequencyHistory(spark, f"{root}/frequency_history")
    history.process(resolve_snapshots(deliveries), agency_id)
    return history.measures.read()


def merge_mart_changes(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    store: str | None = None,
) -> DataFrame:
    """Merge each feed's latest successful build into the persisted mart and return the changes.

    If the mart does not exist, it is first initialized from each feed's previous successful build.
    """
    latest_marts = marts.build_latest_marts(
        resolve_snapshots(read_deliveries(spark, data_dir)), agency_id, n_good=2
    )
    previous_measures, latest_measures = marts.get_previous_and_latest_measures(
        latest_marts
    )
    root = store or new_scratch_path(spark, "history")
    target = KeyedTable(spark, f"{root}/current_mart", marts.FEED_MART_KEY)
    if not target.exists():
        target.replace(previous_measures)
    return marts.merge_mart(target, latest_measures, latest_marts.good)


def service_cut_alerts(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    max_share: float = 0.75,
) -> DataFrame:
    """Report stops that lose much or all of their service between consecutive successful builds."""
    snapshot_marts = marts.build_marts(
        resolve_snapshots(read_deliveries(spark, data_dir)), agency_id
    )
    return marts.detect_service_cuts(snapshot_marts, max_share)
