"""Coverage reports for one agency.

Queries given a ``store`` only read the mart published there by the warehouse or the daily job;
for the daily job, they report per feed. Without a ``store``, they build the mart from
``data_dir``. An unreadable mart raises ``MartUnreadableError``; an empty one only logs a warning.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbside.coverage import dashboard, distribution, maps, ranking
from kerbside.defaults import AGENCY_ID
from kerbside.gtfs import WEEKDAY
from kerbside.session import run_concurrently
from kerbside.sources.deliveries import read_deliveries
from kerbside.sources.feed import read_feed
from kerbside.sources.files import MarkerFolder
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import VersionedTable
from kerbside.timetable.cleaning import clean_stops
from kerbside.warehouse.frequency import stop_measures
from kerbside.warehouse.models import MART_TABLE, AgencyModels
from kerbside.warehouse.queries import stop_frequency
from kerbside.warehouse.star import build_agency_visits
from kerbside.warehouse.store import MartEmptyError, Warehouse

log = logging.getLogger(__name__)


def coverage_dashboard(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    day_type: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return the mart's KPIs: stop count, mean frequency and the worst-served stop."""
    mart = _load_mart(spark, data_dir, agency_id, store)
    return ranking.coverage_kpis(ranking.filter_by_day_type(mart, day_type))


def frequency_percentiles(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    store: str | None = None,
) -> DataFrame:
    """Compute exact frequency percentiles over all stops."""
    return distribution.frequency_percentiles(
        _load_mart(spark, data_dir, agency_id, store)
    )


def service_threshold(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    threshold: float | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return the good-service threshold, its allowed range and share of stops at or below it."""
    return distribution.service_threshold(
        _load_mart(spark, data_dir, agency_id, store), threshold
    )


def clip_frequencies(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    store: str | None = None,
) -> DataFrame:
    """Cap the mart's frequencies at the 99th percentile so that hubs do not distort scales."""
    return distribution.clip_frequencies(_load_mart(spark, data_dir, agency_id, store))


def frequency_histogram(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    max_bins: int = 30,
    store: str | None = None,
) -> DataFrame:
    """Count stops in equal-width frequency bins, after capping at the 99th percentile."""
    return distribution.frequency_histogram(
        _load_mart(spark, data_dir, agency_id, store), max_bins
    )


def worst_stops(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    n: int = 15,
    day_type: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return the worst-served stops for each day type, or only for the given one."""
    mart = _load_mart(spark, data_dir, agency_id, store)
    return ranking.worst_stops(ranking.filter_by_day_type(mart, day_type), n)


def coverage_layer(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    threshold: float | None = None,
    day_type: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Build the coverage map markers: position, colour by frequency and size by visit count."""
    layer = maps.build_coverage_layer(
        _load_mart(spark, data_dir, agency_id, store), threshold
    )
    return ranking.filter_by_day_type(layer, day_type)


def coverage_grid(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Aggregate coverage into a grid at three zoom levels, for networks too large for markers."""
    feed = read_feed(spark, data_dir)
    return maps.build_coverage_grid(
        stop_measures(feed, agency_id), clean_stops(feed["stops"])
    )


def weekend_service_gap(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Compare weekday and weekend service for each stop."""
    return ranking.weekend_service_gap(
        stop_measures(read_feed(spark, data_dir), agency_id)
    )


def zone_coverage(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Rank towns from worst to best served, including those with no service."""
    feed = read_feed(spark, data_dir)
    return ranking.zone_coverage(
        stop_measures(feed, agency_id), clean_stops(feed["stops"])
    )


def _load_mart(
    spark: SparkSession, data_dir: str, agency_id: str, store: str | None
) -> DataFrame:
    if store is None:
        stop_frequency(
            spark, data_dir, agency_id, store := new_scratch_path(spark, "warehouse")
        )
    return _read_published_mart(spark, store)


def _read_published_mart(spark: SparkSession, store: str) -> DataFrame:
    is_daily = MarkerFolder(spark, store).has("warehouse")
    warehouse = Warehouse(spark, f"{store}/warehouse" if is_daily else store)
    try:
        return warehouse.read_mart()
    except MartEmptyError as exc:
        log.warning("%s", exc)
        return warehouse.table(MART_TABLE).read()
