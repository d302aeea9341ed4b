"""Timetable analyses across all agencies, from the raw tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.defaults import HUB_STOP_ID, WEEKDAY_DATE, WEEKEND_DATE
from kerbside.functions.values import safe_partition_value
from kerbside.operators.sequences import Sequences
from kerbside.sources.feed import Feed, read_feed
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import VersionedTable
from kerbside.timetable import cleaning, duplicates, supply, waiting


def clean_visits(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish typed, deduplicated visits, with rejected rows and reasons in their own partition."""
    validated = cleaning.validate_visits(read_feed(spark, data_dir)["stop_times"])
    root = store or new_scratch_path(spark, "timetable")
    table = VersionedTable(spark, f"{root}/visits", partition_by=["is_quarantined"])
    published = table.replace(
        validated.withColumn("is_quarantined", F.isnotnull("reason"))
    )
    return published.filter(~F.col("is_quarantined")).select(cleaning.VISIT_COLUMNS)


def visit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw visits rejected by cleaning, with reasons, to report to the feed publisher."""
    validated = cleaning.validate_visits(read_feed(spark, data_dir)["stop_times"])
    return cleaning.build_visit_quarantine(validated)


def clean_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid position and zone per stop."""
    return cleaning.clean_stops(read_feed(spark, data_dir)["stops"])


def agency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's agencies and their network sizes, to help choose which to analyse."""
    return supply.summarize_agencies(read_feed(spark, data_dir))


def all_agency_frequency(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the stop frequencies of every agency, partitioned by ``agency``."""
    root = store or new_scratch_path(spark, "timetable")
    table = VersionedTable(spark, f"{root}/agency_frequency", partition_by=["agency"])
    measures = supply.all_agency_frequency(read_feed(spark, data_dir))
    by_agency = measures.withColumn("agency", safe_partition_value("agency_id")).hint(
        "rebalance", "agency"
    )
    return table.replace(by_agency).drop("agency")


def dated_stop_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stop's daily service by month, based on actual service dates."""
    return supply.dated_stop_frequency(read_feed(spark, data_dir))


def route_vehicle_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's scheduled runs, kilometres and hours per month."""
    return supply.route_vehicle_km(read_feed(spark, data_dir))


def zone_hub_connections(
    spark: SparkSession,
    data_dir: str,
    hub_stop_id: str = HUB_STOP_ID,
    weekday: date = WEEKDAY_DATE,
    weekend_day: date = WEEKEND_DATE,
) -> DataFrame:
    """Summarise each zone's direct trips to the capital's hub on a weekday and a weekend day."""
    feed = read_feed(spark, data_dir)
    return waiting.compute_zone_hub_connections(
        feed, hub_stop_id, [weekday, weekend_day]
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that duplicate another's stops and times on some date, inflating frequencies."""
    feed = read_feed(spark, data_dir)
    return duplicates.duplicate_trips(feed, cleaning.clean_visits(feed["stop_times"]))
