"""Data quality checks and audits of the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.defaults import AGENCY_ID
from kerbside.quality import audits
from kerbside.sources.feed import read_feed
from kerbside.sources.scratch import new_scratch_path
from kerbside.timetable.cleaning import clean_visits, materialize_clean_stops
from kerbside.warehouse.conversions import find_malformed_values
from kerbside.warehouse.models import MART_TABLE, AgencyModels
from kerbside.warehouse.store import Warehouse


def check_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw values of each agency that fail type conversion and could break its build."""
    return find_malformed_values(read_feed(spark, data_dir)).drop("stops_build")


def check_feed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and orphaned foreign keys in the raw tables, across all agencies."""
    return audits.count_orphans(read_feed(spark, data_dir))


def check_trip_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits with a negative dwell time, a negative travel time or an implausible speed."""
    feed = read_feed(spark, data_dir)
    return audits.find_timing_violations(
        clean_visits(feed["stop_times"], stops=materialize_clean_stops(feed))
    )


def visit_attrition(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Report how many raw visits reach the mart, and at which step the others are dropped."""
    return audits.compute_visit_attrition(read_feed(spark, data_dir), agency_id)


def raw_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and freshness of the raw tables, and register ``raw_<name>`` SQL views."""
    feed = read_feed(spark, data_dir)
    feed.create_views()
    return audits.build_table_inventory(feed)
