"""Queries that build one agency's warehouse models from the raw tables in ``data_dir``.

Queries that publish tables write them under ``store``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.defaults import AGENCY_ID
from kerbside.sources.feed import read_feed
from kerbside.sources.scratch import new_scratch_path
from kerbside.warehouse.frequency import build_agency_mart
from kerbside.warehouse.models import MART_TABLE, AgencyModels
from kerbside.warehouse.store import Warehouse, count_model_rows


def stage_routes(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Return the agency's routes with typed columns."""
    return AgencyModels(read_feed(spark, data_dir), agency_id).stg_routes


def stage_trips(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Return the trips on the agency's routes with typed columns."""
    return AgencyModels(read_feed(spark, data_dir), agency_id).stg_trips


def stage_stop_times(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Return the stop times of the agency's trips, leaving the time columns as strings."""
    return AgencyModels(read_feed(spark, data_dir), agency_id).stg_stop_times


def stage_stops(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Return the agency's stops that have coordinates; this is also the stop dimension."""
    return AgencyModels(read_feed(spark, data_dir), agency_id).stg_stops


def stage_calendar(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Return the weekly service patterns of the agency's trips; this is also the calendar dimension."""
    return AgencyModels(read_feed(spark, data_dir), agency_id).stg_calendar


def route_dimension(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Return the names and colours of the agency's routes."""
    return AgencyModels(read_feed(spark, data_dir), agency_id).dim_lineas


def service_day_types(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Return the day types (weekday, weekend or both) on which each of the agency's services runs."""
    return AgencyModels(read_feed(spark, data_dir), agency_id).int_calendar_day_types


def stop_visits(
    spark: SparkSession, data_dir: str, agency_id: str = AGENCY_ID
) -> DataFrame:
    """Return the fact table: one row per stop visit and day type, with times in seconds."""
    return AgencyModels(read_feed(spark, data_dir), agency_id).fct_paradas_por_viaje


def stop_frequency(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    store: str | None = None,
) -> DataFrame:
    """Publish the buses per active hour at each stop, and return the stored mart."""
    warehouse = Warehouse(spark, store or new_scratch_path(spark, "warehouse"))
    return warehouse.table(MART_TABLE).replace(
        build_agency_mart(read_feed(spark, data_dir), agency_id)
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    store: str | None = None,
) -> DataFrame:
    """Publish all eleven models, and return their row counts."""
    warehouse = Warehouse(spark, store or new_scratch_path(spark, "warehouse"))
    return count_model_rows(warehouse.build(read_feed(spark, data_dir), agency_id))
