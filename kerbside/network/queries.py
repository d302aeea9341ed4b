"""Network analyses across all agencies, from the raw tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.defaults import HUB_STOP_ID, WEEKDAY_DATE, WEEKEND_DATE
from kerbside.network import dependence, structure
from kerbside.operators.sequences import Sequences
from kerbside.sources.feed import read_feed
from kerbside.timetable.cleaning import clean_visits, materialize_clean_stops


def network_components(
    spark: SparkSession, data_dir: str, hub_stop_id: str = HUB_STOP_ID
) -> DataFrame:
    """Return each stop's connected component, showing which stops are not connected to the hub."""
    return structure.components(_read_clean_visits(spark, data_dir), hub_stop_id)


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's PageRank centrality, weighted by bus traffic."""
    return structure.compute_stop_importance(_read_clean_visits(spark, data_dir))


def ride_time_to_hub(
    spark: SparkSession, data_dir: str, hub_stop_id: str = HUB_STOP_ID
) -> DataFrame:
    """Return the shortest in-vehicle time from each stop to the hub, using median run times."""
    return structure.compute_ride_time_to_hub(
        _read_clean_visits(spark, data_dir), hub_stop_id
    )


def zone_travel_times(
    spark: SparkSession, data_dir: str, max_ride_s: int = 1800
) -> DataFrame:
    """Return, for each zone (town), the other zones within ``max_ride_s`` of in-vehicle time."""
    stops = materialize_clean_stops(read_feed(spark, data_dir))
    return structure.compute_zone_travel_times(
        _read_clean_visits(spark, data_dir), stops, max_ride_s
    )


def route_withdrawal_impact(
    spark: SparkSession, data_dir: str, hub_stop_id: str = HUB_STOP_ID
) -> DataFrame:
    """Count the stops and zones that withdrawing each route would disconnect from the hub."""
    feed = read_feed(spark, data_dir)
    route_stops = dependence.get_route_stops(feed)
    return dependence.compute_withdrawal_impact(
        route_stops, materialize_clean_stops(feed), hub_stop_id
    )


def _read_clean_visits(spark: SparkSession, data_dir: str) -> Sequences:
    return clean_visits(read_feed(spark, data_dir)["stop_times"])
