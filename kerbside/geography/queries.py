"""Spatial reports computed from the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.coverage.distribution import service_threshold
from kerbside.defaults import AGENCY_ID
from kerbside.geography import locating, shapes
from kerbside.sources.feed import read_feed
from kerbside.sources.scratch import materialize_all
from kerbside.timetable.cleaning import (
    clean_stops,
    clean_visits,
    materialize_clean_stops,
)
from kerbside.warehouse.frequency import (
    build_agency_mart,
    get_distinct_measures,
    stop_measures,
)


def locate_blank_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate positions for served stops that would otherwise be missing from the map."""
    return locating.interpolate_stop_positions(read_feed(spark, data_dir))


def shape_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and extent of each route shape."""
    return shapes.shape_lengths(
        shapes.clean_shape_points(read_feed(spark, data_dir)["shapes"])
    )


def stops_off_shape(
    spark: SparkSession, data_dir: str, max_offset_m: float = 100.0
) -> DataFrame:
    """Find stops far from the shape of a trip serving them, a sign of bad coordinates or shapes."""
    feed = read_feed(spark, data_dir)
    visits = clean_visits(feed["stop_times"]).rows
    points = shapes.clean_shape_points(feed["shapes"])
    return shapes.find_stops_off_shape(
        visits, feed["trips"], materialize_clean_stops(feed), points, max_offset_m
    )
