"""Approximate summaries of all agencies, computed from the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.estimates import overviews
from kerbside.sources.feed import read_feed
from kerbside.timetable.supply import all_agency_frequency


def approx_frequency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequency percentiles per agency and day type, with at most 0.1% rank error."""
    return overviews.frequency_percentiles(
        all_agency_frequency(read_feed(spark, data_dir))
    )


def approx_network_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active trips and stops per agency and hour, with about 1% error."""
    return overviews.network_activity(read_feed(spark, data_dir))


def approx_busiest_stops(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the hub stops that dominate the visit table and would skew scales and averages."""
    return overviews.find_busiest_stops(
        read_feed(spark, data_dir)["stop_times"], min_share
    )


def approx_similar_routes(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """Find route pairs that serve nearly the same stops, which indicates duplicated service."""
    return overviews.find_similar_routes(read_feed(spark, data_dir), min_similarity)
