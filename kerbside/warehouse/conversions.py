"""Report the malformed values and missing columns that would fail a build, without raising."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import is_duration
from kerbside.functions.values import parse_date, parse_decimal, parse_integer
from kerbside.gtfs import MODEL_COLUMNS
from kerbside.operators.joins import prepare_for_skew_join, union_all
from kerbside.sources.archives import HEADER
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize, materialize_all
from kerbside.warehouse.staging import filter_agency_routes
from kerbside.warehouse.star import derive_feed_day_types


def _is_integer(text: Column) -> Column:
    return parse_integer(text).isNotNull()


def _is_coordinate(text: Column) -> Column:
    return (text == "") | parse_decimal(text).isNotNull()


def _is_date(text: Column) -> Column:
    return parse_date(text).isNotNull()


_TIME_VALIDATORS = {"arrival_time": is_duration, "departure_time": is_duration}

# Per table: the join key that links rows to an agency, and a validator for each converted column.
_TABLE_VALIDATORS = {
    "routes": ("agency_id", {"route_type": _is_integer}),
    "trips": ("route_id", {"direction_id": _is_integer}),
    "stop_times": ("trip_id", {"stop_sequence": _is_integer, **_TIME_VALIDATORS}),
    "stops": ("stop_id", {"stop_lat": _is_coordinate, "stop_lon": _is_coordinate}),
    "calendar": ("service_id", {"start_date": _is_date, "end_date": _is_date}),
}

_VIOLATION_KEY = ["table_name", "column_name", "value"]


def find_malformed_values(feed: Feed) -> DataFrame:
    """Return each malformed value per owning agency, with the number of affected rows as ``n``.

    An agency owns its routes, their trips, and those trips' visits, stops and services. A row
    counts once per agency, even if several join paths lead to it. ``stops_build`` is false only for
    the times of trips with no service days, which no model converts.

    Plain scans find the malformed values first, so only their few keys are joined to agencies.
    """
    routes = feed["routes"].select(feed.key("route_id", "agency_id")).distinct()
    active_services = (
        derive_feed_day_types(feed).select(feed.key("service_id")).distinct()
    )
    join_keys = feed.key("table_name", "link")
    violations, trips = materialize_all(
        union_all(_find_malformed_in_table(feed, table) for table in _TABLE_VALIDATORS)
        .groupBy(*join_keys, "column_name", "value")
        .count(),
        feed["trips"]
        .select(feed.key("route_id", "trip_id", "service_id"))
        .join(routes, feed.key("route_id"))
        .join(
            prepare_for_skew_join(active_services).withColumn("runs", F.lit(True)),
            feed.key("service_id"),
            "left",
        ),
    )
    invalid_stops = violations.filter(F.col("table_name") == "stops").withColumnRenamed(
        "link", "stop_id"
    )
    invalid_stop_trips = (
        feed["stop_times"]
        .select(feed.key("stop_id", "trip_id"))
        .join(invalid_stops, feed.key("stop_id"), "left_semi")
        .distinct()
        .join(trips, feed.key("trip_id"))
    )
    agency_lookup = union_all(
        df.select(
            *feed.key("agency_id"),
            F.lit(table).alias("table_name"),
            F.col(_TABLE_VALIDATORS[table][0]).alias("link"),
            (F.isnotnull("runs") if table == "stop_times" else F.lit(True)).alias(
                "runs"
            ),
        )
        for table, df in zip(
            _TABLE_VALIDATORS, (routes, routes, trips, invalid_stop_trips, trips)
        )
    )
    affected_agencies = (
        agency_lookup.join(violations, join_keys, "left_semi")
        .groupBy(*join_keys, "agency_id")
        .agg(F.bool_or("runs").alias("runs"))
    )
    is_converted = F.col("runs") | ~F.col("column_name").isin(*_TIME_VALIDATORS)
    return (
        violations.join(affected_agencies, join_keys)
        .groupBy(feed.key("agency_id", *_VIOLATION_KEY))
        .agg(F.sum("count").alias("n"), F.bool_or(is_converted).alias("stops_build"))
    )


def find_conversion_failures(feed: Feed, agency_id: str) -> DataFrame:
    """Return a ``failure`` message for each value that would fail the agency's build."""
    agency_feed = feed.replacing(routes=filter_agency_routes(feed["routes"], agency_id))
    message = F.format_string("%s.%s cannot hold '%s'", *_VIOLATION_KEY).alias(
        "failure"
    )
    return (
        find_malformed_values(agency_feed)
        .filter("stops_build")
        .select(*feed.scope, message)
    )


def get_build_status(feed: Feed, agency_id: str) -> DataFrame:
    """Return one row per feed in a multi-feed ``Feed``, with its build failure reason or null.

    A multi-feed ``Feed`` has a ``header`` table because the columns can differ between feeds.
    """
    missing_column = F.coalesce(
        *(
            _first_missing_column(table, columns)
            for table, columns in MODEL_COLUMNS.items()
        )
    )
    message = F.concat(
        "table_name", F.lit("."), missing_column, F.lit(" is missing")
    ).alias("failure")
    return (
        feed[HEADER]
        .select(*feed.scope, message)
        .unionByName(find_conversion_failures(feed, agency_id))
        .groupBy(*feed.scope)
        .agg(F.min("failure").alias("failure"))
    )


def filter_buildable_feeds(feed: Feed, status: DataFrame) -> Feed:
    """Filter a multi-feed ``Feed`` to the feeds that ``status`` lists without a failure.

    Every model joins through ``routes``, so filtering that one small table is enough.
    """
    buildable = status.filter(F.col("failure").isNull())
    return feed.replacing(
        routes=materialize(feed["routes"].join(buildable, feed.key(), "left_semi"))
    )


def _first_missing_column(table: str, columns: Sequence[str]) -> Column:
    missing_columns = F.array_except(F.lit(list(columns)), "column_names")
    return F.when(F.col("table_name") == table, F.get(missing_columns, 0))


def _find_malformed_in_table(feed: Feed, table: str) -> DataFrame:
    join_key, validators = _TABLE_VALIDATORS[table]
    malformed_values = (
        F.when(~is_valid(F.col(c)), F.col(c)).alias(c)
        for c, is_valid in validators.items()
    )
    return (
        feed[table]
        .select(
            *feed.scope,
            F.lit(table).alias("table_name"),
            F.col(join_key).alias("link"),
            *malformed_values,
        )
        .unpivot(
            feed.key("table_name", "link"), list(validators), "column_name", "value"
        )
        .filter(F.isnotnull("value"))
    )
