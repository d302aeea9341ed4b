"""Filter the raw tables to one agency, then cast their columns.

Only routes identify their agency, so the ``filter_agency_*`` joins propagate ``agency_id`` from
routes to trips, stop times and stops. Nothing is deduplicated: a duplicate route doubles its trips,
which the data quality checks report. The ``cast_*`` functions take the filtered rows and fail the
job on a malformed value. Rows that were filtered out never cause a failure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.values import (
    Parser,
    blank_to_null,
    is_non_empty,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_or_fail,
)
from kerbside.gtfs import DAYS

COORDINATE_COLUMNS = ("stop_lat", "stop_lon")


def filter_agency_routes(routes: DataFrame, agency_id: str) -> DataFrame:
    """Return the routes whose ``agency_id`` matches exactly, including case and whitespace."""
    return routes.filter(F.col("agency_id") == agency_id)


def filter_agency_trips(
    trips: DataFrame, routes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join trips to the agency's routes, returning each trip once per matching route row."""
    join_keys = [*scope, "route_id"]
    return trips.drop("agency_id").join(
        routes.select(*join_keys, "agency_id"), join_keys
    )


def filter_agency_stop_times(
    stop_times: DataFrame, trips: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join stop times to the agency's trips, returning each stop time once per matching trip row."""
    join_keys = [*scope, "trip_id"]
    return stop_times.drop("agency_id").join(
        trips.select(*join_keys, "agency_id"), join_keys
    )


def get_distinct_ids(
    df: DataFrame, id_column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ids in the agency's rows, so that joining on them causes no fan-out."""
    return df.select(*scope, id_column, "agency_id").distinct()


def filter_agency_stops(
    stops: DataFrame, stop_ids: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the stops the agency serves, given ``get_distinct_ids`` of its stop times."""
    return stops.drop("agency_id").join(stop_ids, [*scope, "stop_id"])


def filter_agency_calendar(
    calendar: DataFrame, service_ids: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the calendar rows the agency uses, given ``get_distinct_ids`` of its trips."""
    return calendar.drop("agency_id").join(service_ids, [*scope, "service_id"])


def cast_routes(routes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return routes.select(
        *scope,
        "route_id",
        "agency_id",
        _trim_column("route_short_name"),
        _trim_column("route_long_name"),
        _parse_column(parse_integer, "route_type"),
        "route_color",
        "route_text_color",
    )


def cast_trips(trips: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return trips.select(
        *scope,
        "trip_id",
        "route_id",
        "service_id",
        _trim_column("trip_headsign"),
        _parse_column(parse_integer, "direction_id"),
        "shape_id",
    )


def cast_stop_times(stop_times: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Cast ``stop_sequence``. Times remain strings so the time check can report malformed values."""
    return stop_times.select(
        *scope,
        "trip_id",
        "stop_id",
        "arrival_time",
        "departure_time",
        _parse_column(parse_integer, "stop_sequence"),
    )


def located_stops(stops: DataFrame) -> DataFrame:
    """Drop stops with a blank coordinate, unless the other is malformed and must fail the cast."""
    non_empty_flags = [is_non_empty(name) for name in COORDINATE_COLUMNS]
    malformed_flags = [
        is_non_empty(name) & parse_decimal(name).isNull() for name in COORDINATE_COLUMNS
    ]
    return stops.filter(F.least(*non_empty_flags) | F.greatest(*malformed_flags))


def cast_stops(stops: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Cast coordinates to numbers without validating their range."""
    return stops.select(*scope, "stop_id", *parse_stop_attributes("agency_id"))


def parse_stop_attributes(guard_column: str) -> list[Column]:
    """Parse a raw stop's name and coordinates; ``guard_column`` is passed to ``parse_or_fail``."""
    return [
        _trim_column("stop_name"),
        *(
            parse_or_fail(parse_decimal, c, guard_column, blank_to_null(c)).alias(c)
            for c in COORDINATE_COLUMNS
        ),
    ]


def cast_calendar(calendar: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return calendar.select(
        *scope,
        "service_id",
        *parse_day_flags(),
        _parse_column(parse_date, "start_date"),
        _parse_column(parse_date, "end_date"),
    )


def parse_day_flags() -> list[Column]:
    """Parse the seven raw day columns as booleans. Only the exact string ``1`` is true."""
    return [F.expr(f"{day} = '1' AS {day}") for day in DAYS]


def _trim_column(name: str) -> Column:
    return F.trim(name).alias(name)


def _parse_column(parser: Parser, name: str) -> Column:
    return parse_or_fail(parser, name, "agency_id").alias(name)
