"""The star schema: day types, three dimensions and the fact table of stop visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import is_duration, parse_duration
from kerbside.functions.values import (
    fail_if_malformed,
    malformed_text,
    parse_date,
    parse_integer,
    parse_or_fail,
)
from kerbside.gtfs import DAY_TYPES, MODEL_COLUMNS
from kerbside.operators.joins import hint_join_by_row_count, prepare_for_skew_join
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize
from kerbside.warehouse.staging import parse_day_flags, filter_agency_routes


def derive_service_day_types(
    calendar: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Explode each typed calendar row into one row per day type it runs on (zero, one or two).

    Running on one weekday counts the same as on all five. Validity dates and holidays are ignored.
    """
    labels = (F.when(F.greatest(*days), label) for label, days in DAY_TYPES.items())
    day_types = calendar.select(
        *scope, "service_id", F.explode(F.array(*labels)).alias("day_type")
    )
    return day_types.filter(F.col("day_type").isNotNull())


def derive_feed_day_types(feed: Feed) -> DataFrame:
    """Apply ``derive_service_day_types`` to every raw calendar row, regardless of agency."""
    day_flags = feed["calendar"].select(*feed.key("service_id"), *parse_day_flags())
    return derive_service_day_types(day_flags, feed.scope)


def build_stop_dimension(stops: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return stops.select(*scope, *MODEL_COLUMNS["stops"])


def build_route_dimension(routes: DataFrame) -> DataFrame:
    return routes.drop("agency_id", "route_type")


def build_service_dimension(
    calendar: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    return calendar.select(*scope, *MODEL_COLUMNS["calendar"])


def stop_visits(
    stop_times: DataFrame,
    trips: DataFrame,
    day_types: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table by joining staged stop times to every matching trip row and day type.

    Times are converted to seconds since the start of the service day. A malformed time fails the
    job only if its row survives the joins.
    """
    trip_key = [*scope, "trip_id"]
    active_trips = trips.join(day_types, [*scope, "service_id"])
    trip_days = materialize(active_trips.select(*trip_key, "route_id", "day_type"))
    return stop_times.join(hint_join_by_row_count(trip_days), trip_key).select(
        *scope,
        "stop_id",
        "trip_id",
        "route_id",
        "day_type",
        _interval("arrival"),
        _interval("departure"),
        "stop_sequence",
    )


def compute_fact_multiplicity(
    feed: Feed, agency_id: str, by_route: bool = False
) -> DataFrame:
    """Materialize the number of fact rows (``copies``) per raw stop time, by trip and day type.

    A stop time is staged once per staged row of its trip, then joined again to each of those rows
    and to each day type of its service, so duplicate keys fan out. Computing the fan-out on trips
    lets the largest table be joined only once, against one row per trip and day type.

    A malformed route type, direction or service date in the agency's rows fails the job.
    """
    trip_key = feed.key("trip_id")
    route_weight = fail_if_malformed(
        F.lit(1), "agency_id", route_type=malformed_text(parse_integer, "route_type")
    )
    routes = (
        filter_agency_routes(feed["routes"], agency_id)
        .groupBy(feed.key("route_id", "agency_id"))
        .agg(F.sum(route_weight).alias("listings"))
    )
    date_columns = ("start_date", "end_date")
    services = (
        feed["calendar"]
        .select(*feed.key("service_id", *date_columns), *parse_day_flags())
        .groupBy(feed.key("service_id"))
        .agg(
            *(
                F.count_if(F.greatest(*days)).alias(label)
                for label, days in DAY_TYPES.items()
            ),
            *(
                F.min(malformed_text(parse_date, name)).alias(name)
                for name in date_columns
            ),
        )
    )
    grain = [*trip_key, "route_id"] if by_route else trip_key
    trips = (
        feed["trips"]
        .select(*trip_key, "route_id", "service_id", "direction_id")
        .join(prepare_for_skew_join(routes), feed.key("route_id"))
    )
    staged_count = F.sum("listings").alias("staged")
    malformed_values = {name: F.col(name) for name in date_columns}
    malformed_values["direction_id"] = malformed_text(parse_integer, "direction_id")
    route_count = fail_if_malformed(F.col("listings"), "agency_id", **malformed_values)
    match_counts = [
        F.sum(route_count * F.col(label)).alias(label) for label in DAY_TYPES
    ]
    grouped = trips.join(
        prepare_for_skew_join(services), feed.key("service_id"), "left"
    ).groupBy(grain)
    if by_route:
        staged_per_trip = prepare_for_skew_join(
            trips.groupBy(trip_key).agg(staged_count)
        )
        counts = grouped.agg(*match_counts).join(staged_per_trip, trip_key)
    else:
        counts = grouped.agg(*match_counts, staged_count)
    return materialize(
        counts.unpivot([*grain, "staged"], list(DAY_TYPES), "day_type", "matches")
        .filter(F.col("matches") > 0)
        .select(
            *grain, "day_type", (F.col("staged") * F.col("matches")).alias("copies")
        )
    )


def build_weighted_visits(
    stop_times: DataFrame, multiplicity: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the fact table's arrivals, weighted by a ``copies`` count instead of duplicated.

    Takes raw ``stop_times``, which may be a stream, and the output of ``compute_fact_multiplicity``.
    Reports that only aggregate the fact table read this instead. Any value that would fail the fact
    table raises when ``arrival_interval`` is evaluated. Stop times are parsed before the join, so
    raw strings are shuffled only when malformed.
    """
    arrival = F.col("arrival_time")
    departure = F.col("departure_time")
    is_departure_malformed = ~departure.eqNullSafe(arrival) & ~is_duration(departure)
    malformed_values = {
        "arrival_time": F.when(F.isnull("arrival_s"), arrival),
        "departure_time": F.when(is_departure_malformed, departure),
        "stop_sequence": malformed_text(parse_integer, "stop_sequence"),
    }
    visits = (
        stop_times.select(*scope, *MODEL_COLUMNS["stop_times"])
        .withColumn("arrival_s", parse_duration(arrival))
        .withColumns(malformed_values)
    )
    interval = fail_if_malformed(
        F.col("arrival_s"),
        "day_type",
        **{name: F.col(name) for name in malformed_values},
    )
    return visits.join(
        hint_join_by_row_count(multiplicity), [*scope, "trip_id"]
    ).select(*multiplicity.columns, "stop_id", interval.alias("arrival_interval"))


def build_agency_visits(
    feed: Feed, agency_id: str, by_route: bool = False
) -> DataFrame:
    """Build one agency's weighted visits, including ``route_id`` only if ``by_route`` is set."""
    return build_weighted_visits(
        feed["stop_times"],
        compute_fact_multiplicity(feed, agency_id, by_route),
        feed.scope,
    )


def _interval(event: str) -> Column:
    return parse_or_fail(parse_duration, f"{event}_time", "day_type").alias(
        f"{event}_interval"
    )
