"""Rider-facing metrics for a service date: headways, transfer waits and direct trips.

Visits are aggregated per stop and second before any window function runs. This caps each stop at
172,800 rows and limits skew from the hub.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import repartition_by_row_count, prepare_for_skew_join
from kerbside.operators.quantiles import lower_median, add_cumulative_counts
from kerbside.operators.sequences import Sequences, next_non_null, previous_non_null
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize, materialize_all
from kerbside.timetable.calendars import running_trips
from kerbside.timetable.cleaning import clean_stops, clean_visits


def mask_unused_terminal_times(visits: Sequences) -> DataFrame:
    """Set each trip's first arrival and last departure to null, since riders cannot use them."""
    return visits.scan(
        came=previous_non_null("stop_sequence"), goes=next_non_null("stop_sequence")
    ).select(
        "trip_id",
        "stop_id",
        F.when(F.isnotnull("came"), F.col("arrival_s")).alias("arrival_s"),
        F.when(F.isnotnull("goes"), F.col("departure_s")).alias("departure_s"),
    )


def compute_stop_headways(visits: Sequences, n_visits: int = 0) -> DataFrame:
    """Compute one day's headways per stop and the expected wait for a rider arriving at random.

    ``n_visits`` is a row count estimate used only to size partitions.
    """
    departures = mask_unused_terminal_times(visits).dropna(subset="departure_s")
    counts_per_second = departures.groupBy("stop_id", "departure_s").count()
    counts_per_second = repartition_by_row_count(counts_per_second, "stop_id", n_visits)
    lagged = Sequences(counts_per_second, ["stop_id"], "departure_s").scan(
        earlier_s=previous_non_null("departure_s")
    )
    # Each row yields the gap since the previous row, plus zero gaps for simultaneous departures.
    preceding_gap = (
        F.col("departure_s") - F.col("earlier_s"),
        F.isnotnull("earlier_s").cast("long"),
    )
    zero_gaps = (F.lit(0).cast("long"), F.col("count") - 1)
    gaps = (
        lagged.select(
            "stop_id", F.stack(F.lit(2), *preceding_gap, *zero_gaps).alias("gap_s", "n")
        )
        .groupBy("stop_id", "gap_s")
        .agg(F.sum("n").alias("n"))
    )
    gap_s, n = F.col("gap_s"), F.col("n")
    return (
        add_cumulative_counts(Sequences(gaps, ["stop_id"], "gap_s"))
        .groupBy("stop_id")
        .agg(
            (F.sum(n) + 1).alias("n_departures"),
            F.try_divide(F.sum(gap_s * n), F.sum(n)).alias("mean_gap_s"),
            lower_median("gap_s").alias("median_gap_s"),
            F.max(F.when(n > 0, gap_s)).alias("max_gap_s"),
            F.try_divide(F.sum(gap_s * gap_s * n), 2 * F.sum(gap_s * n)).alias(
                "expected_wait_s"
            ),
        )
    )


def compute_transfer_waits(
    visits: Sequences, trips: DataFrame, min_change_s: int = 120, max_wait_s: int = 3600
) -> DataFrame:
    """Compute one day's waits per stop from each arrival to the next departure on another route.

    Avoids a pairwise join of arrivals and departures. Riders ready to transfer in the same second
    share the next departure, unless they arrived on the only route departing then. Those riders
    share the first later departure time that includes a different route.
    """
    # Routes are only compared for equality, so use a fixed-width hash to avoid a sort aggregate.
    route_hash = F.xxhash64(F.min("route_id")).alias("route")
    trip_routes = materialize(trips.groupBy("trip_id").agg(route_hash))
    route_visits = materialize(
        mask_unused_terminal_times(visits)
        .join(trip_routes, "trip_id")
        .withColumn("time_s", F.col("arrival_s") + min_change_s)
        .select("stop_id", "route", "time_s", "departure_s")
    )
    is_same_route = F.col("route") == F.col("next_route")
    transfer_departure_s = F.when(is_same_route, F.col("other_route_s")).otherwise(
        F.col("next_s")
    )
    wait_s = transfer_departure_s - F.col("time_s") + min_change_s
    valid_wait_s = F.when(wait_s <= max_wait_s, wait_s)
    return (
        route_visits.join(
            _find_next_departures(route_visits).hint("merge"), ["stop_id", "time_s"]
        )
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("n_arrivals"),
            F.count(valid_wait_s).alias("n_connected"),
            F.avg(valid_wait_s).alias("mean_wait_s"),
            F.max(valid_wait_s).alias("max_wait_s"),
        )
    )


def compute_zone_hub_connections(
    feed: Feed, hub_stop_id: str, dates: Sequence[date]
) -> DataFrame:
    """Summarise direct trips to the hub per zone and date, including zones that have none.

    A trip counts once per zone, measured from its last boarding stop in that zone.
    """
    is_hub = F.col("stop_id") == hub_stop_id
    hub_trips = feed["stop_times"].filter(is_hub).select("trip_id").distinct()
    trip_dates, stop_zones = materialize_all(
        running_trips(feed, dates).join(
            prepare_for_skew_join(hub_trips), "trip_id", "left_semi"
        ),
        clean_stops(feed["stops"]).select("stop_id", "zone_id").dropna(),
    )
    ride_s = F.col("at_hub.arrival_s") - F.col("departure_s")
    boarding = F.struct("departure_s", ride_s.alias("ride_s"))
    connections = (
        clean_visits(feed["stop_times"], trip_dates)
        .scan(at_hub=next_non_null(F.when(is_hub, F.struct("arrival_s"))))
        .filter(~is_hub & (ride_s >= 0))
        .join(stop_zones, "stop_id")
        .groupBy("trip_id", "zone_id")
        .agg(F.max_by(boarding, "stop_sequence").alias("boarding"))
        .join(trip_dates, "trip_id")
        .groupBy("zone_id", "service_date")
        .agg(
            F.count("*").alias("n_trips"),
            F.min("boarding.departure_s").alias("first_departure_s"),
            F.max("boarding.departure_s").alias("last_departure_s"),
            F.min("boarding.ride_s").alias("min_ride_s"),
            F.avg("boarding.ride_s").alias("mean_ride_s"),
        )
    )
    service_date = F.explode(F.lit(sorted(set(dates)))).alias("service_date")
    zone_dates = stop_zones.select("zone_id").distinct().select("zone_id", service_date)
    return zone_dates.join(connections, ["zone_id", "service_date"], "left").fillna(
        {"n_trips": 0}
    )


def _find_next_departures(route_visits: DataFrame) -> DataFrame:
    """Find the next departures for each stop and ``time_s`` at which riders are ready to transfer.

    ``next_s`` is the next departure and ``next_route`` its route, null if several routes depart at
    once. ``other_route_s`` is the first later departure time that includes a different route.
    """
    events = F.stack(
        F.lit(2), "departure_s", "route", "time_s", F.lit(None).cast("long")
    )
    events_per_second = (
        route_visits.select("stop_id", events)
        .toDF("stop_id", "time_s", "route")
        .dropna(subset="time_s")
        .groupBy("stop_id", "time_s")
        .agg(
            F.bool_or(F.isnull("route")).alias("has_riders"),
            F.isnotnull(F.min("route")).alias("leaves"),
            F.when(F.min("route") == F.max("route"), F.min("route")).alias("route"),
        )
    )
    ordered_events = Sequences(events_per_second, ["stop_id"], "time_s")
    departure = F.when(F.col("leaves"), F.struct("time_s", "route"))
    is_route_change = F.col("leaves") & ~F.col("route").eqNullSafe(F.col("later.route"))
    route_change_s = F.when(is_route_change, F.col("later.time_s"))
    next_departure = F.coalesce(departure, "later")
    return (
        ordered_events.scanned(later=next_non_null(departure))
        .scan(later_handover_s=next_non_null(route_change_s))
        .filter("has_riders")
        .select(
            "stop_id",
            "time_s",
            next_departure["time_s"].alias("next_s"),
            next_departure["route"].alias("next_route"),
            F.coalesce(route_change_s, "later_handover_s").alias("other_route_s"),
        )
    )
