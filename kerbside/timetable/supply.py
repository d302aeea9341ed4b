"""Service supply metrics for all agencies: per agency, per stop and month, per route and month."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import shift_left, sum_or_zero
from kerbside.functions.times import service_hour
from kerbside.functions.values import blank_to_null, is_non_empty
from kerbside.geography.shapes import shape_lengths, clean_shape_points
from kerbside.operators.joins import hint_join_by_row_count, union_all
from kerbside.operators.sequences import Sequences, sum_before
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize, materialize_all
from kerbside.timetable.calendars import trip_schedules
from kerbside.timetable.cleaning import clean_stops, clean_visits
from kerbside.warehouse.frequency import (
    MEASURES,
    compute_frequency_measures,
    pre_aggregate_visits,
)
from kerbside.warehouse.star import derive_feed_day_types


def get_agency_trips(feed: Feed) -> DataFrame:
    """Return the ids of each ``trips`` row, once per agency that its route is listed under."""
    routes = feed["routes"].select("route_id", "agency_id").distinct()
    return (
        feed["trips"]
        .select("trip_id", "route_id", "service_id")
        .join(routes, "route_id")
    )


def summarize_agencies(feed: Feed) -> DataFrame:
    """Count the routes, trips, stops and shared stops of every agency id in the feed."""
    trips = materialize(
        get_agency_trips(feed).select("agency_id", "trip_id").distinct()
    )
    stops = materialize(
        feed["stop_times"]
        .select("trip_id", "stop_id")
        .filter(is_non_empty("stop_id"))
        .join(trips, "trip_id")
        .select("agency_id", "stop_id")
        .distinct()
    )
    single_agency_stops = (
        stops.groupBy("stop_id")
        .agg(F.min("agency_id").alias("agency_id"), F.count("*").alias("n_agencies"))
        .filter(F.col("n_agencies") == 1)
    )
    dfs_by_item_type = {
        "route": feed["routes"].select("agency_id", "route_id").distinct(),
        "trip": trips,
        "stop": stops,
        "sole stop": single_agency_stops,
    }
    items = union_all(
        df.select("agency_id", F.lit(item_type).alias("item"))
        for item_type, df in dfs_by_item_type.items()
    )

    def count_items(item_type: str) -> Column:
        return F.count_if(F.col("item") == item_type)

    raw_names = feed["agency"].select("agency_id", "agency_name")
    counts = items.groupBy("agency_id").agg(
        count_items("route").alias("n_routes"),
        count_items("trip").alias("n_trips"),
        count_items("stop").alias("n_stops"),
        (count_items("stop") - count_items("sole stop")).alias("n_shared_stops"),
    )
    agency_names = raw_names.groupBy("agency_id").agg(
        F.min(F.trim("agency_name")).alias("agency_name")
    )
    return agency_names.join(counts, "agency_id", "full").fillna(0)


def all_agency_frequency(feed: Feed) -> DataFrame:
    """Compute the mart's measures for every agency from cleaned, deduplicated visits and stops."""
    keys = ["agency_id", "stop_id", "day_type"]
    trips = materialize(
        get_agency_trips(feed)
        .join(derive_feed_day_types(feed).distinct(), "service_id")
        .select("trip_id", "agency_id", "day_type")
        .distinct()
    )
    visits = (
        clean_visits(feed["stop_times"])
        .rows.dropna(subset="arrival_s")
        .join(trips, "trip_id")
    )
    return (
        compute_frequency_measures(
            pre_aggregate_visits(visits, keys, "arrival_s"), keys
        )
        .join(clean_stops(feed["stops"]), "stop_id", "left_semi")
        .select(*keys, *MEASURES)
    )


def dated_stop_frequency(feed: Feed) -> DataFrame:
    """Summarise each stop's daily service by month, based on actual service dates.

    Visits are never exploded by date. They are pre-aggregated per stop and schedule, then pivoted
    into 31 pairs of aggregate columns, one pair per day of the month.
    """
    schedules, months = trip_schedules(feed)
    partial_aggs = (
        clean_visits(feed["stop_times"])
        .rows.dropna(subset="arrival_s")
        .join(schedules, "trip_id")
        .groupBy("stop_id", "schedule")
        .agg(
            F.count("*").alias("n_visits"),
            F.bit_or(shift_left(1, service_hour("arrival_s"))).alias("hours"),
        )
    )
    day_flags = {day: F.bit_get("days", F.lit(day)) for day in range(31)}
    daily = (
        partial_aggs.join(months, "schedule")
        .groupBy("stop_id", "month_start")
        .agg(
            *(
                F.sum(F.col("n_visits") * flag).alias(f"visits_{day}")
                for day, flag in day_flags.items()
            ),
            *(
                F.bit_or(F.col("hours") * flag).alias(f"hours_{day}")
                for day, flag in day_flags.items()
            ),
        )
    )
    nonzero_counts = F.col("served")
    daily_counts = [F.col(f"visits_{day}") for day in range(31)]
    total_visits = reduce(add, daily_counts)
    active_hours = reduce(add, (F.bit_count(f"hours_{day}") for day in range(31))).cast(
        "long"
    )
    return (
        daily.withColumn("served", F.array_remove(F.array(*daily_counts), 0))
        .select(
            "stop_id",
            "month_start",
            F.size(nonzero_counts).alias("days_served"),
            total_visits.alias("total_visits"),
            active_hours.alias("active_hours"),
            F.array_min(nonzero_counts).alias("min_daily_visits"),
            F.array_max(nonzero_counts).alias("max_daily_visits"),
        )
        .withColumn("buses_per_hour", F.col("total_visits") / F.col("active_hours"))
    )


def route_vehicle_km(feed: Feed) -> DataFrame:
    """Compute each route's scheduled runs, kilometres and hours per month.

    Trip distance is the shape length; runs without a usable shape are counted in ``n_unmeasured``.
    """
    spans, lengths = materialize_all(
        _compute_trip_spans(clean_visits(feed["stop_times"]).rows),
        shape_lengths(clean_shape_points(feed["shapes"])).select(
            "shape_id", "length_m"
        ),
    )
    schedules, months = trip_schedules(feed)
    daily_totals = (
        feed["trips"]
        .groupBy("trip_id")
        .agg(
            F.min("route_id").alias("route_id"),
            F.min(blank_to_null("shape_id")).alias("shape_id"),
        )
        .join(schedules, "trip_id")
        .join(hint_join_by_row_count(spans), "trip_id", "left")
        .join(hint_join_by_row_count(lengths), "shape_id", "left")
        .groupBy("route_id", "schedule")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(F.col("length_m").isNull()).alias("n_unmeasured"),
            (sum_or_zero("length_m") / 1000).alias("vehicle_km"),
            (sum_or_zero(F.col("end_s") - F.col("start_s")) / 3600).alias(
                "vehicle_hours"
            ),
        )
    )
    measure_columns = ("n_runs", "n_unmeasured", "vehicle_km", "vehicle_hours")
    return (
        daily_totals.join(months, "schedule")
        .groupBy("route_id", "month_start")
        .agg(
            *(
                F.sum(F.col(name) * F.bit_count("days")).alias(name)
                for name in measure_columns
            )
        )
    )


def peak_vehicles(feed: Feed, visits: DataFrame) -> DataFrame:
    """Compute each agency's peak number of concurrent trips from one day's cleaned visits.

    This is a lower bound on fleet size. ``peak_s`` is the first second at which the peak occurs.
    """
    events = F.stack(F.lit(2), "start_s", F.lit(1), F.col("end_s") + 1, F.lit(-1))
    # Aggregation limits each agency to one row per second of the service day.
    deltas_per_second = (
        _compute_trip_spans(visits)
        .dropna()
        .join(
            get_agency_trips(feed).select("trip_id", "agency_id").distinct(), "trip_id"
        )
        .select("agency_id", events.alias("time_s", "change"))
        .groupBy("agency_id", "time_s")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("n_starts"),
        )
    )
    concurrent_trips = F.col("before") + F.col("change")
    return (
        Sequences(deltas_per_second, ["agency_id"], "time_s")
        .scan(before=sum_before("change"))
        .groupBy("agency_id")
        .agg(
            F.sum("n_starts").alias("n_trips"),
            F.max(concurrent_trips).alias("peak_vehicles"),
            F.min_by("time_s", F.struct(-concurrent_trips, "time_s")).alias("peak_s"),
        )
    )


def _compute_trip_spans(visits: DataFrame) -> DataFrame:
    time_columns = ("arrival_s", "departure_s")
    return visits.groupBy("trip_id").agg(
        F.min(F.least(*time_columns)).alias("start_s"),
        F.max(F.greatest(*time_columns)).alias("end_s"),
    )
