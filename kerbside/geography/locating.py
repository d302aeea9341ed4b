"""Estimate positions for served stops with missing or invalid coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import sum_or_zero
from kerbside.operators.quantiles import lower_median, add_cumulative_counts
from kerbside.operators.sequences import Sequences
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize
from kerbside.timetable.cleaning import clean_visits, materialize_clean_stops
from kerbside.timetable.trips import between_anchors

_COORDINATES = ["stop_lat", "stop_lon"]

# Each stop's distinct estimates are partitioned into blocks of about ten metres for ranking.
_BLOCKS_PER_DEGREE = 10_000


def interpolate_stop_positions(feed: Feed) -> DataFrame:
    """Estimate a position for each visited stop that is in ``stops`` but is dropped by cleaning.

    Each visit between two visits with known coordinates on the same trip yields one estimate by
    linear interpolation. The median of each coordinate is returned, to be robust to outlier trips.
    """
    stops = materialize_clean_stops(feed)
    all_stop_ids = feed["stops"].select("stop_id").distinct()
    unlocated_stops = materialize(all_stop_ids.join(stops, "stop_id", "left_anti"))
    affected_trips = (
        feed["stop_times"]
        .join(unlocated_stops, "stop_id", "left_semi")
        .select("trip_id")
        .distinct()
    )
    visits = clean_visits(feed["stop_times"], materialize(affected_trips))
    visits_with_coords = visits.changed(
        lambda part: part.rows.join(stops, "stop_id", "left")
    )

    def interpolate(coordinate: str) -> Column:
        start = F.col(f"before.value.{coordinate}")
        end = F.col(f"after.value.{coordinate}")
        return (start + (end - start) * F.col("k") / F.col("n")).alias(coordinate)

    estimate_counts = materialize(
        between_anchors(
            visits_with_coords, F.when(F.isnotnull("stop_lat"), F.struct(*_COORDINATES))
        )
        .join(unlocated_stops, "stop_id", "left_semi")
        .select("stop_id", *map(interpolate, _COORDINATES))
        .unpivot("stop_id", _COORDINATES, "coordinate", "value")
        .groupBy("stop_id", "coordinate", "value")
        .agg(F.count("*").alias("n_visits"), F.count("value").alias("n"))
    )
    # Visits with a null estimate have zero weight and sort before any valid coordinate.
    block = F.floor(F.coalesce("value", F.lit(-360)) * _BLOCKS_PER_DEGREE)
    medians = (
        add_cumulative_counts(
            Sequences(estimate_counts, ["stop_id", "coordinate"], "value", block)
        )
        .groupBy("stop_id", "coordinate")
        .agg(
            F.sum("n_visits").alias("n_visits"),
            sum_or_zero("n").alias("n_estimates"),
            lower_median("value").alias("median"),
        )
    )
    by_stop = medians.groupBy("stop_id", "n_visits", "n_estimates")
    return by_stop.pivot("coordinate", _COORDINATES).max("median")
