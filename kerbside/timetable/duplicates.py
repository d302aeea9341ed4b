"""Detect runs that are published more than once under different trip ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import set_fingerprint, sum_or_zero
from kerbside.operators.joins import hint_join_by_row_count, prepare_for_skew_join
from kerbside.operators.sequences import Sequences, sum_before
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize
from kerbside.timetable.calendars import trip_schedules

_SCHEDULE_KEY = ["timetable", "schedule"]
_MONTHLY_TIMETABLE_KEY = ["month_start", "timetable"]


def duplicate_trips(feed: Feed, visits: Sequences) -> DataFrame:
    """Return trips that, on some date, duplicate the stops and times of a trip with a smaller id.

    Trips are grouped by timetable and schedule. Only the smallest id in each group is joined to the
    service dates, so the size of that join does not grow with the number of duplicates in a group.
    Dates are compared as monthly bitmasks.
    """
    schedules, months = trip_schedules(feed)
    candidates = materialize(
        _find_duplicate_timetables(visits).join(schedules, "trip_id")
    )
    first_trips = candidates.groupBy(_SCHEDULE_KEY).agg(
        F.min("trip_id").alias("first_id")
    )
    monthly_runs = materialize(first_trips.join(months, "schedule"))
    overlap_mask = F.col("days").bitwiseAND(F.col("kept_days"))
    first_date = F.date_add(
        "month_start", F.bit_count(overlap_mask.bitwiseAND(-overlap_mask) - 1)
    )

    def aggregate_redundancy(is_redundant: Column) -> Column:
        earliest = F.min(
            F.when(is_redundant, F.struct(first_date.alias("date"), "kept_id"))
        )
        return F.struct(
            sum_or_zero(F.bit_count(overlap_mask)).alias("n_dates"),
            sum_or_zero(F.when(is_redundant, F.bit_count(overlap_mask))).alias(
                "n_redundant_dates"
            ),
            earliest["date"].alias("first_date"),
            earliest["kept_id"].alias("duplicate_of"),
        )

    redundancy_stats = materialize(
        hint_join_by_row_count(monthly_runs)
        .join(
            prepare_for_skew_join(_select_retained_trip_days(monthly_runs)),
            _MONTHLY_TIMETABLE_KEY,
        )
        .filter(overlap_mask != 0)
        .groupBy(*_SCHEDULE_KEY, "first_id")
        .agg(
            aggregate_redundancy(F.col("kept_id") != F.col("first_id")).alias(
                "of_first"
            ),
            aggregate_redundancy(F.lit(True)).alias("of_others"),
        )
    )
    is_first = F.col("trip_id") == F.col("first_id")
    return (
        hint_join_by_row_count(candidates)
        .join(redundancy_stats, _SCHEDULE_KEY)
        .withColumn(
            "own", F.when(is_first, F.col("of_first")).otherwise(F.col("of_others"))
        )
        .select("trip_id", "own.*")
        .filter(F.col("n_redundant_dates") > 0)
    )


def _select_retained_trip_days(monthly_runs: DataFrame) -> DataFrame:
    """Return the retained trips per timetable and month (at most 31) with their ``kept_days``."""
    distinct_masks = monthly_runs.groupBy(*_MONTHLY_TIMETABLE_KEY, "days").agg(
        F.min("first_id").alias("kept_id")
    )
    window = Window.partitionBy(_MONTHLY_TIMETABLE_KEY).orderBy("kept_id")
    covered_days = F.bit_or("days").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    kept_days = F.col("days").bitwiseAND(
        F.bitwise_not(F.coalesce(covered_days, F.lit(0)))
    )
    retained = distinct_masks.select(
        *_MONTHLY_TIMETABLE_KEY, "kept_id", kept_days.alias("kept_days")
    )
    return retained.filter(F.col("kept_days") != 0)


def _find_duplicate_timetables(visits: Sequences) -> DataFrame:
    """Return trips whose ``timetable``, a 128-bit hash, matches that of another trip.

    Only trips with at least two visits and at least one valid time are considered.
    """
    time_columns = ["arrival_s", "departure_s"]
    timetables = materialize(
        visits.scan(position=sum_before(F.lit(1)))
        .fillna(-1, time_columns)
        .groupBy("trip_id")
        .agg(
            set_fingerprint("position", "stop_id", *time_columns).alias("timetable"),
            F.max(F.greatest(*time_columns)).alias("last_s"),
        )
        .filter("timetable.size >= 2 AND last_s >= 0")
        .drop("last_s")
    )
    duplicate_hashes = (
        timetables.groupBy("timetable").count().filter(F.col("count") > 1)
    )
    return timetables.join(
        prepare_for_skew_join(duplicate_hashes), "timetable", "left_semi"
    )
