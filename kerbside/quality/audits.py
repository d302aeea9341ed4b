"""Audits of the full raw feed that expose the rows silently dropped by the warehouse's joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import sum_or_zero
from kerbside.functions.geo import distance_m
from kerbside.functions.values import is_non_empty
from kerbside.gtfs import DAYS, RAW_TABLES
from kerbside.operators.counts import count_rows
from kerbside.operators.joins import create_literal_df, prepare_for_skew_join, union_all
from kerbside.operators.sequences import Sequences, previous_non_null
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize_all

# Child table, foreign key column, and the tables that may contain the parent row.
FOREIGN_KEYS = (
    ("routes", "agency_id", ("agency",)),
    ("trips", "route_id", ("routes",)),
    ("trips", "service_id", ("calendar", "calendar_dates")),
    ("trips", "shape_id", ("shapes",)),
    ("stop_times", "trip_id", ("trips",)),
    ("stop_times", "stop_id", ("stops",)),
)

# Possible outcomes for a raw visit, in the order of the pipeline steps it must pass.
VISIT_OUTCOMES = (
    "unknown_trip",
    "unknown_route",
    "other_agency",
    "no_calendar",
    "no_day",
    "unknown_stop",
    "no_coordinates",
    "counted",
)

MAX_SPEED_M_PER_S = 40
# Timetables often have minute precision, so shorter travel times are clamped to one minute.
MIN_RUN_S = 60


def build_table_inventory(feed: Feed) -> DataFrame:
    """Report row count, exact duplicates and extraction date per raw table, with totals as ``*``.

    A table is ``stale`` if another one comes from a later extraction.
    """
    table_stats = count_rows(
        feed.open(RAW_TABLES),
        "table_name",
        F.max("_extraction_date").alias("extraction_date"),
    ).withColumn("n_copies", F.col("n_rows") - F.col("n_distinct_rows"))
    columns = ["table_name", "n_rows", "n_copies", "extraction_date"]
    rollup_df = table_stats.rollup("table_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_copies").alias("n_copies"),
        F.max("extraction_date").alias("extraction_date"),
        F.min("extraction_date").alias("oldest"),
    )
    # There are always nine rows, so collecting them to compare with the latest date is safe.
    collected = rollup_df.fillna({"table_name": "*"}).agg(
        F.collect_list(F.struct(*columns, "oldest")).alias("lines"),
        F.max("extraction_date").alias("newest"),
    )
    is_stale = F.coalesce(F.col("oldest") < F.col("newest"), F.lit(False))
    return collected.select(F.inline("lines"), "newest").select(
        *columns, is_stale.alias("stale")
    )


def count_orphans(feed: Feed) -> DataFrame:
    """Count the child rows with a blank or orphaned key for each of the ``FOREIGN_KEYS``."""
    tables = feed.open(RAW_TABLES)

    def audit_foreign_key(
        child_table: str, key: str, parent_tables: tuple[str, ...]
    ) -> DataFrame:
        key_values = union_all(
            tables[source].select(key, F.lit(source == child_table).alias("is_child"))
            for source in (child_table, *parent_tables)
        )
        key_counts = key_values.groupBy(key).agg(
            F.count_if("is_child").alias("n"),
            F.bool_and("is_child").alias("lacks_parent"),
        )
        is_orphan = is_non_empty(key) & F.col("lacks_parent")
        return key_counts.agg(
            F.lit(child_table).alias("table_name"),
            F.lit(key).alias("column_name"),
            sum_or_zero("n").alias("n_rows"),
            sum_or_zero(F.when(~is_non_empty(key), F.col("n"))).alias("n_blank"),
            sum_or_zero(F.when(is_orphan, F.col("n"))).alias("n_orphan_rows"),
            F.count_if(is_orphan).alias("n_orphan_keys"),
        )

    return union_all(audit_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def compute_visit_attrition(feed: Feed, agency_id: str) -> DataFrame:
    """Count raw visits and their trips by the first of the ``VISIT_OUTCOMES`` that applies.

    Each parent key is first aggregated to the furthest step that any of its rows lets a visit
    reach, so duplicate parents cause no join fan-out and the counts sum to the number of visits.
    """

    def max_step_per_key(
        table: str, key: str, condition: Column, failure_outcome: str
    ) -> DataFrame:
        step = F.when(condition, _step("counted")).otherwise(_step(failure_outcome))
        return feed[table].groupBy(key).agg(F.max(step).alias(f"{table}_step"))

    def step_or_default(table: str, unmatched_outcome: str) -> Column:
        return F.coalesce(f"{table}_step", _step(unmatched_outcome))

    has_service_day = F.greatest(*(F.col(day) == "1" for day in DAYS))
    has_coordinates = is_non_empty("stop_lat") & is_non_empty("stop_lon")
    routes = max_step_per_key(
        "routes", "route_id", F.col("agency_id") == agency_id, "other_agency"
    )
    services = max_step_per_key("calendar", "service_id", has_service_day, "no_day")
    trip_step = F.least(
        step_or_default("routes", "unknown_route"),
        step_or_default("calendar", "no_calendar"),
    )
    trips, stops = materialize_all(
        feed["trips"]
        .join(prepare_for_skew_join(routes), "route_id", "left")
        .join(prepare_for_skew_join(services), "service_id", "left")
        .groupBy("trip_id")
        .agg(F.max(trip_step).alias("trips_step")),
        max_step_per_key("stops", "stop_id", has_coordinates, "no_coordinates"),
    )
    step = F.least(
        step_or_default("trips", "unknown_trip"),
        step_or_default("stops", "unknown_stop"),
    )
    counts = (
        feed["stop_times"]
        .join(stops, "stop_id", "left")
        .join(trips, "trip_id", "left")
        .groupBy(step.alias("step"))
        .agg(F.count("*").alias("n_rows"), F.count_distinct("trip_id").alias("n_trips"))
    )
    outcomes = create_literal_df(
        counts.sparkSession, enumerate(VISIT_OUTCOMES), "step int, reason string"
    )
    return outcomes.join(counts, "step", "left").drop("step").fillna(0)


def find_timing_violations(visits: Sequences) -> DataFrame:
    """Check the times of cleaned visits with coordinates, returning a row per violated ``rule``.

    ``leaves_early`` means a bus departs before it arrives. Relative to the trip's last known
    departure, ``backwards`` means a negative travel time and ``too_fast`` an implausible speed.
    """
    departure = F.when(
        F.col("departure_s").isNotNull(),
        F.struct("departure_s", "stop_lat", "stop_lon"),
    )
    dwell_s = F.col("departure_s") - F.col("arrival_s")
    run_s = F.col("arrival_s") - F.col("before.departure_s")
    run_m = distance_m("before.stop_lat", "before.stop_lon", "stop_lat", "stop_lon")
    is_too_fast = (run_s >= 0) & (
        run_m / F.greatest(run_s, F.lit(MIN_RUN_S)) > MAX_SPEED_M_PER_S
    )
    rules = {
        "leaves_early": F.when(dwell_s < 0, dwell_s),
        "backwards": F.when(run_s < 0, run_s),
        "too_fast": F.when(is_too_fast, run_s),
    }
    return (
        visits.scan(before=previous_non_null(departure))
        .withColumns(rules)
        .unpivot(
            ["trip_id", "stop_sequence", "stop_id"], list(rules), "rule", "seconds"
        )
        .dropna(subset="seconds")
        .select("trip_id", "stop_sequence", "rule", "stop_id", "seconds")
    )


def _step(outcome: str) -> Column:
    return F.lit(VISIT_OUTCOMES.index(outcome))
