"""The frequency mart: buses per active hour at each stop, on weekdays and at weekends.

The divisor is the number of hours with at least one arrival, not 24 or the span of the service day.
Service patterns are summed, so Saturday and Sunday trips count towards the same weekend total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import (
    div_trunc,
    div_half_up,
    shift_left,
    sum_or_zero,
)
from kerbside.functions.times import service_hour
from kerbside.functions.values import (
    blank_to_null,
    fail_if_malformed,
    malformed_text,
    parse_decimal,
)
from kerbside.gtfs import MODEL_COLUMNS
from kerbside.sources.feed import Feed
from kerbside.warehouse.staging import (
    COORDINATE_COLUMNS,
    located_stops,
    parse_stop_attributes,
)
from kerbside.warehouse.star import build_agency_visits

MART_KEY = ["stop_id", "day_type"]

# Visits, active hours, buses per active hour, and the first and last arrival in seconds.
MEASURES = [
    "total_pasadas",
    "horas_con_servicio",
    "buses_por_hora",
    "primera_pasada",
    "ultima_pasada",
]

_STOP_ATTRIBUTES = ["stop_name", "stop_lat", "stop_lon"]
_HOURS_PER_PAGE = 64


def pre_aggregate_visits(
    visits: DataFrame,
    keys: Sequence[str],
    arrival_column: str = "arrival_interval",
    copies: Column | int = 1,
) -> DataFrame:
    """Compute mergeable partial aggregates, one row per group and 64-hour bucket (``hour_page``).

    Active hours are stored as a bitmask rather than a set, so each task emits one fixed-size row
    even for the busiest stop. Only arrivals at hour 64 or later create additional buckets.
    """
    hour = service_hour(arrival_column)
    hour_page = F.coalesce(div_trunc(hour, _HOURS_PER_PAGE), F.lit(0)).alias(
        "hour_page"
    )
    return visits.groupBy(*keys, hour_page).agg(
        F.sum(F.lit(copies)).alias("n_visits"),
        F.bit_or(shift_left(1, hour % _HOURS_PER_PAGE)).alias("hours"),
        F.min(arrival_column).alias("first_s"),
        F.max(arrival_column).alias("last_s"),
    )


def compute_frequency_measures(
    partial_aggs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's ``MEASURES`` from the output of ``pre_aggregate_visits``."""
    n_visits = F.sum("n_visits")
    n_hours = sum_or_zero(F.bit_count("hours"))
    agg_exprs = (
        n_visits,
        n_hours,
        buses_per_hour(n_visits, n_hours),
        F.min("first_s"),
        F.max("last_s"),
    )
    return partial_aggs.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in zip(MEASURES, agg_exprs))
    )


def buses_per_hour(n_visits: Column, n_hours: Column) -> Column:
    """Return the exact quotient rounded half up to two decimals, or null with no active hours."""
    return div_half_up(100 * n_visits, n_hours) / 100


def stop_frequency(
    fact: DataFrame, stops: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the mart from the star schema, with one row per day type and stop dimension row."""
    keys = [*scope, *MART_KEY]
    measures = compute_frequency_measures(pre_aggregate_visits(fact, keys), keys)
    return measures.join(stops, [*scope, "stop_id"]).select(
        *scope, "stop_id", *_STOP_ATTRIBUTES, "day_type", *MEASURES
    )


def build_agency_mart(feed: Feed, agency_id: str) -> DataFrame:
    """Build the mart directly from the raw tables in one pass, without building the fact table.

    As in a full build, a malformed value in any row that contributes to the mart fails the job.
    """
    join_keys = feed.key("stop_id")
    measures = _compute_agency_measures(feed, agency_id)
    joined = measures.join(
        located_stops(feed["stops"]).select(*join_keys, *_STOP_ATTRIBUTES), join_keys
    )
    return joined.select(
        *join_keys, *parse_stop_attributes("day_type"), "day_type", *MEASURES
    )


def stop_measures(feed: Feed, agency_id: str) -> DataFrame:
    """Return only the mart's measures, one row per stop and day type even with duplicate stops."""
    return filter_to_located_stops(_compute_agency_measures(feed, agency_id), feed)


def filter_to_located_stops(measures: DataFrame, feed: Feed) -> DataFrame:
    """Filter measures to the stops in the mart. Like the mart, fail on a malformed coordinate."""
    join_keys = feed.key("stop_id")
    malformed_coords = (
        F.min(malformed_text(parse_decimal, blank_to_null(c))).alias(c)
        for c in COORDINATE_COLUMNS
    )
    stops = located_stops(feed["stops"]).groupBy(join_keys).agg(*malformed_coords)
    coords_check = fail_if_malformed(
        F.lit(True), "day_type", **{name: F.col(name) for name in COORDINATE_COLUMNS}
    )
    return measures.join(stops, join_keys).filter(coords_check).select(measures.columns)


def get_distinct_measures(mart: DataFrame) -> DataFrame:
    """Derive ``stop_measures`` from a built mart, where duplicate stops have identical measures."""
    return mart.select(*MART_KEY, *MEASURES).distinct()


def _compute_agency_measures(feed: Feed, agency_id: str) -> DataFrame:
    feed.open(MODEL_COLUMNS)
    keys = feed.key(*MART_KEY)
    partial_aggs = pre_aggregate_visits(
        build_agency_visits(feed, agency_id), keys, copies=F.col("copies")
    )
    return compute_frequency_measures(partial_aggs, keys)
