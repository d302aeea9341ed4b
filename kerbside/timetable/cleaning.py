"""Typed, deduplicated visits and stops for all agencies, used as input to network-wide jobs.

Unlike the warehouse, cleaning never fails on a malformed value and never fans out rows. Duplicates
are resolved by value, so the result does not depend on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import is_valid_position
from kerbside.functions.times import parse_valid_time
from kerbside.functions.values import (
    blank_to_null,
    is_non_empty,
    parse_decimal,
    parse_integer,
)
from kerbside.operators.joins import repartition_by_row_count, hint_join_by_row_count
from kerbside.operators.sequences import (
    Sequences,
    crowded_keys,
    has_hot_key,
    is_superseded,
)
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize

VISIT_KEY = ["trip_id", "stop_sequence"]
VISIT_COLUMNS = [*VISIT_KEY, "stop_id", "arrival_s", "departure_s"]

_DEDUP_ORDER = ("arrival_s", "departure_s", "stop_id")
_RAW_TEXT_COLUMNS = ("sequence_text", "arrival_time", "departure_time")


def clean_visits(
    stop_times: DataFrame,
    trips: DataFrame | None = None,
    stops: DataFrame | None = None,
) -> Sequences:
    """Return each trip's ordered visits, deduplicated by sequence number, with times in seconds.

    Rows must have both ids and a non-negative sequence number; invalid times become null. Among
    duplicates, the earliest visit is kept. If materialized ``trips`` are given, only their visits
    are cleaned. If cleaned ``stops`` are given, ``stop_lat`` and ``stop_lon`` are left-joined onto
    each visit. This join runs before the sort, since a later join by stop would lose the ordering.
    """
    hot_keys = crowded_keys(stop_times, "trip_id", _filter_valid_visits)
    if trips is not None:
        trips = hint_join_by_row_count(trips)
        # With a fixed partition count, Spark could not split a hot key's skewed partition.
        if hot_keys is None:
            trips = repartition_by_row_count(trips, "trip_id", stop_times.count())
        stop_times = stop_times.join(trips, "trip_id", "left_semi")
    visits = _filter_valid_visits(stop_times)
    if stops is not None:
        visits = visits.join(
            stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id", "left"
        )
    return Sequences.deduplicated(visits, *VISIT_KEY, _DEDUP_ORDER, hot_keys)


def validate_visits(stop_times: DataFrame) -> DataFrame:
    """Parse every raw visit and add a rejection ``reason``, which is null only for clean visits.

    Rejected rows keep their raw text. Duplicates must be flagged rather than dropped, so skewed
    trips are resolved in two stages: within each input partition, then across the surviving rows.
    """
    is_rejected = F.isnotnull("reason")
    validated = _parse_visits(stop_times).withColumn("reason", _rejection_reason())
    dedup_stages = [["trip_id"]]
    if has_hot_key(stop_times, "trip_id"):
        validated = validated.withColumn("task", F.spark_partition_id())
        dedup_stages = [
            [*VISIT_KEY, "task"],
            [*VISIT_KEY, F.when(is_rejected, F.col("task"))],
        ]
    for keys in dedup_stages:
        is_duplicate = is_superseded(
            [*keys, "reason"], "stop_sequence", (*_DEDUP_ORDER, *_RAW_TEXT_COLUMNS)
        )
        validated = validated.withColumn(
            "reason", F.coalesce("reason", F.when(is_duplicate, "superseded"))
        )
    return validated.drop("task").withColumns(
        {c: F.when(is_rejected, F.col(c)) for c in _RAW_TEXT_COLUMNS}
    )


def build_visit_quarantine(validated: DataFrame) -> DataFrame:
    """Return the distinct raw rows rejected by ``validate_visits``, with reason and row count."""
    return (
        validated.dropna(subset="reason")
        .groupBy("trip_id", "stop_id", *_RAW_TEXT_COLUMNS, "reason")
        .agg(F.count("*").alias("n_rows"))
        .withColumnRenamed("sequence_text", "stop_sequence")
    )


def clean_stops(stops: DataFrame) -> DataFrame:
    """Return one position and zone for each stop that has a row with valid coordinates."""
    typed = stops.filter(is_non_empty("stop_id")).select(
        "stop_id",
        parse_decimal("stop_lat").alias("stop_lat"),
        parse_decimal("stop_lon").alias("stop_lon"),
        blank_to_null("zone_id").alias("zone_id"),
    )
    candidate = F.struct(
        "stop_lat", "stop_lon", F.isnull("zone_id").alias("is_zoneless"), "zone_id"
    )
    return (
        typed.groupBy("stop_id")
        .agg(
            F.min(F.when(is_valid_position("stop_lat", "stop_lon"), candidate)).alias(
                "best"
            ),
            F.count("*").alias("n_source_rows"),
        )
        .filter(F.col("best").isNotNull())
        .select(
            "stop_id", "best.stop_lat", "best.stop_lon", "best.zone_id", "n_source_rows"
        )
    )


def materialize_clean_stops(feed: Feed) -> DataFrame:
    """Materialize the feed's cleaned stops so that joins are planned with accurate statistics."""
    return materialize(clean_stops(feed["stops"]))


def _filter_valid_visits(stop_times: DataFrame) -> DataFrame:
    return (
        _parse_visits(stop_times)
        .filter(_rejection_reason().isNull())
        .select(VISIT_COLUMNS)
    )


def _parse_visits(stop_times: DataFrame) -> DataFrame:
    # Reuse the parsed arrival when both times are equal to avoid parsing twice.
    reused_arrival_s = F.when(
        F.col("departure_time") == F.col("arrival_time"), F.col("arrival_s")
    )
    return stop_times.withColumn("arrival_s", parse_valid_time("arrival_time")).select(
        "trip_id",
        parse_integer("stop_sequence").alias("stop_sequence"),
        "stop_id",
        "arrival_s",
        reused_arrival_s.otherwise(parse_valid_time("departure_time")).alias(
            "departure_s"
        ),
        F.col("stop_sequence").alias("sequence_text"),
        "arrival_time",
        "departure_time",
    )


def _rejection_reason() -> Column:
    return (
        F.when(~is_non_empty("trip_id"), "blank_trip")
        .when(~is_non_empty("stop_id"), "blank_stop")
        .when(F.coalesce("stop_sequence", F.lit(-1)) < 0, "bad_sequence")
    )
