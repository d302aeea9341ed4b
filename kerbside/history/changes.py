"""Compare each snapshot with the previous snapshot of the same feed, regardless of date gaps.

Windows in this module run over a feed's dates, so partitions have at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.ingest.snapshots import filter_valid_deliveries, delivery_precedence
from kerbside.operators.sequences import first_row_per_key
from kerbside.sources.archives import (
    HEADER,
    SNAPSHOT_KEY,
    read_csv_records,
    read_snapshots,
)
from kerbside.sources.scratch import materialize

_STOP_SEQUENCE_COLUMNS = ("stop_sequence", "stop_id")
_VISIT_COLUMNS = (*_STOP_SEQUENCE_COLUMNS, "arrival_time", "departure_time")
_ASSIGNMENT_COLUMNS = ("route_id", "service_id")
_TIMETABLE_COLUMNS = {
    "trips": ("trip_id", *_ASSIGNMENT_COLUMNS),
    "stop_times": ("trip_id", *_VISIT_COLUMNS),
}


def feed_date_window(*keys: str) -> WindowSpec:
    return Window.partitionBy("feed_id", *keys).orderBy("dt")


def get_snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Materialize each feed's distinct snapshot dates with ``previous_dt`` and ``next_dt``."""
    return materialize(
        snapshots.select(SNAPSHOT_KEY)
        .distinct()
        .withColumn("previous_dt", F.lag("dt").over(feed_date_window()))
        .withColumn("next_dt", F.lead("dt").over(feed_date_window()))
    )


def assign_to_comparisons(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Emit each row once per snapshot comparison it belongs to, keyed by the later ``dt``.

    ``is_new`` is true in the comparison with the previous snapshot and false in that with the next.
    """
    new_side_dt = F.when(F.col("previous_dt").isNotNull(), F.col("dt"))
    comparison_sides = F.stack(
        F.lit(2), new_side_dt, F.lit(True), F.col("next_dt"), F.lit(False)
    )
    return (
        df.join(dates, SNAPSHOT_KEY)
        .select(
            *(name for name in df.columns if name != "dt"),
            comparison_sides.alias("later_dt", "is_new")
        )
        .withColumnRenamed("later_dt", "dt")
        .dropna(subset="dt")
    )


def compare_snapshot_values(
    df: DataFrame, dates: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return the minimum ``old`` and ``new`` value per comparison and key (null if absent)."""
    is_new = F.col("is_new")
    return (
        assign_to_comparisons(df, dates)
        .groupBy(*SNAPSHOT_KEY, *keys)
        .agg(
            F.min(F.when(~is_new, value)).alias("old"),
            F.min(F.when(is_new, value)).alias("new"),
        )
    )


def build_snapshot_catalog(deliveries: DataFrame) -> DataFrame:
    """Summarize each feed's date range, missing days, unchanged days and lag behind other feeds."""
    digests = (
        filter_valid_deliveries(deliveries)
        .withColumn("digest", F.sha2("payload", 256))
        .drop("payload")
    )
    is_unchanged = F.col("digest") == F.lag("digest").over(feed_date_window())
    span_days = F.datediff(F.max("dt"), F.min("dt")) + 1
    feed_stats = materialize(
        first_row_per_key(digests, SNAPSHOT_KEY, [delivery_precedence().desc()])
        .withColumn("is_unchanged", is_unchanged)
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("latest_dt"),
            (span_days - F.count("*")).alias("n_missing_days"),
            F.count_if("is_unchanged").alias("n_unchanged"),
        )
    )
    global_latest_dt = feed_stats.select(F.max("latest_dt")).scalar()
    stats_with_lag = feed_stats.withColumn(
        "days_behind", F.datediff(global_latest_dt, "latest_dt")
    )
    catalog = (
        deliveries.select("feed_id").distinct().join(stats_with_lag, "feed_id", "left")
    )
    return catalog.fillna(0, ["n_snapshots", "n_missing_days", "n_unchanged"])


def detect_schema_drift(snapshots: DataFrame) -> DataFrame:
    """Detect added or removed tables and added, removed or reordered columns.

    ``column_name`` is ``*`` for table-level changes.
    """
    headers = materialize(read_csv_records(snapshots, headers_only=True))
    old = F.col("old")
    new = F.col("new")
    wildcard = F.lit(["*"])
    is_reordered = F.array_intersect(old, new) != F.array_intersect(new, old)
    changes = {
        "table_added": F.when(old.isNull(), wildcard),
        "table_removed": F.when(new.isNull(), wildcard),
        "column_added": F.array_except(new, old),
        "column_removed": F.array_except(old, new),
        "columns_reordered": F.when(is_reordered, wildcard),
    }
    key_columns = [*SNAPSHOT_KEY, "table_name"]
    return (
        compare_snapshot_values(
            headers, get_snapshot_dates(headers), ["table_name"], F.col("column_names")
        )
        .withColumns(
            {
                change_type: names.cast("array<string>")
                for change_type, names in changes.items()
            }
        )
        .unpivot(key_columns, list(changes), "change_type", "names")
        .select(*key_columns, "change_type", F.explode("names").alias("column_name"))
    )


def detect_timetable_changes(snapshots: DataFrame) -> DataFrame:
    """Detect trips that were ``added``, ``removed``, ``rerouted``, ``retimed`` or ``reassigned``.

    A trip's visits are compared as a set of string records, ignoring row order and duplicates.
    """
    feed = read_snapshots(snapshots, _TIMETABLE_COLUMNS)
    dates = get_snapshot_dates(feed[HEADER])
    trip_key = [*SNAPSHOT_KEY, "trip_id"]
    visits = assign_to_comparisons(feed["stop_times"].fillna(""), dates)

    def find_changed_trips(
        df: DataFrame, columns: Sequence[str], flag_column: str
    ) -> DataFrame:
        flagged = df.groupBy(*trip_key, *columns).agg(
            (F.min("is_new") == F.max("is_new")).alias(flag_column)
        )
        return flagged.filter(flag_column).select(*trip_key, flag_column).distinct()

    # Stop sequences can only differ where visits do, so the second comparison processes few trips.
    revised = materialize(find_changed_trips(visits, _VISIT_COLUMNS, "is_revised"))
    rerouted = find_changed_trips(
        visits.join(revised, trip_key, "left_semi"),
        _STOP_SEQUENCE_COLUMNS,
        "is_rerouted",
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.col("is_rerouted"), "rerouted")
        .when(F.col("is_revised"), "retimed")
        .when(old != new, "reassigned")
    )
    route_id = F.coalesce(new, old)["route_id"]
    return (
        compare_snapshot_values(
            feed["trips"].fillna(""), dates, ["trip_id"], F.struct(*_ASSIGNMENT_COLUMNS)
        )
        .join(revised, trip_key, "left")
        .join(rerouted, trip_key, "left")
        .select(*trip_key, route_id.alias("route_id"), change_type.alias("change_type"))
        .dropna(subset="change_type")
    )
