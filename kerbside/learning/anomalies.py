"""Detect snapshots that are valid archives but appear truncated or corrupt.

Each snapshot is described by table row counts and by consistency ratios. A legitimate change, such
as withdrawing a route, affects only the counts. A truncated or corrupt file also affects the
ratios, which have a much tighter tolerance.

Each signal is compared, on a log scale, with the nearer of two baselines: the median of the feed's
full history and the median of its last three snapshots. This keeps an outlier from flagging the
next snapshot and lets the baseline adapt quickly to a level shift. The deviation is normalized by
the feed's typical day-to-day change over its full history, shrunk towards a cross-feed prior while
that history is short. This scale has a floor at a fraction of the sampling noise, which decreases
as a feed grows. Only earlier dates are used for fitting, so a score is available before publishing
and does not change as later snapshots arrive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import is_valid_position
from kerbside.functions.times import is_valid_time
from kerbside.functions.values import parse_decimal
from kerbside.gtfs import DAYS
from kerbside.history.changes import feed_date_window
from kerbside.operators.joins import union_all
from kerbside.sources.archives import HEADER, SNAPSHOT_KEY, read_snapshots
from kerbside.sources.scratch import materialize

# Weight of the cross-feed prior, expressed in days of a feed's own history.
PRIOR_DAYS = 2

# Maps each ratio signal to its (numerator, denominator) counts.
RATIO_SIGNALS = {
    "visits_per_trip": ("visits", "visiting_trips"),
    "share_of_trips_with_visits": ("listed_visiting_trips", "trips"),
    "share_of_visiting_trips_listed": ("listed_visiting_trips", "visiting_trips"),
    "share_of_visited_stops_listed": ("listed_visited_stops", "visited_stops"),
    "share_of_used_routes_listed": ("listed_used_routes", "used_routes"),
    "share_of_visits_timed": ("timed_visits", "visits"),
    "share_of_stops_located": ("located_stops", "stops"),
    "share_of_services_running": ("running_services", "services"),
}
COUNT_SIGNALS = ("routes", "trips", "visits", "stops", "services")

# Cold-start defaults for the typical change in a count and a ratio, until any feed has history.
FIRST_SIZE_CHANGE, FIRST_RATIO_CHANGE = 0.2, 0.06
# Timetables are planned rather than random, so a stable feed varies less than sampling noise.
NOISE_SHARE = 0.5
# Additive smoothing to avoid log(0) and limit the effect of a single row in a very small feed.
SIZE_PADDING, RATIO_PADDING = 1.0, 0.1

_SIGNAL_INPUT_COLUMNS = {
    "routes": ("route_id",),
    "trips": ("trip_id", "route_id"),
    "stop_times": ("trip_id", "stop_id", "arrival_time"),
    "stops": ("stop_id", "stop_lat", "stop_lon"),
    "calendar": DAYS,
}


def compute_snapshot_signals(snapshots: DataFrame) -> DataFrame:
    """Compute the ``value`` and standard error (``noise``) of each ``signal`` per snapshot."""
    feed = read_snapshots(snapshots, _SIGNAL_INPUT_COLUMNS)

    def label_rows(df: DataFrame, name: str, **conditions: Column) -> DataFrame:
        labels = F.array(
            F.lit(name),
            *(F.when(condition, label) for label, condition in conditions.items()),
        )
        return df.select(*SNAPSHOT_KEY, F.explode(labels).alias("counted"))

    def label_foreign_keys(
        name: str, child_table: str, join_key: str, parent_table: str
    ) -> DataFrame:
        key_occurrences = union_all(
            feed[table].select(
                *feed.key(join_key), F.lit(table == child_table).alias("is_child")
            )
            for table in (child_table, parent_table)
        )
        key_flags = key_occurrences.groupBy(feed.key(join_key)).agg(
            F.bool_or("is_child").alias("is_used"),
            F.bool_and("is_child").alias("is_orphan"),
        )
        return label_rows(
            key_flags.filter("is_used"), name, **{f"listed_{name}": ~F.col("is_orphan")}
        )

    has_valid_position = is_valid_position(
        parse_decimal("stop_lat"), parse_decimal("stop_lon")
    )
    labeled_dfs = [
        label_rows(feed[HEADER], "tables"),
        label_rows(feed["routes"], "routes"),
        label_rows(feed["trips"], "trips"),
        label_rows(
            feed["stop_times"], "visits", timed_visits=is_valid_time("arrival_time")
        ),
        label_rows(feed["stops"], "stops", located_stops=has_valid_position),
        label_rows(
            feed["calendar"],
            "services",
            running_services=F.array_contains(F.array(*DAYS), "1"),
        ),
        label_foreign_keys("visiting_trips", "stop_times", "trip_id", "trips"),
        label_foreign_keys("visited_stops", "stop_times", "stop_id", "stops"),
        label_foreign_keys("used_routes", "trips", "route_id", "routes"),
    ]
    count_names = sorted(
        {*COUNT_SIGNALS, *(name for pair in RATIO_SIGNALS.values() for name in pair)}
    )
    return (
        union_all(labeled_dfs)
        .groupBy(SNAPSHOT_KEY)
        .pivot("counted", count_names)
        .count()
        .fillna(0)
        .select(
            *SNAPSHOT_KEY,
            F.inline(
                F.array(*map(_signal_with_error, [*COUNT_SIGNALS, *RATIO_SIGNALS]))
            ),
        )
    )


def score_anomalies(signals: DataFrame, threshold: float) -> DataFrame:
    """Return one row per snapshot with its most anomalous ``signal`` and that signal's ``score``.

    ``observed`` and ``expected`` are the signal's values, and ``n_earlier`` is the number of
    earlier snapshots used for fitting. A feed's first snapshot has no baseline and scores 0.
    """
    log_value = F.col("level")
    log_change = F.col("step")
    is_count = F.col("signal").isin(*COUNT_SIGNALS)
    smoothing = F.when(is_count, SIZE_PADDING).otherwise(RATIO_PADDING)
    default_change = F.when(is_count, FIRST_SIZE_CHANGE).otherwise(FIRST_RATIO_CHANGE)
    signal_window = feed_date_window("signal")
    history_window, recent_window = (
        signal_window.rowsBetween(n, -1) for n in (Window.unboundedPreceding, -3)
    )
    relative_noise = F.col("noise") / (F.col("value") + smoothing)
    series = materialize(
        signals.withColumn("level", F.log(F.col("value") + smoothing))
        .withColumn("step", F.abs(log_value - F.lag(log_value).over(signal_window)))
        .select(
            "*",
            F.count("*").over(history_window).alias("n_earlier"),
            F.count(log_change).over(history_window).alias("n_steps"),
            _approx_median(log_change).over(history_window).alias("own_change"),
            _approx_median(relative_noise).over(history_window).alias("own_noise"),
            _approx_median(log_value).over(history_window).alias("long_run"),
            F.sort_array(F.collect_list(log_value).over(recent_window)).alias("recent"),
        )
    )
    feed_change = F.coalesce("own_change", F.lit(0.0))
    prior_change = F.coalesce("shared", default_change)
    typical_change = (feed_change * F.col("n_steps") + prior_change * PRIOR_DAYS) / (
        F.col("n_steps") + PRIOR_DAYS
    )
    median_low, median_high = _median_bounds("recent")
    recent_median = F.least(F.greatest(log_value, median_low), median_high)
    long_run_median = F.col("long_run")
    baseline = F.when(
        F.abs(log_value - long_run_median) < F.abs(log_value - recent_median),
        long_run_median,
    ).otherwise(recent_median)
    scale = F.greatest(typical_change, NOISE_SHARE * F.col("own_noise"))
    # A first snapshot has no noise estimate, so its scale is 0 when the other feeds are stable.
    score = F.when(
        F.col("n_earlier") > 0, F.abs(log_value - baseline) / scale
    ).otherwise(0.0)
    scored_signal = F.struct(
        score.alias("score"),
        "signal",
        F.col("value").alias("observed"),
        F.round(F.exp(baseline) - smoothing, 6).alias("expected"),
    )
    return (
        series.join(_cross_feed_change(series), ["signal", "dt"])
        .groupBy(SNAPSHOT_KEY)
        .agg(F.max("n_earlier").alias("n_earlier"), F.max(scored_signal).alias("worst"))
        .select(*SNAPSHOT_KEY, "n_earlier", "worst.*")
        .withColumn("is_anomalous", F.col("score") > threshold)
    )


def _cross_feed_change(series: DataFrame) -> DataFrame:
    """Per signal and date, return the median of earlier dates' cross-feed 75th percentile changes."""
    history_window = (
        Window.partitionBy("signal")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_p75 = series.groupBy("signal", "dt").agg(
        F.percentile_approx("step", 0.75).alias("typical")
    )
    prior_change = _approx_median(F.col("typical")).over(history_window)
    return materialize(daily_p75.select("signal", "dt", prior_change.alias("shared")))


def _signal_with_error(signal: str) -> Column:
    """Return a struct of the signal's name, value and standard error (Poisson, or binomial for shares)."""
    numerator, denominator = (
        map(F.col, RATIO_SIGNALS[signal])
        if signal in RATIO_SIGNALS
        else (F.col(signal), F.lit(1))
    )
    value, std_error = (
        term / F.greatest(denominator, F.lit(1))
        for term in (numerator, F.sqrt(numerator + 1))
    )
    if signal.startswith("share"):
        std_error = F.sqrt(
            (numerator + 1.0)
            * (denominator - numerator + 1)
            / F.pow(denominator + 2, 3)
        )
    return F.struct(
        F.lit(signal).alias("signal"), value.alias("value"), std_error.alias("noise")
    )


def _approx_median(value: Column) -> Column:
    """Return a median aggregate backed by a fixed-size sketch, exact for decades of daily values."""
    return F.percentile_approx(value, 0.5)


def _median_bounds(sorted_column: str) -> tuple[Column, Column]:
    """Return the low and high medians of a sorted array. Any value between them is a median."""
    size = F.size(sorted_column)
    return F.get(sorted_column, F.shiftright(size - 1, 1)), F.get(
        sorted_column, F.shiftright(size, 1)
    )
