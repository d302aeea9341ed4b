"""Denormalized table that backs the coverage dashboard for all feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.coverage.distribution import service_threshold, join_feed_stats
from kerbside.coverage.maps import frequency_color, with_marker_size
from kerbside.coverage.ranking import (
    WORST_SERVED_ORDER,
    coverage_kpis,
    filter_by_day_type,
)
from kerbside.operators.running import add_prefix_sum


def build_feed_dashboard(
    mart: DataFrame, day_type: str, threshold: float | None, n: int
) -> DataFrame:
    """Return one day type's rows with their per-feed rank (``place``), marker and feed statistics.

    The threshold and its percentile rank are computed over both day types. Ranks are assigned by
    range partition, so no single task sorts an entire feed.
    """
    filtered = filter_by_day_type(mart, day_type)
    sort_cols = (*WORST_SERVED_ORDER, "stop_lat", "stop_lon")
    nulls_last_key = F.struct(
        *(expr for c in sort_cols for expr in (F.isnull(c), F.col(c)))
    )
    ranked = add_prefix_sum(
        filtered.withColumn("standing", nulls_last_key),
        "n_worse",
        F.lit(1),
        ["standing"],
        ["feed_id"],
    )
    stats = service_threshold(mart, threshold).join(coverage_kpis(filtered), "feed_id")
    rank = (F.col("n_worse") + 1).cast("int")
    frequency = F.col("buses_por_hora")
    return with_marker_size(
        join_feed_stats(ranked, stats.drop("day_type")), filtered
    ).select(
        "feed_id",
        rank.alias("place"),
        *("dt", "day_type", "stop_id", "stop_name", "stop_lat", "stop_lon"),
        *("buses_por_hora", "total_pasadas", "horas_con_servicio"),
        (rank <= n).alias("in_ranking"),
        "threshold",
        "rank_percent",
        frequency_color(frequency, F.col("threshold")).alias("color"),
        *("marker_size", "n_stops", "mean_frequency"),
    )
