"""Marker and grid layers for rendering coverage maps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.coverage.distribution import get_feed_key_columns, with_threshold
from kerbside.functions.arithmetic import to_hundredths
from kerbside.operators.joins import prepare_for_skew_join

# RGB colours for no service, half the threshold and good service.
RED = (255, 59, 48)
ORANGE = (255, 149, 0)
GREEN = (52, 199, 89)

# Minimum and maximum marker radius.
MARKER_SIZES = (60, 250)

CELLS_PER_DEGREE = (4, 16, 64)


def frequency_color(frequency: Column, threshold: Column | float) -> Column:
    """Map frequency to ``#rrggbb`` on a red-orange-green scale that saturates at the threshold.

    Normalizing by the threshold instead of the maximum stops one hub turning all other stops red.
    """
    ratio = F.when(F.lit(threshold) > 0, frequency / threshold)
    clamped = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))
    channels = (
        F.when(clamped < 0.5, low + (mid - low) * (clamped / 0.5))
        .otherwise(mid + (high - mid) * ((clamped - 0.5) / 0.5))
        .cast("int")
        for low, mid, high in zip(RED, ORANGE, GREEN)
    )
    return F.when(frequency.isNotNull(), F.format_string("#%02x%02x%02x", *channels))


def with_marker_size(df: DataFrame, mart: DataFrame) -> DataFrame:
    """Add ``marker_size``: the square root of visits, min-max scaled per day type over ``mart``."""
    min_size, max_size = MARKER_SIZES
    sqrt_visits = F.sqrt("total_pasadas")
    keys = [*get_feed_key_columns(mart), "day_type"]
    ranges = mart.groupBy(keys).agg(
        F.min(sqrt_visits).alias("low"), F.max(sqrt_visits).alias("high")
    )
    low, high = F.col("low"), F.col("high")
    size_offset = F.try_divide((max_size - min_size) * (sqrt_visits - low), high - low)
    size = min_size + F.coalesce(size_offset, F.lit((max_size - min_size) / 2))
    # A single feed has one range per day type (two rows at most), so it is safe to broadcast.
    joined = df.join(
        (
            prepare_for_skew_join(ranges)
            if get_feed_key_columns(mart)
            else F.broadcast(ranges)
        ),
        keys,
    )
    return joined.select(*df.columns, size.alias("marker_size"))


def build_coverage_layer(mart: DataFrame, threshold: float | None = None) -> DataFrame:
    """Return each mart row's position, colour and marker size. Day types share one threshold."""
    return with_marker_size(with_threshold(mart, threshold), mart).select(
        *get_feed_key_columns(mart),
        "day_type",
        "stop_id",
        "stop_lat",
        "stop_lon",
        "buses_por_hora",
        frequency_color(F.col("buses_por_hora"), F.col("threshold")).alias("color"),
        "marker_size",
    )


def build_coverage_grid(
    measures: DataFrame,
    stops: DataFrame,
    cells_per_degree: Sequence[int] = CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate stop measures into grid cells at each zoom level, using cleaned stop positions."""
    zoom = F.col("cells_per_degree")
    return (
        measures.join(stops, "stop_id")
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .groupBy(
            zoom,
            F.floor(F.col("stop_lat") * zoom).cast("int").alias("cell_y"),
            F.floor(F.col("stop_lon") * zoom).cast("int").alias("cell_x"),
            "day_type",
        )
        .agg(
            F.count("*").alias("n_stops"),
            F.sum("total_pasadas").alias("total_visits"),
            (F.avg(to_hundredths("buses_por_hora")) / 100).alias("mean_frequency"),
            F.max("buses_por_hora").alias("best_frequency"),
        )
    )
