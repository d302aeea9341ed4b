"""Frequency distribution statistics, computed over both day types so that they stay comparable.

Frequencies are published with two decimal places, so calculations use fixed-point integers:
hundredths for frequencies and ten-thousandths for percentiles. In a multi-feed mart, statistics
are computed per feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import to_hundredths, div_trunc, div_half_even
from kerbside.operators.quantiles import compute_percentiles
from kerbside.sources.scratch import materialize

PERCENTILES = (50, 75, 90, 95, 99)

FALLBACK_THRESHOLD = 1.0
# Allowed range for an analyst's threshold; the upper bound extends to the maximum frequency.
THRESHOLD_RANGE = (0.5, 15.0)

_PERCENTILE_SCALE = 10_000
# Bin edges are fixed-point integers in units of 1e-8. Widths are 1, 2 or 5 times a power of ten.
BIN_SCALE = 10**8
_BIN_WIDTHS = [digit * 10**power for power in range(18) for digit in (1, 2, 5)]


def get_feed_key_columns(mart: DataFrame) -> list[str]:
    """Return the columns that identify a feed, or an empty list for a single-feed mart."""
    return ["feed_id"] if "feed_id" in mart.columns else []


def join_feed_stats(mart: DataFrame, stats: DataFrame) -> DataFrame:
    """Add per-feed statistics to each mart row. ``stats`` must have exactly one row per feed."""
    if keys := get_feed_key_columns(mart):
        return mart.join(materialize(stats), keys)
    values = zip(stats.first(), stats.schema)
    return mart.withColumns(
        {field.name: F.lit(value).cast(field.dataType) for value, field in values}
    )


def frequency_percentiles(mart: DataFrame) -> DataFrame:
    """Return one row per feed with the count, ``PERCENTILES`` (rounded half to even) and max."""
    exact = _exact_percentiles(mart, *PERCENTILES, 100)
    rounded = {f"p{p}": _round_percentile(f"p{p}") for p in (*PERCENTILES, 100)}
    return exact.withColumns(rounded).withColumnRenamed("p100", "max_frequency")


def with_threshold(mart: DataFrame, threshold: float | None = None) -> DataFrame:
    """Add the good-service ``threshold``. It defaults to p90, which is robust to hub outliers."""
    if threshold is not None:
        return mart.withColumn("threshold", F.lit(float(threshold)))
    p90 = _round_percentile("p90")
    derived = F.when(p90 > 0, p90).otherwise(FALLBACK_THRESHOLD).alias("threshold")
    return join_feed_stats(
        mart, _exact_percentiles(mart, 90).select(*get_feed_key_columns(mart), derived)
    )


def service_threshold(mart: DataFrame, threshold: float | None = None) -> DataFrame:
    """Return each feed's threshold, its allowed range and the percentage of rows at or below it."""
    lower, upper = THRESHOLD_RANGE
    n_at_or_below = F.count_if(F.col("buses_por_hora") <= F.col("threshold"))
    default_if_empty = F.lit(FALLBACK_THRESHOLD if threshold is None else threshold)
    return (
        with_threshold(mart, threshold)
        .groupBy(get_feed_key_columns(mart))
        .agg(
            F.coalesce(F.max("threshold"), default_if_empty).alias("threshold"),
            F.lit(lower).alias("lower_bound"),
            F.greatest(F.max("buses_por_hora"), F.lit(upper)).alias("upper_bound"),
            div_half_even(100 * n_at_or_below, F.count("*"))
            .cast("int")
            .alias("rank_percent"),
        )
    )


def clip_frequencies(mart: DataFrame, percentile: int = 99) -> DataFrame:
    """Cap frequencies at the given percentile (unrounded). No rows are dropped."""
    frequency = F.col("buses_por_hora")
    cap = F.col(f"p{percentile}") / _PERCENTILE_SCALE
    capped = F.when(frequency > cap, cap).otherwise(frequency)
    joined = join_feed_stats(mart, _exact_percentiles(mart, percentile))
    return joined.withColumn("buses_por_hora", capped).select(mart.columns)


def frequency_histogram(
    mart: DataFrame, max_bins: int = 30, percentile: int = 99
) -> DataFrame:
    """Count the capped frequencies in equal-width bins, omitting empty bins.

    Bins exclude their upper edge, except that the maximum value never starts a new bin.
    """
    keys = get_feed_key_columns(mart)
    width = F.col("width")
    cap = F.col("cap")
    lower, upper = (
        F.col(f"p{p}") * (BIN_SCALE // _PERCENTILE_SCALE) for p in (0, percentile)
    )
    bin_params = _exact_percentiles(mart, 0, percentile).select(
        *keys,
        upper.alias("cap"),
        choose_bin_width(upper - lower, max_bins).alias("width"),
    )
    value = F.least(to_hundredths("buses_por_hora") * (BIN_SCALE // 100), cap - 1)
    start = F.when(width > 0, value - value % width).otherwise(cap)
    # collect_list is safe here: each feed has at most max_bins + 1 bins.
    sorted_bins = (
        join_feed_stats(mart.dropna(subset="buses_por_hora"), bin_params)
        .groupBy(*keys, start.alias("start"), (start + width).alias("end"))
        .count()
        .groupBy(keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "count"))).alias(
                "bins"
            )
        )
    )
    return sorted_bins.select(
        *keys, F.posexplode("bins").alias("position", "bin")
    ).select(
        *keys,
        (F.col("position") + 1).alias("bin_no"),
        (F.col("bin.start") / BIN_SCALE).alias("bin_start"),
        (F.col("bin.end") / BIN_SCALE).alias("bin_end"),
        F.col("bin.count").alias("n"),
    )


def choose_bin_width(span: Column, max_bins: int) -> Column:
    """Return the smallest 1-2-5 bin width that covers ``span`` in ``max_bins`` bins.

    Both the span and the result are scaled by ``BIN_SCALE``.
    """
    min_width = div_trunc(span + max_bins - 1, max_bins)
    return F.array_min(
        F.filter(F.lit([0, *_BIN_WIDTHS]), lambda width: width >= min_width)
    )


def _exact_percentiles(mart: DataFrame, *percentiles: int) -> DataFrame:
    return compute_percentiles(
        mart, to_hundredths("buses_por_hora"), percentiles, get_feed_key_columns(mart)
    )


def _round_percentile(col_name: str) -> Column:
    return div_half_even(F.col(col_name), F.lit(100)) / 100
