"""Rankings of the worst-served stops and towns, and weekday versus weekend comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.coverage.distribution import get_feed_key_columns
from kerbside.functions.arithmetic import to_hundredths, div_half_even, sum_or_zero
from kerbside.gtfs import DAY_TYPES, WEEKDAY, WEEKEND
from kerbside.operators.joins import prepare_for_skew_join
from kerbside.operators.sequences import Sequences, sum_before
from kerbside.sources.scratch import materialize
from kerbside.warehouse.frequency import MART_KEY

RANKING_LENGTHS = range(5, 51)
WORST_SERVED_ORDER = ("buses_por_hora", "stop_id", "stop_name")


def filter_by_day_type(mart: DataFrame, day_type: str | None) -> DataFrame:
    """Filter the mart to one day type, or return all rows if ``day_type`` is ``None``."""
    if day_type is None:
        return mart
    if day_type not in DAY_TYPES:
        raise ValueError(f"day_type must be one of {list(DAY_TYPES)}, not {day_type!r}")
    return mart.filter(F.col("day_type") == day_type)


def coverage_kpis(mart: DataFrame) -> DataFrame:
    """Compute the row count, mean frequency and worst-served stop for each day type."""
    frequency = F.col("buses_por_hora")
    name = F.col("stop_name")
    sort_key = F.struct(frequency, "stop_id", name.isNull().alias("is_nameless"), name)
    worst = F.min(F.when(frequency.isNotNull(), sort_key))
    mean = div_half_even(F.sum(to_hundredths(frequency)), F.count(frequency)) / 100
    return mart.groupBy(*get_feed_key_columns(mart), "day_type").agg(
        F.count("*").alias("n_stops"),
        mean.alias("mean_frequency"),
        worst["buses_por_hora"].alias("min_frequency"),
        worst["stop_id"].alias("worst_stop_id"),
        worst["stop_name"].alias("worst_stop_name"),
    )


def worst_stops(mart: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` lowest-frequency stops per day type.

    Ties are common and are broken by stop id and name. Spark applies the limit in each task before
    the shuffle, so no single task sorts an entire day type.
    """
    if n not in RANKING_LENGTHS:
        raise ValueError(
            f"n must be from {RANKING_LENGTHS[0]} to {RANKING_LENGTHS[-1]}, not {n}"
        )
    keys = [*get_feed_key_columns(mart), "day_type"]
    window = Window.partitionBy(keys).orderBy(
        *map(F.asc_nulls_last, WORST_SERVED_ORDER)
    )
    return mart.select(
        *keys,
        F.row_number().over(window).alias("place"),
        "stop_id",
        "stop_name",
        "buses_por_hora",
        "total_pasadas",
        "horas_con_servicio",
    ).filter(F.col("place") <= n)


def measure_for_day_type(day_type: str, measure: str) -> Column:
    """Return a per-stop aggregate of ``measure`` on ``day_type``, or 0 if there is no service."""
    is_day_type = F.col("day_type") == day_type
    return F.when(
        F.bool_or(is_day_type), F.max(F.when(is_day_type, F.col(measure)))
    ).otherwise(0)


def weekend_service_gap(measures: DataFrame) -> DataFrame:
    """Compare weekday and weekend service per stop, including stops served on only one of them."""
    weekday_visits = F.col("weekday_visits")
    weekend_visits = F.col("weekend_visits")
    change = (
        to_hundredths("weekend_frequency") - to_hundredths("weekday_frequency")
    ) / 100
    served_on = (
        F.when(weekend_visits == 0, "weekday_only")
        .when(weekday_visits == 0, "weekend_only")
        .otherwise("both")
    )
    by_stop = measures.groupBy("stop_id").agg(
        measure_for_day_type(WEEKDAY, "total_pasadas").alias("weekday_visits"),
        measure_for_day_type(WEEKEND, "total_pasadas").alias("weekend_visits"),
        measure_for_day_type(WEEKDAY, "buses_por_hora").alias("weekday_frequency"),
        measure_for_day_type(WEEKEND, "buses_por_hora").alias("weekend_frequency"),
    )
    return by_stop.select(
        "*",
        change.alias("frequency_change"),
        F.try_divide(weekend_visits, weekday_visits).alias("visit_ratio"),
        served_on.alias("served_on"),
    )


def zone_coverage(measures: DataFrame, stops: DataFrame) -> DataFrame:
    """Roll up stop measures by town (the cleaned stops' ``zone_id``) for both day types.

    Towns are ranked by their highest stop frequency, ascending. Unserved towns count as 0.
    """
    mean = F.avg(to_hundredths("buses_por_hora")) / 100
    zones = materialize(
        stops.dropna(subset="zone_id")
        .select(
            "stop_id", "zone_id", F.explode(F.lit(list(DAY_TYPES))).alias("day_type")
        )
        .join(measures, MART_KEY, "left")
        .groupBy("zone_id", "day_type")
        .agg(
            F.count("*").alias("n_stops"),
            F.count("total_pasadas").alias("n_served"),
            sum_or_zero("total_pasadas").alias("total_visits"),
            F.coalesce(mean, F.lit(0.0)).alias("mean_frequency"),
            F.coalesce(F.max("buses_por_hora"), F.lit(0.0)).alias("best_frequency"),
        )
        .withColumn("level", to_hundredths("best_frequency"))
    )
    level_counts = zones.groupBy("day_type", "level").count()
    ranks = (
        Sequences.numbered(zones, ["day_type"], "level")
        .of(level_counts)
        .scan(n_worse=sum_before("count"))
        .select("day_type", "level", (F.col("n_worse") + 1).alias("worst_rank"))
    )
    ranked = zones.join(prepare_for_skew_join(ranks), ["day_type", "level"])
    return ranked.select(*zones.columns, "worst_rank").drop("level")
