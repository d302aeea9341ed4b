"""Feed-wide summaries built from mergeable partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.coverage.distribution import PERCENTILES
from kerbside.functions.times import parse_valid_time, service_hour
from kerbside.functions.values import is_non_empty
from kerbside.operators.similarity import find_similar_sets
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize
from kerbside.timetable.supply import get_agency_trips

ALL = "*"
ALL_HOURS = -1

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def frequency_percentiles(measures: DataFrame) -> DataFrame:
    """Estimate frequency percentiles per agency and day type, and overall (labelled ``*``)."""
    keys = ["agency_id", "day_type"]
    quantiles = [p / 100 for p in PERCENTILES]
    return (
        measures.groupingSets([keys, []], *keys)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("buses_por_hora", quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .fillna(ALL, keys)
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            *keys,
            F.lit(list(PERCENTILES))[F.col("index")].alias("pct"),
            "n",
            "estimate"
        )
    )


def network_activity(feed: Feed) -> DataFrame:
    """Estimate distinct trip and stop counts per agency and arrival hour, with all subtotals.

    Visits are scanned once to build HLL sketches per agency and hour. Subtotals are computed by
    merging those sketches.
    """
    trips = materialize(
        get_agency_trips(feed).select("trip_id", "agency_id").distinct()
    )
    sketch_cols = {"approx_trips": "trip_id", "approx_stops": "stop_id"}
    hour = (
        service_hour(parse_valid_time("arrival_time")).cast("int").alias("service_hour")
    )
    sketches = (
        feed["stop_times"]
        .filter(is_non_empty("stop_id"))
        .select(
            "trip_id",
            hour,
            *(F.xxhash64(id_col).alias(name) for name, id_col in sketch_cols.items())
        )
        .dropna(subset="service_hour")
        .join(trips, "trip_id")
        .groupBy("agency_id", "service_hour")
        .agg(
            *(
                F.hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(name)
                for name in sketch_cols
            )
        )
    )
    return (
        sketches.cube("agency_id", "service_hour")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            )
        )
        .fillna({"agency_id": ALL, "service_hour": ALL_HOURS})
    )


def find_busiest_stops(stop_times: DataFrame, min_share: float) -> DataFrame:
    """Return the stops that account for at least ``min_share`` of all visits.

    Partial aggregation emits one count per stop per task, which is cheap enough for exact counts.
    """
    counts = materialize(
        stop_times.filter(is_non_empty("stop_id")).groupBy("stop_id").count()
    )
    total = counts.select(F.sum("count")).scalar()
    return counts.select(
        "stop_id", F.col("count").alias("approx_visits"), total.alias("total_visits")
    ).filter(F.col("approx_visits") / F.col("total_visits") >= min_share)


def find_similar_routes(feed: Feed, min_similarity: float) -> DataFrame:
    """Find route pairs whose stop sets have a Jaccard similarity of at least ``min_similarity``."""
    trips = materialize(get_agency_trips(feed).select("trip_id", "route_id").distinct())
    visits = feed["stop_times"].filter(is_non_empty("stop_id")).join(trips, "trip_id")
    pairs = find_similar_sets(
        visits.select("route_id", "stop_id").toDF("set_id", "item"), min_similarity
    )
    return pairs.toDF("route_id", "other_route_id", "n_shared", "similarity")
