"""Connected components, shortest paths and centrality on the stop-to-stop graph.

The graph is built from the cleaned visits and ignores service dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.graph import connected_components, page_rank, shortest_paths
from kerbside.operators.joins import prepare_for_skew_join
from kerbside.operators.sequences import Sequences
from kerbside.sources.scratch import materialize
from kerbside.timetable.trips import SEGMENT_KEY, approaches, legs, segment_times


def build_stop_graph(visits: Sequences) -> DataFrame:
    """Build edges weighted by leg count. Each trip's first stop gets a self-loop of weight 0."""
    edges = approaches(visits).groupBy(SEGMENT_KEY).agg(F.count("stop_sequence"))
    return edges.toDF("source", "target", "weight")


def components(visits: Sequences, hub_stop_id: str) -> DataFrame:
    """Return each stop's connected component, its size, and whether it contains the hub.

    A component is identified by its smallest stop ID.
    """
    stop_roots = materialize(
        connected_components(build_stop_graph(visits)).toDF("stop_id", "root")
    )
    component_stats = stop_roots.groupBy("root").agg(
        F.min("stop_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.bool_or(F.col("stop_id") == hub_stop_id).alias("has_hub"),
    )
    return stop_roots.join(prepare_for_skew_join(component_stats), "root").drop("root")


def compute_stop_importance(visits: Sequences) -> DataFrame:
    """Compute each stop's PageRank, weighted by bus traffic. Scores sum to 1."""
    return page_rank(build_stop_graph(visits)).toDF("stop_id", "score")


def compute_ride_time_to_hub(visits: Sequences, hub_stop_id: str) -> DataFrame:
    """Compute each stop's minimum sum of median run times to the hub, or null if unreachable."""
    segments = materialize(_median_segment_times(approaches(visits)))
    reversed_edges = segments.dropna().toDF("target", "source", "cost")
    stops = segments.select(F.col("to_stop_id").alias("stop_id")).distinct()
    hub = stops.filter(F.col("stop_id") == hub_stop_id).select("stop_id", "stop_id")
    paths = shortest_paths(reversed_edges, hub.toDF("origin", "node")).select(
        "node", "cost", "hops"
    )
    return stops.join(paths.toDF("stop_id", "ride_s", "n_links"), "stop_id", "left")


def compute_zone_travel_times(
    visits: Sequences, stops: DataFrame, max_ride_s: int
) -> DataFrame:
    """Compute the shortest ride time for each ordered pair of zones within ``max_ride_s``.

    Ride times are sums of median run times.
    """
    stop_zones = stops.select("zone_id", F.col("stop_id").alias("node")).dropna()
    edges = materialize(_median_segment_times(legs(visits)).dropna()).toDF(
        "source", "target", "cost"
    )
    return (
        shortest_paths(edges, stop_zones.toDF("origin", "node"), max_ride_s)
        .join(stop_zones, "node")
        .filter(F.col("origin") != F.col("zone_id"))
        .groupBy(
            F.col("origin").alias("from_zone_id"), F.col("zone_id").alias("to_zone_id")
        )
        .agg(F.min("cost").alias("ride_s"))
    )


def _median_segment_times(trip_legs: DataFrame) -> DataFrame:
    return segment_times(trip_legs).select(*SEGMENT_KEY, "median_run_s")
