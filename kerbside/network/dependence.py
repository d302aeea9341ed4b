"""Find the stops and zones (towns) that depend on a single route to reach the hub.

Routes and stops form a bipartite graph, and withdrawing a route disconnects stops exactly when the
route is a cut vertex. All routes are evaluated at once using one spanning tree rooted at the hub
(based on Tarjan and Vishkin, 1985). Each non-tree edge closes a cycle, and cycles that share edges
form a biconnected component (block). Removing a route disconnects a child subtree unless the edge
to that subtree is in the same block as the edge from the route to its parent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.values import is_non_empty
from kerbside.operators.graph import connected_components, shortest_paths
from kerbside.operators.joins import create_literal_df, prepare_for_skew_join
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize

_ROUTE, _STOP = "r", "s"


def get_route_stops(feed: Feed) -> DataFrame:
    """Materialize and return the distinct stops of each route in the ``routes`` table."""
    valid_trips = feed["trips"].join(feed["routes"], "route_id", "left_semi")
    trips = materialize(valid_trips.select("route_id", "trip_id").distinct())
    stop_times = (
        feed["stop_times"].filter(is_non_empty("stop_id")).join(trips, "trip_id")
    )
    return materialize(stop_times.select("route_id", "stop_id").distinct())


def compute_withdrawal_impact(
    route_stops: DataFrame, stops: DataFrame, hub_stop_id: str
) -> DataFrame:
    """Count the stops and zones that withdrawing each route would disconnect from the hub.

    ``route_stops`` is the output of ``get_route_stops``.
    """
    route_node = _make_node_id(_ROUTE, "route_id")
    stop_node = _make_node_id(_STOP, "stop_id")
    edges = route_stops.select(route_node.alias("source"), stop_node.alias("target"))
    paths = _build_bfs_tree_paths(edges, _STOP + hub_stop_id)
    disconnected_stops = materialize(
        paths.select("node", F.explode("path").alias("branch"))
        .filter(F.col("node").startswith(_STOP))
        .join(_find_cut_subtrees(edges, paths), "branch")
        .select("node", "route_id")
    )
    stop_zones = stops.select(stop_node.alias("node"), "zone_id").dropna()
    connected_stop_counts = (
        stop_zones.join(paths, "node", "left_semi").groupBy("zone_id").count()
    )
    disconnected_zones = (
        disconnected_stops.join(stop_zones, "node")
        .groupBy("route_id", "zone_id")
        .count()
        .join(connected_stop_counts, ["zone_id", "count"])
    )
    result = route_stops.groupBy("route_id").agg(F.count("*").alias("n_stops"))
    for name, df in (
        ("n_stops_cut", disconnected_stops),
        ("n_zones_cut", disconnected_zones),
    ):
        counts = df.groupBy("route_id").agg(F.count("*").alias(name))
        result = result.join(counts, "route_id", "left")
    return result.fillna(0)


def _make_node_id(prefix: str, id_col: str) -> Column:
    return F.concat(F.lit(prefix), id_col)


def _build_bfs_tree_paths(edges: DataFrame, root: str) -> DataFrame:
    """Return each reachable ``node`` with its ``path``: itself and its ancestors in a BFS tree.

    Path length is proportional to the minimum number of rides to the hub. Paths are built by
    pointer jumping, which doubles their length on each iteration.
    """
    undirected = materialize(
        edges.union(edges.select("target", "source")).withColumn("cost", F.lit(1))
    )
    root_df = create_literal_df(
        edges.sparkSession, [(root, root)], "origin string, node string"
    )
    depths = shortest_paths(undirected, root_df).select("node", "hops")
    parent_edges = undirected.join(depths.toDF("source", "depth"), "source").join(
        depths.selectExpr("node AS target", "hops + 1 AS depth"), ["target", "depth"]
    )
    parents = parent_edges.groupBy("source").agg(F.array("source", F.min("target")))
    paths = materialize(
        parents.union(root_df.select("node", F.array("node"))).toDF("node", "path")
    )
    last_node = F.element_at("path", -1)
    while not (partial_paths := paths.filter(last_node != root)).isEmpty():
        suffixes = paths.select("node", F.slice("path", 2, F.size("path"))).toDF(
            "top", "onward"
        )
        extended = partial_paths.withColumn("top", last_node).join(suffixes, "top")
        paths = materialize(
            paths.filter(last_node == root).union(
                extended.select("node", F.concat("path", "onward"))
            )
        )
    return paths


def _find_cut_subtrees(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each stop (``branch``) whose subtree reaches the hub only via its parent ``route_id``.

    Each tree edge is identified by its child node.
    """
    edge_paths = edges.join(paths.toDF("source", "up"), "source")
    edge_paths = edge_paths.join(paths.toDF("target", "down"), "target")
    cycle = F.concat(F.array_except("up", "down"), F.array_except("down", "up"))
    cycles = edge_paths.select(cycle.alias("cycle")).filter(F.size("cycle") > 1)
    auxiliary_edges = (
        cycles.select(F.col("cycle")[0], F.explode("cycle"))
        .toDF("source", "target")
        .distinct()
    )
    blocks = materialize(connected_components(auxiliary_edges))
    return prepare_for_skew_join(
        paths.select(F.col("node").alias("branch"), F.get("path", 1).alias("parent"))
        .filter(F.col("parent").startswith(_ROUTE))
        .join(blocks.toDF("branch", "block"), "branch", "left")
        .join(blocks.toDF("parent", "parent_block"), "parent", "left")
        .filter(F.coalesce(F.col("block") != F.col("parent_block"), F.lit(True)))
        .select("branch", F.substr("parent", F.lit(len(_ROUTE) + 1)).alias("route_id"))
    )
