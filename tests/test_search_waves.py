"""Tests that bound how much of the graph each shortest-path iteration processes."""

from pyspark.sql import functions as F

from kerbside.operators import graph, joins
from kerbside.sources.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.support.plain_network import dijkstra


def test_cycle_back_to_hub_does_not_revisit_its_neighbors(spark, monkeypatch):
    cycle_edges = [(node, (node + 1) % 11, 5) for node in range(11)]
    edges = cycle_edges + [(0, neighbor, 7) for neighbor in range(100, 700)]
    frontiers = []
    original_in_every = joins._SkewTiling.in_every

    def spy_in_every(tiling, frontier):
        frontiers.append(frontier)
        return original_in_every(tiling, frontier)

    monkeypatch.setattr(joins._SkewTiling, "in_every", spy_in_every)
    paths = graph.shortest_paths(
        materialize(
            spark.createDataFrame(edges, "source long, target long, cost long")
        ),
        spark.range(1).selectExpr("id AS origin", "id AS node"),
    )
    assert_same_rows(
        paths, [(0, node, *label) for node, label in dijkstra(edges, [0]).items()]
    )
    assert frontiers[-1].count() <= len(cycle_edges)


def test_hub_adjacency_lists_are_bounded_and_complete(spark):
    edges = materialize(
        spark.range(5_000).selectExpr("greatest(id, 4998) AS node", "id")
    )
    with joins.laid_out_in_lists(edges, "node", "edges") as join_edges:
        joined = join_edges(spark.range(4_998, 5_001).toDF("node"))
        sizes = joined.select("node", F.array_size("edges").alias("n"))
        assert sizes.agg(F.max("n")).first()[0] < 2 * joins.TILE_ROWS
        assert_same_rows(
            sizes.groupBy("node").sum("n"), [(4998, 4999), (4999, 1), (5000, None)]
        )
