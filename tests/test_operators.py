"""Test the generic operators against brute-force results, including the skewed-key code paths."""

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.operators import graph, joins, sequences, similarity
from kerbside.operators.quantiles import compute_percentiles
from kerbside.operators.regression import predict_linear, fit_least_squares
from kerbside.operators.running import add_prefix_sum
from kerbside.operators.sequences import Sequences
from kerbside.sources.scratch import materialize
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.plain_network import dijkstra


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


@pytest.mark.parametrize("block_width", [None, 1, 16])
def test_scan_results_are_independent_of_block_width(table, dice, block_width):
    rows = [
        (
            key,
            position,
            dice.choice([None, None, None, dice.randrange(99)]),
            dice.randrange(5),
        )
        for key, size in {"long": 120, "short": 3, "": 1}.items()
        for position in sorted(dice.sample(range(-100, 200), size))
    ]
    block = None if block_width is None else F.floor(F.col("place") / block_width)
    df = table(rows, "key string, place int, v int, n int")
    actual_df = Sequences(df, ["key"], "place", block).scan(
        earlier=sequences.previous_non_null("v"),
        later=sequences.next_non_null("v"),
        highest=sequences.max_before("v"),
        below=sequences.sum_before("n"),
        above=sequences.sum_after("n"),
    )

    def compute_expected_row(index, row):
        frames = [
            [r for r in frame if r[0] == row[0]]
            for frame in (rows[:index], rows[index + 1 :])
        ]
        before, after = ([r[2] for r in frame if r[2] is not None] for frame in frames)
        sums = (sum(r[3] for r in frame) for frame in frames)
        return (
            *row,
            [None, *before][-1],
            [*after, None][0],
            max(before, default=None),
            *sums,
        )

    assert_same_rows(
        actual_df,
        [compute_expected_row(*indexed_row) for indexed_row in enumerate(rows)],
    )


def test_prefix_sum_carries_across_range_partitions_of_hot_key(table, dice, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (dice.choice(["hot", "hot", None, f"g{n % 9}"]), n, n % 7) for n in range(400)
    ]
    df = table(rows, "key string, n int, value int")
    actual_df = add_prefix_sum(df, "before", F.col("value"), ["n"], within=["key"])
    expected = [(n, sum(v for k, _, v in rows[:n] if k == key)) for key, n, _ in rows]
    assert_same_rows(actual_df.select("n", "before"), expected)


def test_sampling_detects_hot_key(spark):
    uniform_df = spark.range(60_000).select((F.col("id") % 3000).alias("key"))
    assert not sequences.has_hot_key(uniform_df, "key")
    assert sequences.has_hot_key(
        uniform_df.select(F.greatest("key", F.lit(999)).alias("key")), "key"
    )


@pytest.mark.parametrize("top", [5, 10**9])
def test_percentiles_are_exact(table, dice, top):
    values = sorted(dice.randrange(top) for _ in range(58))
    actual_df = compute_percentiles(
        table(zip([*values, None]), "v long"), F.col("v"), (0, 50, 99, 100)
    )

    def compute_exact_percentile(percent):
        low, fraction = divmod(Fraction(percent * 57, 100), 1)
        return 100 * (values[low] + (values[min(low + 1, 57)] - values[low]) * fraction)

    assert actual_df.first() == (58, *map(compute_exact_percentile, (0, 50, 99, 100)))


def test_tiled_join_distributes_key_skewed_on_both_sides(table, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    rows = [(max(i, 99), i) for i in range(130)]
    joined_df = joins.tiled_join(
        table(rows, "key int, a int"), table(rows, "key int, b int"), ["key"]
    )
    actual = to_sorted_tuples(joined_df.withColumn("task", F.spark_partition_id()))
    expected = [
        (left_key, a, b)
        for left_key, a in rows
        for right_key, b in rows
        if left_key == right_key
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert np.bincount([row[3] for row in actual]).max() < len(actual) / 2


@pytest.mark.parametrize("max_last_edges", [0, graph.MAX_LAST_EDGES])
def test_connected_components_handles_long_chains_across_partitions(
    table, dice, settings, monkeypatch, max_last_edges
):
    monkeypatch.setattr(graph, "MAX_LAST_EDGES", max_last_edges)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled_nodes = dice.sample(range(1000, 3000), 2000)
    edges = [
        *zip(range(900), range(1, 901)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (-1, -1),
    ]
    edges += [(5000, leaf) for leaf in range(5001, 6000)]
    actual_df = graph.connected_components(table(edges, "source int, target int"))
    components_df = (
        actual_df.groupBy("root").agg(F.min("node"), F.count("*")).drop("root")
    )
    assert_same_rows(components_df, [(-1, 1), (0, 901), (1000, 2000), (5000, 1000)])


def test_shortest_paths_handles_cheaper_multi_hop_paths_and_zero_cost_cycles(
    table, dice
):
    edges = [(node, node + 1, dice.randrange(2)) for node in range(14)] + [
        (0, 14, 30),
        (3, 1, 0),
    ]
    edges += [
        (dice.randrange(20), dice.randrange(20), dice.randrange(8, 30))
        for _ in range(25)
    ]
    start_nodes = {"a": [0], "b": [5, 17], "alone": [99]}
    actual_df = graph.shortest_paths(
        table(edges, "source int, target int, cost long"),
        table(
            [(origin, n) for origin in start_nodes for n in start_nodes[origin]],
            "origin string, node int",
        ),
        max_cost=35,
    )
    expected = [
        (origin, node, *label)
        for origin, nodes in start_nodes.items()
        for node, label in dijkstra(edges, nodes, 35).items()
    ]
    assert_same_rows(actual_df, expected)


def test_shortest_paths_bounds_materializations_on_long_chain(table, dice, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(graph, "JOBS_BEFORE_SHORTCUTS", 0)
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    chain = [0, *dice.sample(range(1, 400), 399)]
    edges = [
        (*pair[::direction], dice.randrange(9))
        for pair in pairwise(chain)
        for direction in (1, -1)
    ]
    actual_df = graph.shortest_paths(
        table(edges, "source int, target int, cost long"),
        table([(0, 0)], "origin int, node int"),
    )
    assert_same_rows(
        actual_df, [(0, node, *label) for node, label in dijkstra(edges, [0]).items()]
    )
    assert len(materialized_dfs) < 25


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    table, dice, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 5)
    monkeypatch.setattr(joins, "TILE_ROWS", 6)
    sets = [{0, *dice.sample(range(14), dice.randrange(9))} for _ in range(80)]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    actual_df = similarity.find_similar_sets(
        table(members * 2, "set_id int, item int"), threshold
    )
    all_pairs = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    ]
    assert_same_rows(actual_df, [pair for pair in all_pairs if pair[3] >= threshold])


def test_least_squares_handles_constant_and_collinear_features(table, dice):
    points = [(float(x), 3 * x + dice.random()) for x in range(30)]
    df = table(points, "x double, y double")
    features = {"x": F.col("x"), "twice": 2 * F.col("x") + 1, "constant": F.lit(0.1)}
    coefficients = np.polyfit(*zip(*points), 1)
    actual_df = df.select(
        "x", predict_linear(fit_least_squares(df, features, F.col("y")), features)
    )
    assert_same_rows(
        actual_df, [(x, float(np.polyval(coefficients, x))) for x, _ in points]
    )
