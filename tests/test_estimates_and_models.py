"""Tests for approximate queries and models, checked against error bounds or held-out accuracy."""

import math
import random
import zlib
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from kerbside.learning import queries
from kerbside.learning.anomalies import score_anomalies
from kerbside.learning.run_times import RunTimeModel
from kerbside.operators.joins import create_literal_df
from tests.support.archives import make_feed_archive, delivery, write_deliveries
from tests.support.compare import assert_same_rows, defined, to_sorted_tuples
from tests.support.feeds import format_time, make_small_feed, write_feed


def parametrize_query(name: str):
    return pytest.mark.parametrize("query", [name])


@parametrize_query("approx_frequency_percentiles")
def test_approx_percentiles_are_within_rank_error_bound(query, result, folder):
    groups = defaultdict(list)
    columns = ("agency_id", "day_type", "buses_por_hora")
    for agency, day_type, value in to_sorted_tuples(
        defined("all_agency_frequency", folder), *columns
    ):
        groups[agency, day_type].append(value)
        groups["*", "*"].append(value)
    expected_keys = [
        (*key, pct, len(groups[key])) for key in groups for pct in (50, 75, 90, 95, 99)
    ]
    assert_same_rows(result.drop_columns("estimate"), expected_keys)
    for agency, day_type, pct, n, estimate in to_sorted_tuples(result):
        values = np.array(groups[agency, day_type])
        assert estimate in values
        assert (values < estimate).sum() <= (pct / 100 + 0.005) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.005) * n - 1


@parametrize_query("approx_network_activity")
def test_approx_distinct_counts_are_within_tolerance(query, result, folder):
    exact_counts = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(defined("exact_network_activity", folder))
    }
    assert len(result) == len(exact_counts)
    for row in to_sorted_tuples(result):
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


@parametrize_query("weekend_service_model")
def test_weekend_predictions_match_least_squares_fit(query, result, folder):
    measures = {
        row[:2]: row[2:] for row in to_sorted_tuples(defined("stop_measures", folder))
    }
    stops = [stop for stop, day_type in measures if day_type == "laborable"]
    weekday = np.array([measures[stop, "laborable"][:2] for stop in stops]).reshape(
        -1, 2
    )
    weekend = np.array(
        [measures.get((stop, "fin_de_semana"), [0])[0] for stop in stops]
    )
    design_matrix = np.column_stack(
        [np.ones(len(stops)), np.log1p(weekday[:, 0]), weekday[:, 1]]
    )
    expected = np.expm1(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log1p(weekend))[0]
    )
    ratio = (1 + weekend) / (1 + expected)
    columns = (weekend, expected, ratio, ratio < 0.5)
    assert_same_rows(result, zip(stops, *(column.tolist() for column in columns)))


def best_k_means_cost(points: np.ndarray, k: int) -> float:
    costs = []
    unique_points = np.unique(points, axis=0)
    for seed in range(10):
        centroids = np.random.default_rng(seed).permutation(unique_points)[:k]
        for _ in range(100):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@parametrize_query("stop_profile_clusters")
def test_clustering_cost_is_close_to_k_means_with_restarts(query, result, folder):
    visits = defined("stop_visits", folder).to_pandas()
    visits = visits[(visits.day_type == "laborable") & visits.arrival_interval.notna()]
    counts = pd.crosstab(visits.stop_id, visits.arrival_interval // 3600 % 24)
    assert_same_rows(
        to_sorted_tuples(result, "stop_id", "n_visits"), counts.sum(axis=1).items()
    )
    if len(counts):
        actual = result.to_pandas().set_index("stop_id").loc[counts.index]
        profiles = counts.div(counts.sum(axis=1), axis=0)
        k = min(5, len(profiles.drop_duplicates()))
        assert set(actual.cluster_id) == set(range(k))
        centroids = profiles.groupby(actual.cluster_id).mean().to_numpy()
        distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(actual)), actual.cluster_id]
        assert actual.sq_distance.to_numpy() == pytest.approx(assigned_distances)
        assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
        assert (
            assigned_distances.sum()
            <= 1.3 * best_k_means_cost(profiles.to_numpy(), k) + 1e-12
        )


def test_each_profile_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    clusters_df = queries.stop_profile_clusters(
        spark, write_feed(tmp_path, make_small_feed())
    )
    assert to_sorted_tuples(clusters_df, "cluster_id", "sq_distance") == [
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
    ]


@parametrize_query("run_time_model")
def test_run_time_predictions_cover_exactly_the_held_out_legs(
    query, result, folder, dataset
):
    valid_stop_ids = set(defined("clean_stops", folder)["stop_id"].to_pylist())
    training, held_out = [], []
    for trip, sequence, from_stop, to_stop, run_s in to_sorted_tuples(
        defined("legs", folder)
    ):
        if (run_s or 0) > 0 and {from_stop, to_stop} <= valid_stop_ids:
            split = training if zlib.crc32(trip.encode()) % 5 else held_out
            split.append((trip, sequence, run_s))
    assert_same_rows(result.drop_columns("predicted_s"), held_out)
    actual = result["run_s"].to_numpy()
    predicted = result["predicted_s"].to_numpy()
    assert np.all(np.isfinite(predicted) & (predicted > 0))
    # Only check accuracy on the sf datasets: run times in the synthetic feeds are pure noise.
    if dataset.startswith("sf"):
        median = np.median([leg[2] for leg in training])
        error, baseline = (
            np.abs(np.log(estimate / actual)).mean() for estimate in (predicted, median)
        )
        assert error <= baseline / 2


def test_saved_model_predicts_unseen_stop_pairs(spark, tmp_path):
    schema = "from_stop_id string, to_stop_id string, departure_s int, distance_m double, run_s int"
    constant_speed_legs = [
        ("a", str(run_s), 30_000, 10.0 * run_s, run_s) for run_s in range(20, 300, 9)
    ]
    RunTimeModel.fit(spark.createDataFrame(constant_speed_legs, schema)).save(
        str(tmp_path)
    )
    unseen_df = create_literal_df(spark, [("x", "y", None, 1000.0, None)], schema)
    predicted = (
        RunTimeModel.load(spark, str(tmp_path)).predict(unseen_df).first().predicted_s
    )
    assert predicted == pytest.approx(100, rel=0.02)


def test_flags_run_time_outliers(spark, tmp_path):
    tables = make_small_feed() | {"stop_times": []}
    for trip, run_s in enumerate([600, 660, 540, 630, 6000, 600, 60, 570, 600]):
        for sequence, (stop, time) in enumerate(
            [("A", format_time(30_000)), ("B", format_time(30_000 + run_s))]
        ):
            tables["stop_times"].append((str(trip), stop, time, time, str(sequence)))
    outliers_df = queries.odd_run_times(spark, write_feed(tmp_path, tables))
    assert_same_rows(outliers_df.select("trip_id", "ratio"), [("4", 10.0), ("6", 0.1)])


def test_flags_stop_pair_with_wrong_run_time_on_every_trip(spark, tmp_path):
    offsets = [0, 1, 3, 6, 8, 12, 17, 20]
    stops = [
        (f"S{n}", "", f"40.{offset:02}", "1", "") for n, offset in enumerate(offsets)
    ]
    times = [
        format_time(30_000 + 100 * offset + 3800 * (offset >= 8)) for offset in offsets
    ]
    stop_times = [
        (f"T{t}", f"S{n}", time, time, str(n))
        for t in range(6)
        for n, time in enumerate(times)
    ]
    outliers_df = queries.odd_run_times(
        spark, write_feed(tmp_path, {"stops": stops, "stop_times": stop_times})
    )
    actual = [
        (from_stop, round(ratio))
        for from_stop, ratio in to_sorted_tuples(outliers_df, "from_stop_id", "ratio")
    ]
    assert actual == [("S3", 20)] * 6


def test_flags_injected_faults_but_not_normal_variation(spark, tmp_path):
    rng = random.Random(3)
    stops = [(f"S{n}", "", "46.1", f"1.{n}", "") for n in range(40)]
    faults = {
        "cut off": lambda t: {
            "stop_times": t["stop_times"][: len(t["stop_times"]) // 2]
        },
        "last tenth cut off": lambda t: {"stop_times": t["stop_times"][:-30]},
        "three in ten trips lost": lambda t: {
            "trips": t["trips"][:35],
            "stop_times": t["stop_times"][: 35 * 6],
        },
        "header only": lambda t: {"trips": []},
        "written twice": lambda t: {"stop_times": t["stop_times"] * 2},
        "no coordinates": lambda t: {
            "stops": [(stop[0], "", "", "", "") for stop in stops]
        },
        "other ids": lambda t: {
            "stops": [("x" + stop[0], *stop[1:]) for stop in stops]
        },
        "no seconds": lambda t: {
            "stop_times": [
                (*visit[:2], "8:00", "8:00", visit[4]) for visit in t["stop_times"]
            ]
        },
    }
    deliveries = []
    for feed in [*faults, "steady", "seasonal"]:
        for day in range(1, 10):
            n_trips = (
                [30, 40, 55, 30, 60, 28, 62, 25, 60][day - 1]
                if feed == "seasonal"
                else 50
            )
            trips = [f"T{n}" for n in range(n_trips + rng.randrange(4))]
            visits = [
                (trip, rng.choice(stops)[0], n) for trip in trips for n in range(6)
            ]
            tables = {
                "stops": stops,
                "trips": [(trip, "R1", "WK", "", "0", "") for trip in trips],
                "stop_times": [
                    (*ids, format_time(n), format_time(n), str(n)) for *ids, n in visits
                ],
            }
            if day == 6 and feed in faults:
                tables |= faults[feed](tables)
            deliveries.append(
                delivery(
                    len(deliveries),
                    f"2026-08-0{day}",
                    make_feed_archive(**tables),
                    feed,
                )
            )
    scores_df = queries.snapshot_anomaly_scores(
        spark, write_deliveries(tmp_path, deliveries)
    )
    flagged_df = scores_df.where("is_anomalous").select("feed_id", "dt")
    assert_same_rows(flagged_df, [(feed, date(2026, 8, 6)) for feed in faults])


def test_anomaly_baseline_uses_full_history_and_adapts_to_level_shift(spark):
    start_date = date(2026, 1, 1)
    sizes = {
        "large": [100_000] * 40 + [97_000] * 10,
        "tiny": [10] * 40 + [8] * 10,
        "once lively": [1000, 1400] * 15 + [1000] * 19 + [1400],
    }
    rows = [
        (feed, start_date + timedelta(day), "visits", float(size), size**0.5)
        for feed, history in sizes.items()
        for day, size in enumerate(history)
    ]
    rows += [
        (f"steady {n}", *row[1:3], 500.0, 22.0) for row in rows[:50] for n in range(3)
    ]
    schema = "feed_id string, dt date, signal string, value double, noise double"
    scores_df = score_anomalies(spark.createDataFrame(rows, schema), threshold=5.0)
    flagged_df = scores_df.where("is_anomalous").select("feed_id", "n_earlier")
    assert_same_rows(flagged_df, [("large", 40), ("large", 41)])


def test_new_feed_scores_zero_on_first_snapshot_and_can_be_flagged_on_second(spark):
    sizes = {"steady": {1: 500, 2: 500, 3: 500, 4: 500}, "late": {3: 400, 4: 100}}
    rows = [
        (feed, date(2026, 1, day), "visits", float(size), size**0.5)
        for feed, history in sizes.items()
        for day, size in history.items()
    ]
    schema = "feed_id string, dt date, signal string, value double, noise double"
    scores_df = score_anomalies(spark.createDataFrame(rows, schema), threshold=5.0)
    first, second = scores_df.where("feed_id = 'late'").orderBy("dt").collect()
    assert (first.score, first.is_anomalous, second.is_anomalous) == (0.0, False, True)
