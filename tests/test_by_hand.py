"""Edge-case tests for the reports, using small synthetic feeds with hand-computed results."""

import math
from datetime import date

import pytest

from kerbside.cli import discover_queries
from kerbside.coverage import distribution, ranking
from kerbside.operators.joins import create_literal_df
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.feeds import HUB_STOP_ID, format_time, write_feed

# Metres per thousandth of a degree of latitude.
STEP_M = 6_371_000 * math.radians(0.001)
AUGUST, WEDNESDAY, THURSDAY, SATURDAY = (date(2026, 8, day) for day in (1, 5, 6, 8))


def stops(**offsets: float) -> list[tuple]:
    """Build stop rows on one meridian, offset north of latitude 40 in thousandths of a degree.

    Each stop's ID is also used as its name and town.
    """
    return [
        (stop, stop, f"{40 + n / 1000:.6f}", "1", stop) for stop, n in offsets.items()
    ]


def trips(shape_id: str = "", **services: str) -> list[tuple]:
    return [
        (trip, "r", service, "", "", shape_id) for trip, service in services.items()
    ]


def feed(trip_specs: dict[str, str], **tables: list[tuple]) -> dict[str, list[tuple]]:
    """Build a Wednesday-only feed from trips given as ``stop@arrival/departure`` in seconds.

    A single time is used for both arrival and departure. The first letter of a trip ID is its
    route ID, and ``hub`` is replaced with ``HUB_STOP_ID``.
    """
    stop_times = []
    for trip, spec in trip_specs.items():
        for index, stop_spec in enumerate(spec.split()):
            stop, _, times = stop_spec.partition("@")
            time_pair = [
                time and format_time(int(time)) for time in (times.split("/") * 2)[:2]
            ]
            stop_times.append(
                (trip, stop.replace("hub", HUB_STOP_ID), *time_pair, str(index * index))
            )
    return {
        "routes": [
            (route, "AG0", "", "", "3", "", "")
            for route in {trip[0] for trip in trip_specs}
        ],
        "trips": [(trip, trip[0], "WED", "", "0", "") for trip in trip_specs],
        "calendar": [("WED", *"0010000", "20260805", "20260805")],
        "stop_times": stop_times,
    } | tables


def make_mart_df(spark, *frequencies: float | None):
    return create_literal_df(spark, zip(frequencies), "buses_por_hora double")


@pytest.mark.parametrize(
    ("frequencies", "bins"),
    [
        (
            (1.0, 1.29, 1.3, 4.0, 4.0),
            [(1, 1.0, 1.1, 1), (2, 1.2, 1.3, 1), (3, 1.3, 1.4, 1), (4, 3.9, 4.0, 2)],
        ),
        ((1.0, 101.0, None), [(1, 0.0, 5.0, 1), (2, 95.0, 100.0, 1)]),
        ((2.5, 2.5), [(1, 2.5, 2.5, 2)]),
        ((None,), []),
    ],
)
def test_histogram_bins_exclude_upper_bound_except_for_max_value(
    spark, frequencies, bins
):
    assert_same_rows(
        distribution.frequency_histogram(make_mart_df(spark, *frequencies)), bins
    )


def test_clipping_uses_unrounded_percentile_and_preserves_nulls(spark):
    clipped_df = distribution.clip_frequencies(make_mart_df(spark, 1.0, 1.25, None))
    assert_same_rows(clipped_df, [(1.0,), (1.2475,), (None,)])


def test_ranking_breaks_ties_by_id_then_name_with_nulls_last(spark):
    expected = [
        ("z", "", 1.0),
        ("10", "b", 2.0),
        ("10", None, 2.0),
        ("9", "a", 2.0),
        ("0", "", None),
    ]
    schema = """stop_id string, stop_name string, buses_por_hora double, day_type string,
        total_pasadas long, horas_con_servicio long"""
    rows = [(*row, "laborable", 1, 1) for row in [("1", "", None), *reversed(expected)]]
    worst_df = ranking.worst_stops(create_literal_df(spark, rows, schema), 5)
    actual = to_sorted_tuples(
        worst_df, "place", "stop_id", "stop_name", "buses_por_hora"
    )
    assert actual == [(rank, *row) for rank, row in enumerate(expected, 1)]
