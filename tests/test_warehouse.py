"""Tests for the warehouse and its validation, using a feed with hand-computed expected results."""

import json

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from kerbside.cli import discover_queries
from kerbside.coverage import distribution, maps, ranking
from kerbside.session import run_concurrently
from kerbside.sources.feed import read_feed
from kerbside.warehouse.conversions import find_conversion_failures
from kerbside.warehouse.models import FACT_TABLE, MART_TABLE, AgencyModels
from kerbside.warehouse.store import MartEmptyError, MartUnreadableError, Warehouse
from tests.support.compare import assert_same_rows
from tests.support.feeds import make_small_feed, write_feed

EXPECTED_SMALL_MART = [
    ("A", "Hub", 40.1, -3.1, "laborable", 3, 2, 1.5, 5400, 30600),
    ("B", "Park", 40.2, -3.2, "laborable", 2, 1, 2.0, 30000, 32399),
    ("A", "Hub", 40.1, -3.1, "fin_de_semana", 2, 2, 1.0, 5400, 91800),
    ("C", "NA", 40.3, -3.3, "fin_de_semana", 1, 1, 1.0, 93000, 93000),
]

# Each case is a source table, one malformed in-scope row, and the model that must fail on it.
MALFORMED_CASES = [
    ("routes", ("R3", "AG0", "", "", "", "", ""), "stg_routes"),
    ("trips", ("T7", "R1", "WK", "", "3.0", ""), "stg_trips"),
    ("stop_times", ("T5", "A", None, None, "x"), "stg_stop_times"),
    ("stop_times", ("T1", "A", "08:30:00", "08:30", "3"), FACT_TABLE),
    ("stops", ("E", "Half blank", "", "46,2", ""), "stg_stops"),
    ("calendar", ("NONE", *"0000000", "20260230", None), "stg_calendar"),
]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    return read_feed(
        spark, write_feed(tmp_path_factory.mktemp("small"), make_small_feed())
    )


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture(scope="module")
def published(warehouse, feed):
    return warehouse.build(feed, "AG0")


def test_published_and_computed_marts_match_expected_rows(spark, published, feed):
    assert_same_rows(spark.sql(f"SELECT * FROM {MART_TABLE}"), EXPECTED_SMALL_MART)
    assert_same_rows(AgencyModels(feed, "AG0")[MART_TABLE], EXPECTED_SMALL_MART)


def test_dashboard_metrics(published):
    mart = published[MART_TABLE]
    percentiles = distribution.frequency_percentiles(mart)
    assert percentiles.first() == (4, 1.25, 1.62, 1.85, 1.92, 1.98, 2.0)
    assert distribution.service_threshold(mart).first() == (1.85, 0.5, 15.0, 75)
    weekend = ranking.filter_by_day_type(mart, "fin_de_semana")
    assert ranking.coverage_kpis(weekend).collect() == [
        ("fin_de_semana", 2, 1.0, 1.0, "A", "Hub")
    ]
    markers = maps.build_coverage_layer(mart.filter("stop_id != 'C'"), threshold=2.0)
    expected = [("#99ae2c", 250.0), ("#34c759", 60.0), ("#ff9500", 155.0)]
    assert_same_rows(markers.select("color", "marker_size"), expected)


@pytest.mark.parametrize(("table", "row", "model"), MALFORMED_CASES)
def test_malformed_in_scope_value_fails_build(
    spark, tmp_path, warehouse, published, table, row, model
):
    tables = make_small_feed()
    tables[table].append(row)
    tables["stops"][0] = ("A", "Renamed", "1", "1", "")
    malformed_feed = read_feed(spark, write_feed(tmp_path, tables))
    with pytest.raises(PySparkException, match="Cannot convert"):
        AgencyModels(malformed_feed, "AG0")[model].collect()
    with pytest.raises(PySparkException, match="Cannot convert"):
        warehouse.build(malformed_feed, "AG0")
    assert_same_rows(warehouse.read_mart(), EXPECTED_SMALL_MART)
    assert find_conversion_failures(malformed_feed, "AG0").count() == 1


@pytest.mark.parametrize(
    ("table", "row"),
    [
        ("routes", ("R1", "AG0", "", "", "bus", "", "")),
        ("trips", ("T1", "R1", "WK", "", "3.0", "")),
        ("stop_times", ("T1", "A", "08:30:00", "08:30", "3")),
        ("stop_times", ("T1", "A", None, None, "x")),
        ("stops", ("D", "Half blank", "", "46,2", "")),
        ("calendar", ("WK", *"0000000", "20260230", None)),
    ],
)
def test_all_mart_queries_reject_same_malformed_values(spark, tmp_path, table, row):
    folder = write_feed(
        tmp_path, make_small_feed() | {table: [*make_small_feed()[table], row]}
    )

    def assert_query_fails(name: str) -> None:
        with pytest.raises(PySparkException, match="Cannot convert"):
            discover_queries()[name](spark, folder).collect()

    query_names = "stop_frequency weekend_service_gap weekend_service_model stream_stop_frequency".split()
    run_concurrently(spark, assert_query_fails, query_names)


def test_times_of_inactive_trips_are_not_converted(spark, tmp_path):
    tables = make_small_feed()
    tables["stop_times"] += [("T5", "A", "", "", "2"), ("T6", "B", "late", "", "2")]
    feed = read_feed(spark, write_feed(tmp_path, tables))
    assert len(AgencyModels(feed, "AG0")[FACT_TABLE].collect()) == 10
    assert find_conversion_failures(feed, "AG0").isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_typed_column_filters_are_not_evaluated_on_other_agencies(
    feed, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    models = AgencyModels(feed, "AG0")
    cases = {
        "stg_trips": ("direction_id", 6),
        "stg_stop_times": ("stop_sequence", 10),
        "stg_stops": ("stop_lat", 4),
        "stg_calendar": ("start_date", 4),
        FACT_TABLE: ("arrival_interval", 10),
    }
    for model, (column, expected_count) in cases.items():
        assert models[model].filter(F.col(column).isNotNull()).count() == expected_count


def test_missing_column_fails_build(warehouse, feed):
    with pytest.raises(AnalysisException, match="shape_id"):
        warehouse.build(feed.replacing(trips=feed["trips"].drop("shape_id")), "AG0")


def test_empty_and_unreadable_marts_raise_distinct_errors(spark, tmp_path, feed):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(MartUnreadableError):
        warehouse.read_mart()
    schemas = {name: df.dtypes for name, df in warehouse.build(feed, "AG0").items()}
    rebuilt = warehouse.build(feed, "unknown")
    assert {name: df.dtypes for name, df in rebuilt.items()} == schemas
    with pytest.raises(MartEmptyError):
        warehouse.read_mart()
