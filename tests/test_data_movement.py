"""Tests for the data that jobs broadcast, shuffle and materialize."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kerbside.cli import discover_queries
from kerbside.ingest.snapshots import resolve_snapshots
from kerbside.operators import joins
from kerbside.sources import archives
from kerbside.sources.feed import read_feed
from kerbside.warehouse.models import AgencyModels
from tests.support.archives import make_feed_archive, delivery, make_deliveries_df
from tests.support.compare import assert_same_rows, defined
from tests.support.feeds import make_small_feed, write_feed

QUERIES = discover_queries()


def plan_of(rows) -> str:
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[-1]
    )


def get_broadcast_keys(dfs) -> set[str]:
    join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", "".join(map(plan_of, dfs)))
    return set(re.findall(r"(\w+)#", " ".join(join_keys)))


def reads_visits(rows) -> bool:
    return any("stop_times.parquet" in path for path in rows.inputFiles())


@pytest.fixture
def steps_of(spark, tmp_path, monkeypatch):
    """Return a function that runs a query with the broadcast row limit set to zero.

    This simulates large tables. The function returns every DataFrame the query writes to Parquet,
    followed by the query result.
    """
    dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def run_query(name: str, tables: dict | None = None) -> list:
        dfs.append(
            QUERIES[name](spark, write_feed(tmp_path, tables or make_small_feed()))
        )
        return dfs

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    return run_query


def test_dated_frequency_does_not_broadcast_trips_or_months(steps_of, tmp_path):
    dfs = steps_of("dated_stop_frequency")
    assert not get_broadcast_keys(dfs)
    assert_same_rows(dfs[-1], defined("dated_stop_frequency", str(tmp_path)))


def test_duplicate_trips_are_compared_by_month_without_broadcast(steps_of, tmp_path):
    tables = make_small_feed()
    tables["trips"] += [("T0", "R1", "LATE", "", "0", "")]
    tables["calendar"] += [("LATE", *"0111111", "20260331", "20261231")]
    tables["stop_times"] += [
        ("T0", *stop_time[1:]) for stop_time in tables["stop_times"][:2]
    ]
    dfs = steps_of("duplicate_trips", tables)
    assert max(df.count() for df in dfs) < 100
    assert get_broadcast_keys(dfs) <= {"timetable"}
    assert dfs[-1].count() == 1
    assert_same_rows(dfs[-1], defined("duplicate_trips", str(tmp_path)))


def test_route_vehicle_km_does_not_broadcast_trips_or_shapes(steps_of, tmp_path):
    shapes = [("H1", "40.1", "-3.1", "1"), ("H1", "40.2", "-3.2", "2")]
    dfs = steps_of("route_vehicle_km", make_small_feed() | {"shapes": shapes})
    assert not get_broadcast_keys(dfs)
    assert_same_rows(dfs[-1], defined("route_vehicle_km", str(tmp_path)))


def test_staged_stops_do_not_rescan_stop_times(spark, tmp_path):
    models = AgencyModels(
        read_feed(spark, write_feed(tmp_path, make_small_feed())), "AG0"
    )
    assert not reads_visits(models["stg_stops"])
    assert_same_rows(models["stg_stops"], defined("stage_stops", str(tmp_path)))


def test_stop_visits_does_not_broadcast_trips(steps_of, tmp_path):
    dfs = steps_of("stop_visits")
    assert "trip_id" not in get_broadcast_keys(dfs)
    assert_same_rows(dfs[-1], defined("stop_visits", str(tmp_path)))


def test_trip_progress_check_shuffles_by_trip_once(steps_of, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        plan_of(steps_of("check_trip_progress")[-1]).count("hashpartitioning(trip_id")
        == 1
    )


def test_build_joins_only_malformed_stop_times_to_validate_cast(spark, tmp_path):
    tables = make_small_feed()
    # Add a non-numeric stop_sequence to a trip that is excluded from the fact table.
    tables["stop_times"] += [("T5", "A", "10:05:00", "10:05:00", "second")]
    feed_dir = write_feed(tmp_path, tables)
    malformed_df = AgencyModels(
        read_feed(spark, feed_dir), "AG0"
    ).with_malformed_sequence()
    assert_same_rows(malformed_df.select("trip_id", "stop_id"), [("T5", "A")])
    with pytest.raises(Exception, match="Cannot convert stop_sequence 'second'"):
        QUERIES["build_warehouse"](spark, feed_dir)


def test_export_joins_stop_times_once(steps_of):
    assert sum(map(reads_visits, steps_of("export_agency_feeds"))) == 1


def test_small_archives_are_extracted_across_multiple_tasks(spark, monkeypatch):
    payload = make_feed_archive()
    monkeypatch.setattr(archives, "TASK_ARCHIVE_BYTES", 4 * len(payload))
    deliveries_df = make_deliveries_df(
        spark, *(delivery(n, "2026-08-01", payload, f"F{n}") for n in range(40))
    )
    records_df = archives.read_csv_records(resolve_snapshots(deliveries_df).coalesce(1))
    feed_counts_df = records_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("feed_id")
    )
    feed_counts = [row[1] for row in feed_counts_df.collect()]
    assert sum(feed_counts) == 40 and max(feed_counts) <= 12


def test_large_archives_are_partitioned_by_byte_size(spark, monkeypatch):
    payload = make_feed_archive()
    monkeypatch.setattr(archives, "LARGE_ARCHIVE_BYTES", 0)
    monkeypatch.setattr(archives, "TASK_ARCHIVE_BYTES", 2 * len(payload))
    deliveries_df = make_deliveries_df(
        spark, *(delivery(n, "2026-08-01", payload, f"F{n}") for n in range(40))
    )
    records_df = archives.read_csv_records(resolve_snapshots(deliveries_df).coalesce(1))
    partition_sizes = [
        row[1] for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40 * records_df.filter("feed_id = 'F0'").count()
    assert max(partition_sizes) <= sum(partition_sizes) / 8
