"""Performance tests for large and skewed input: query plans and hot-key handling."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbside.cli import discover_queries
from kerbside.gtfs import MODEL_COLUMNS
from kerbside.ingest.snapshots import resolve_snapshots
from kerbside.operators import graph, joins
from kerbside.sources import zip_tasks
from kerbside.sources.archives import read_csv_records
from kerbside.sources.feed import read_feed
from kerbside.sources.scratch import materialize
from kerbside.timetable import cleaning
from kerbside.timetable.cleaning import clean_visits
from kerbside.warehouse.frequency import build_agency_mart
from tests.support.archives import (
    delivery,
    make_deliveries_df,
    make_archive_members,
    make_zip,
)
from tests.support.compare import assert_same_rows
from tests.support.feeds import make_small_feed, write_feed

QUERIES = discover_queries()

# Lower Spark's thresholds so that small test data gets the same plans as cluster-scale data.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_stop_times_to_trips_join_splits_skewed_partition(spark, tmp_path, settings):
    settings(NO_BROADCAST_CONF | TINY_PARTITIONS_CONF)
    stop_times = spark.range(200_000).selectExpr(
        *("'T1' AS trip_id", "'A' AS stop_id", "string(id) AS stop_sequence"),
        *("concat(id, ':00:00') AS arrival_time", "arrival_time AS departure_time"),
    )
    feed = read_feed(spark, write_feed(tmp_path, make_small_feed()))
    mart = build_agency_mart(feed.replacing(stop_times=materialize(stop_times)), "AG0")
    assert [row.horas_con_servicio for row in mart.collect()] == [200_000]
    assert "skew=true" in get_executed_plan(mart)


def test_skew_join_with_aggregated_table_requires_preparation(spark, settings):
    settings(NO_BROADCAST_CONF | TINY_PARTITIONS_CONF)
    skewed_df = materialize(
        spark.range(200_000).withColumn("key", F.least("id", F.lit(50)))
    )
    counts = skewed_df.groupBy("key").count()
    for lookup, expect_skew_join in (
        (counts, False),
        (joins.prepare_for_skew_join(counts), True),
    ):
        total = skewed_df.join(lookup, "key").agg(F.sum(F.col("id") * F.col("count")))
        total.collect()
        assert ("skew=true" in get_executed_plan(total)) == expect_skew_join


def test_mart_scans_stop_times_once_without_lineage_columns(spark, folder_of, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        build_agency_mart(read_feed(spark, folder_of("hostile")), "AG0")
    )
    scans = [
        schema
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        if "trip_id" in schema
    ]
    assert tuple(re.findall(r"(\w+):", scans[0])) == MODEL_COLUMNS["stop_times"]
    assert len(scans) == 2 and "Python" not in plan


def test_prepartitioned_table_salts_hot_key_and_is_not_reshuffled(spark, settings):
    settings(NO_BROADCAST_CONF)
    edges = materialize(
        spark.range(30_000).selectExpr("greatest(id, 10000) AS node", "id")
    )
    with joins.laid_out(edges, ["node"]) as join_edges:
        joined = join_edges(spark.range(10_000, 10_002).toDF("node"))
        joined = joined.withColumn("task", F.spark_partition_id())
        task_sizes = Counter(row.task for row in joined.collect())
        plan = get_executed_plan(joined)
    assert task_sizes.total() == 10_002 and max(task_sizes.values()) < 5_000
    plan_above_cache = plan.partition("InMemoryRelation")[0]
    assert (
        len(re.findall(r"Exchange hashpartitioning\(node#\w+, _tile", plan_above_cache))
        == 1
    )


@pytest.mark.parametrize(
    ("name", "evidence"),
    [
        ("stage_routes", r"PushedFilters: \[.*EqualTo\(agency_id,AG0\)"),
        ("worst_stops", r"WindowGroupLimit .*, 15, Partial"),
    ],
)
def test_filters_and_limits_are_pushed_down(spark, folder_of, name, evidence):
    assert re.search(
        evidence, get_executed_plan(QUERIES[name](spark, folder_of("hostile")))
    )


def test_snapshot_resolution_validates_each_archive_once_without_shuffle(
    spark, monkeypatch
):
    calls = spark.sparkContext.accumulator(0)
    inspect = zip_tasks.inspect
    monkeypatch.setattr(
        zip_tasks, "inspect", lambda payload: calls.add(1) or inspect(payload)
    )
    candidates = [
        delivery(n, "2026-08-01", make_zip(make_archive_members(make_small_feed())))
        for n in range(5)
    ]
    snapshots = resolve_snapshots(make_deliveries_df(spark, *candidates))
    assert [row.delivery_id for row in snapshots.collect()] == [0] and calls.value == 5
    assert not re.search("Sort|ShuffleQueryStage", get_executed_plan(snapshots))


def test_large_archive_records_are_distributed_across_partitions(spark):
    records = [
        f"{number},{random.Random(number).random()}" for number in range(120_000)
    ]
    large_zip = make_zip(
        make_archive_members(make_small_feed())
        | {"t.txt": "\n".join(["n,x", *records]).encode()}
    )
    records_df = read_csv_records(
        resolve_snapshots(
            make_deliveries_df(spark, delivery(1, "2026-08-01", large_zip))
        ),
        named=["n"],
    )
    by_partition = records_df.dropna(subset="n").groupBy(F.spark_partition_id())
    sizes = [row[1] for row in by_partition.agg(F.count_distinct("n")).collect()]
    assert sum(sizes) == len(records) and max(sizes) < len(records) / 2


def test_shortest_paths_sizes_partition_count_to_edges(spark, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "200"})
    edges = materialize(
        spark.range(3).selectExpr("id AS source", "id + 1 AS target", "5 AS cost")
    )
    partition_counts = []
    original_unpersist = type(edges).unpersist

    def spy_unpersist(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_unpersist(df)

    monkeypatch.setattr(type(edges), "unpersist", spy_unpersist)
    paths = graph.shortest_paths(
        edges, spark.range(1).selectExpr("id AS origin", "id AS node")
    )
    assert_same_rows(paths, [(0, node, 5 * node, node) for node in range(4)])
    assert partition_counts == [spark.sparkContext.defaultParallelism]


def test_departure_time_equal_to_arrival_time_is_not_reparsed(
    spark, tmp_path, monkeypatch
):
    stop_times = read_feed(spark, write_feed(tmp_path, make_small_feed()))["stop_times"]
    original_parse = cleaning.parse_valid_time

    def parse_once(name):
        is_redundant = F.lit(name == "departure_time") & F.expr(
            "departure_time = arrival_time"
        )
        return F.when(is_redundant, F.raise_error("Parsed twice")).otherwise(
            original_parse(name)
        )

    monkeypatch.setattr(cleaning, "parse_valid_time", parse_once)
    visits = clean_visits(stop_times).rows.filter("trip_id = 'T1'")
    assert_same_rows(
        visits, [("T1", 1, "A", 28800, 28800), ("T1", 2, "B", 30000, 30060)]
    )
