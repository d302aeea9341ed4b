"""Tests that rows per task stay bounded however many feeds a daily run builds and validates."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.operators import joins
from tests.support.archives import make_feed_archive, delivery, write_deliveries

TASK_ROWS = 40
# Synthetic feeds that all share the same IDs.
DELIVERIES = [
    delivery(n, "2026-08-01", make_feed_archive(), f"F{n}") for n in range(80)
]


@pytest.fixture(autouse=True)
def few_rows_are_many(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "TASK_ROWS", TASK_ROWS)


def get_partition_sizes(df) -> list[int]:
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("n_keys", [200, 800])
def test_join_partition_size_stays_bounded_as_input_grows(spark, n_keys):
    df = spark.range(3 * n_keys).select((F.col("id") % n_keys).alias("id"))
    df, lookup_df = joins.prepare_join_sides(df, spark.range(n_keys), ["id"])
    partition_sizes = get_partition_sizes(df.join(lookup_df, "id"))
    assert sum(partition_sizes) == 3 * n_keys and max(partition_sizes) <= 2 * TASK_ROWS


def test_small_lookup_skips_repartitioning(spark):
    df, lookup_df = spark.range(1000), spark.range(10)
    assert joins.prepare_join_sides(df, lookup_df, ["id"]) == (df, lookup_df)


def test_skewed_join_key_is_left_to_spark_skew_handling(spark):
    skewed_df = spark.range(1000).select(F.least("id", F.lit(99)).alias("id"))
    df, lookup_df = joins.prepare_join_sides(skewed_df, spark.range(100), ["id"])
    assert df is skewed_df and df.join(lookup_df, "id").count() == 1000


def test_large_lookup_join_handles_empty_input(spark):
    df, lookup_df = joins.prepare_join_sides(spark.range(0), spark.range(100), ["id"])
    assert df.join(lookup_df, "id").isEmpty()
