"""Spark helpers for nearest-neighbour search: pairing queries with points and merging results."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.joins import get_shuffle_partitions
from kerbside.sources.scratch import materialize

MIN_TILE_QUERIES = 64
MAX_TILE_QUERIES = 65_536


def deduplicate_points(df: DataFrame, id_column: str, point: Column) -> DataFrame:
    """Return non-null ``id`` and ``point`` pairs, keeping the maximum point for duplicate ids."""
    points = df.select(F.col(id_column).cast("long").alias("id"), point.alias("point"))
    return points.dropna().groupBy("id").agg(F.max("point").alias("point"))


def prune_candidates(points: DataFrame, k: int) -> DataFrame:
    """Drop duplicate points that cannot be among any query's ``k`` nearest neighbours.

    Ties are broken by the lower id, so only the first ``k + 1`` identical points can qualify, one
    of which may be the query itself. Spark applies this limit before the shuffle, regardless of
    the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    return (
        points.withColumn("copy", row_number)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def search_in_tiles(
    points: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    points_per_tile: int,
) -> DataFrame:
    """Run ``search_fn(points, queries)`` so each query is compared to every point in its ``block``.

    Both DataFrames must be materialized. A block's points are split into parts of about
    ``points_per_tile``, and its queries into the largest batches that still keep every partition
    busy. A tile pairs one part with one batch, so its memory use is bounded regardless of block
    size.
    """
    part_counts_df = points.groupBy("block").agg(
        F.ceil(F.count("*") / points_per_tile).alias("parts")
    )
    grid_df = materialize(
        part_counts_df.join(queries.groupBy("block").count(), "block")
    )
    n_query_part_pairs = (
        grid_df.agg(F.sum(F.col("parts") * F.col("count"))).first()[0] or 0
    )
    n_partitions = get_shuffle_partitions(points)
    batch_size = min(
        max(n_query_part_pairs // n_partitions + 1, MIN_TILE_QUERIES), MAX_TILE_QUERIES
    )
    grid_shape = {"part": F.col("parts"), "batch": F.ceil(F.col("count") / batch_size)}

    def group_by_tile(df: DataFrame, hash_axis: str, replicate_axis: str):
        return (
            df.join(grid_df, "block")
            .withColumn(hash_axis, F.pmod(F.xxhash64("id"), grid_shape[hash_axis]))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), grid_shape[replicate_axis] - 1)),
            )
            .drop("parts", "count")
            .repartition(n_partitions, "block", "part", "batch")
            .groupBy("block", "part", "batch")
        )

    tiles = group_by_tile(points, "part", "batch").cogroup(
        group_by_tile(queries, "batch", "part")
    )
    return tiles.applyInArrow(lambda left, right: search_fn(left, right), schema)


def rank_top_k(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows per ``query_id`` with a 1-based ``rank``; lower ids win ties."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order_by, "id"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
