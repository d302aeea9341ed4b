"""Join and union helpers that keep work evenly distributed when keys are skewed."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.sources.scratch import materialize

TILE_ROWS = 512
# A broadcast row with one or two IDs takes about 150 bytes, so this limit is about 40 MB.
MAX_BROADCAST_ROWS = 250_000
# A visit row takes about 300 bytes of task memory during sorts and aggregations.
TASK_ROWS = 500_000
_NUM_KEY_BUCKETS = 4096


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as the rows a report must always include."""
    fields = StructType.fromDDL(schema).fields
    structs = (
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Prepare a DataFrame that was just grouped by its leading columns for a join on them.

    Adaptive query execution (AQE) splits a skewed key on the other side only if both join inputs
    come directly from a shuffle; a join that reuses the aggregation's partitioning is never split.
    Wrapping the key in a no-op expression hides that partitioning from the planner. This costs one
    shuffle of the aggregated side, or nothing if that side is small enough to broadcast.
    """
    key = lookup.columns[0]
    return lookup.withColumn(key, F.greatest(key, key))


def hint_join_by_row_count(stored: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if a materialized DataFrame has too many rows to broadcast.

    Spark decides whether to broadcast based on file size. IDs and dates compress to a few bytes per
    row, so files under the threshold can hold millions of rows and exhaust driver memory.
    """
    return stored if stored.count() <= MAX_BROADCAST_ROWS else stored.hint("merge")


def repartition_by_row_count(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by key for a join or window over ``n_rows``, with about ``TASK_ROWS`` per task.

    Spark sizes partitions by compressed bytes, about a twentieth of the rows' in-memory size.
    """
    n_partitions = math.ceil(n_rows / TASK_ROWS)
    if n_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(n_partitions, key)


def prepare_join_sides(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prepare two materialized DataFrames for a join, using sort-merge if the lookup is large.

    In that case, both sides are repartitioned to at most about ``TASK_ROWS`` per task, regardless
    of compression. AQE neither coalesces nor splits explicit partitions, so partitioning is left
    to Spark if a single key would exceed that limit.
    """
    if (n_lookup_rows := lookup.count()) <= MAX_BROADCAST_ROWS:
        return rows, lookup
    bucket_counts = rows.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(_NUM_KEY_BUCKETS))
    ).count()
    n_rows, max_bucket_rows = (
        n or 0 for n in bucket_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if max_bucket_rows - n_rows / _NUM_KEY_BUCKETS <= TASK_ROWS:
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(math.ceil((n_rows + n_lookup_rows) / TASK_ROWS), n_cores)
        rows, lookup = (df.repartition(n_partitions, *keys) for df in (rows, lookup))
    return rows, lookup.hint("merge")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted inner join on keys that may be skewed on both sides.

    The work for a skewed key is the product of its row counts on the two sides, which AQE cannot
    detect from byte sizes. Its right rows are therefore salted into tiles of about ``TILE_ROWS``,
    and its left rows are replicated to every tile. Rows with other keys are not replicated.
    """
    tiling = _SkewTiling(right, keys)
    if tiling.counts is None:
        return left.join(right, tiling.keys)
    salted_sides = tiling.spread(tiling.in_every(left)), tiling.spread(
        tiling.in_one(right)
    )
    return salted_sides[0].join(salted_sides[1], tiling.keys).drop("_tile")


@contextmanager
def kept_by(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> Iterator[DataFrame]:
    """Partition, sort and persist rows so later joins and aggregations on the keys skip the shuffle.

    Rows are persisted to executor disks, and lost partitions are recomputed. Given an approximate
    ``n_rows``, partitions hold about ``TASK_ROWS``; otherwise the shuffle partition count is used.
    """
    n_partitions = get_shuffle_partitions(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if n_rows is not None:
        n_partitions = max(math.ceil(n_rows / TASK_ROWS), n_cores)
    rows = rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def laid_out(
    stored: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the frontier of an iterative search to a materialized DataFrame.

    The DataFrame is salted as in ``tiled_join`` and pre-partitioned with ``kept_by``, so each join
    shuffles only the frontier.
    """
    tiling = _SkewTiling(stored, keys)
    with kept_by(tiling.in_one(stored), tiling.keys, n_rows) as persisted:
        yield lambda frontier: tiling.in_every(frontier).join(
            persisted, tiling.keys
        ).drop("_tile")


@contextmanager
def laid_out_in_lists(
    stored: DataFrame, key: str, name: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``laid_out``, but collect each tile's distinct rows into the array column ``name``.

    Each iteration then scans one row per key and tile. The array is null for unmatched keys.
    """
    tiling = _SkewTiling(stored, [key])
    row_struct = F.struct(*stored.drop(key).columns)
    collected = (
        tiling.in_one(stored)
        .groupBy(tiling.keys)
        .agg(F.collect_set(row_struct).alias(name))
    )
    with kept_by(collected, tiling.keys, stored.count()) as persisted:
        yield lambda frontier: tiling.in_every(frontier).join(
            persisted, tiling.keys, "left"
        ).drop("_tile")


class _SkewTiling:
    """Salt skewed keys into tiles (salt buckets). If no key is skewed, ``_tile`` is not added."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        tile_counts = rows.groupBy(*keys).agg(
            F.ceil(F.count("*") / TILE_ROWS).alias("_tiles")
        )
        skewed_keys = materialize(tile_counts.filter(F.col("_tiles") > 1))
        self.counts = None if skewed_keys.isEmpty() else skewed_keys
        self.keys = list(keys) if self.counts is None else [*keys, "_tile"]

    def in_one(self, rows: DataFrame) -> DataFrame:
        return self._tiled(
            rows, lambda n_tiles: F.pmod(F.xxhash64(*rows.columns), n_tiles)
        )

    def in_every(self, rows: DataFrame) -> DataFrame:
        return self._tiled(
            rows, lambda n_tiles: F.explode(F.sequence(F.lit(0), n_tiles - 1))
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(get_shuffle_partitions(rows), *self.keys)

    def _tiled(self, rows: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if self.counts is None:
            return rows
        with_tile_counts = rows.join(self.counts, self.keys[:-1], "left")
        return with_tile_counts.withColumn(
            "_tile", salt_fn(F.coalesce("_tiles", F.lit(1)))
        ).drop("_tiles")
