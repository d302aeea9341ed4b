"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is quantised by rank into equal-weight cells. The cells are sorted by Hilbert index
and split into ranges of equal size. Fitting reads only the dimensions and sizes. The fitted layout
is a plain column expression, so the text is shuffled only once, on write.

Nulls map to a dimension's lowest cell. Rows within a cell are ordered by ``doc_id``, so a cell of
any size can be split; rows with the same cell and id share a shard and get consecutive slots.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from kerbside.llm.support.columns import bind_once, shift_left, shift_right
from kerbside.operators.running import add_prefix_sum
from kerbside.session import run_concurrently
from kerbside.sources.scratch import materialize

# Storage per document in addition to its text: the id.
RECORD_OVERHEAD_BYTES = 8


def stored_size(text: Column) -> Column:
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    )


@dataclass(frozen=True)
class Steps:
    """A monotonic step function that maps values to buckets.

    ``lows[i]`` is the inclusive lower bound of bucket ``parts[i]``. Values below the first bound
    map to 0.
    """

    lows: tuple
    parts: tuple[int, ...]
    value_type: DataType

    @classmethod
    def of_equal_weight(
        cls, df: DataFrame, value: Column, weight: Column, n_buckets: int
    ) -> "Steps":
        """Fit exact weighted quantile buckets, assigning each value by its weight's midpoint."""
        weights_df = materialize(
            df.groupBy(value.alias("value")).agg(F.sum(weight).alias("weight"))
        )
        total_weight = weights_df.agg(F.sum("weight")).first()[0] or 1
        quantile = (F.col("before") + F.col("weight") / 2) / total_weight
        bucket = F.least(F.floor(quantile * n_buckets), F.lit(n_buckets - 1))
        cumulative_df = add_prefix_sum(weights_df, "before", F.col("weight"), ["value"])
        steps = sorted(
            cumulative_df.groupBy(bucket.alias("part"))
            .agg(F.min("value"))
            .dropna()
            .collect()
        )
        lower_bounds = tuple(low for _, low in steps)
        buckets = tuple(bucket for bucket, _ in steps)
        return cls(lower_bounds, buckets, weights_df.schema["value"].dataType)

    def __call__(self, value: Column) -> Column:
        """Look up the value's bucket by binary search."""
        if not self.lows:
            return F.lit(0)
        literals = (
            F.struct(*map(F.lit, v)) if isinstance(v, Row) else F.lit(v)
            for v in self.lows
        )
        lower_bounds = F.array(*literals).cast(ArrayType(self.value_type))
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self.lows).bit_length()))]
        )

        def bisect_right(target: Column) -> Column:
            def advance(position: Column, stride: Column) -> Column:
                can_advance = (
                    F.try_element_at(lower_bounds, position + stride) <= target
                )
                return F.when(can_advance, position + stride).otherwise(position)

            return F.aggregate(strides, F.lit(0), advance)

        return F.expr(f"array{(0, *self.parts)}")[bind_once(value, bisect_right)]


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a cell whose coordinates are below ``2 ** bits``.

    Follows Hamilton, "Compact Hilbert Indices" (2006): starting from the most significant bit, the
    sub-cube containing the cell is transformed to the standard orientation, and its Gray code rank
    becomes the next digit of the index.
    """
    n = len(coordinates)
    if not (1 <= n <= 8 and 1 <= bits <= 16 and n * bits <= 62):
        raise ValueError(
            "Give 1 to 8 dimensions of 1 to 16 bits each, and 62 bits at most in all"
        )
    gray_codes = [rank ^ rank >> 1 for rank in range(1 << n)]
    ranks = [gray_codes.index(corner) for corner in range(1 << n)]
    entry_points = [gray_codes[(rank - 1) & ~1] if rank else 0 for rank in ranks]
    rotations = [
        ((odd := (rank - 1) | 1) ^ (odd + 1)).bit_length() if rank else 1
        for rank in ranks
    ]

    def rotate_left(corner: Column, n_bits: Column) -> Column:
        rotated = shift_left(corner, n_bits).bitwiseOR(shift_right(corner, n - n_bits))
        return rotated.bitwiseAND((1 << n) - 1)

    def make_state(index: Column, entry: Column, axis: Column) -> Column:
        return F.struct(index.alias("index"), entry.alias("entry"), axis.alias("axis"))

    def encode_cell(cell: Column) -> Column:
        def update_state(state: Column, bit: Column) -> Column:
            corner = sum(F.getbit(cell[axis], bit) * (1 << axis) for axis in range(n))
            oriented = rotate_left(
                corner.bitwiseXOR(state["entry"]), n - 1 - state["axis"]
            )
            return make_state(
                state["index"] * (1 << n) + F.lit(ranks)[oriented],
                state["entry"].bitwiseXOR(
                    rotate_left(F.lit(entry_points)[oriented], state["axis"] + 1)
                ),
                (state["axis"] + F.lit(rotations)[oriented]) % n,
            )

        initial_state = make_state(F.lit(0).cast("long"), F.lit(0), F.lit(0))
        return F.aggregate(
            F.sequence(F.lit(bits - 1), F.lit(0)), initial_state, update_state
        )["index"]

    return bind_once(F.array(*coordinates), encode_cell)


@dataclass(frozen=True)
class ShardLayout:
    """Fitted cell and shard boundaries, which also apply to rows not seen during fitting."""

    axes: Mapping[str, Steps]
    bits: int
    cuts: Steps

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add the ``curve_index`` and ``shard`` columns without a shuffle."""
        indexed_df = documents.withColumn(
            "curve_index", _curve_index(self.axes, self.bits)
        )
        return indexed_df.withColumn(
            "shard", self.cuts(_curve_sort_key(F.col("curve_index")))
        )


def fit_layout(
    documents: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> ShardLayout:
    """Fit a layout whose shards have approximately equal total ``weight``.

    ``weight`` defaults to the stored size; pass ``F.lit(1)`` to balance row counts. Each shard's
    weight differs from the mean by less than the largest document weight. Dimensions may have any
    orderable type. Only ``2 ** bits`` values per dimension and one per shard are collected to the
    driver.
    """
    weight = stored_size(F.col("text")) if weight is None else weight
    cell = F.struct(*dimensions).alias("cell")
    projected_df = materialize(documents.select("doc_id", cell, weight.alias("weight")))

    def fit_axis(name: str) -> Steps:
        return Steps.of_equal_weight(
            projected_df, F.col("cell")[name], F.lit(1), 1 << bits
        )

    axes = dict(
        zip(dimensions, run_concurrently(documents.sparkSession, fit_axis, dimensions))
    )
    sort_key = _curve_sort_key(_curve_index(axes, bits, prefix="cell."))
    return ShardLayout(
        axes,
        bits,
        Steps.of_equal_weight(projected_df, sort_key, F.col("weight"), n_shards),
    )


def assign_slots(sharded_df: DataFrame) -> DataFrame:
    """Add ``slot``, each row's zero-based position within its shard in curve order."""
    sort_columns = ["curve_index", "doc_id"]
    numbered_df = add_prefix_sum(
        materialize(sharded_df), "slot", F.lit(1), sort_columns, within=["shard"]
    )
    return numbered_df.withColumn("slot", F.col("slot").cast("long"))


def write_shards(documents: DataFrame, layout: ShardLayout, path: str) -> DataFrame:
    """Write the shards in curve order to a new directory and return the saved manifest.

    Rows are range-partitioned along the curve, so a large shard is written by several tasks, one
    file per task. The manifest lists each ``shard`` and ``file`` with its ``n_rows`` and the
    minimum (``low``) and maximum (``high``) of every dimension.
    """
    spark = documents.sparkSession
    sharded_df = layout.assign(documents)
    sort_columns = "shard", "curve_index", "doc_id"
    sorted_df = sharded_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.write.partitionBy("shard").parquet(f"{path}/data")
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{path}/data")
    low, high = (
        F.struct(*(agg(name).alias(name) for name in layout.axes))
        for agg in (F.min, F.max)
    )
    file_stats = F.count("*").alias("n_rows"), low.alias("low"), high.alias("high")
    file_name = written_df.metadataColumn("_metadata")["file_name"].alias("file")
    written_df.groupBy("shard", file_name).agg(*file_stats).write.parquet(
        f"{path}/manifest"
    )
    written_df.limit(0).write.parquet(f"{path}/columns")
    return spark.read.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within inclusive per-dimension ``bounds``, pruning files via the manifest."""
    manifest = spark.read.parquet(f"{path}/manifest")
    df = spark.read.parquet(f"{path}/columns")
    for name, (low, high) in bounds.items():
        manifest = manifest.filter(
            (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
        )
    matching_files = manifest.select("shard", "file").collect()
    if file_paths := [
        f"{path}/data/shard={shard}/{file}" for shard, file in matching_files
    ]:
        df = (
            spark.read.schema(df.schema)
            .option("basePath", f"{path}/data")
            .parquet(*file_paths)
        )
    for name, (low, high) in bounds.items():
        df = df.filter(F.col(name).between(low, high))
    return df


def _curve_index(axes: Mapping[str, Steps], bits: int, prefix: str = "") -> Column:
    return hilbert_index(
        [quantise(F.col(prefix + name)) for name, quantise in axes.items()], bits
    )


def _curve_sort_key(curve_index: Column) -> Column:
    return F.struct(curve_index.alias("curve_index"), "doc_id")
