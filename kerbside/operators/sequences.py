"""Skew-tolerant running aggregates over ordered groups, such as the visits of a trip.

A plain window sends a whole group to one task, so it is used only for groups known to be small.
Other groups are split into blocks of consecutive rows. Each block is scanned independently, the
per-block aggregates are scanned across the group, and the two are combined into the same result.
If there are only a few hot keys, only their groups use the block-wise plan.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.functions.values import ColumnOrName, column
from kerbside.sources.scratch import materialize

# Approximate raw row count at which a key is hot, and the size of the blocks it is split into.
BLOCK_ROWS = 4096
# Counts per distinct value are sparse relative to the value range, so their blocks are wider.
BLOCK_NUMBERS = 1 << 20

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLE_SIZE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows, excluding the current row.

    ``over`` computes it in a window, ``summarise`` reduces a block to one value, and ``combine``
    merges a row's result within its block with that of the other blocks (null if there are none).
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarise: Callable[[str, str], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value among the preceding rows."""
    return _nearest_non_null(value, "lag", F.max_by)


def next_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the first non-null value among the following rows."""
    return _nearest_non_null(value, "lead", F.min_by)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum a non-null integer column over the preceding rows."""

    def over(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(name).over(_preceding_rows_frame(window)), F.lit(0))

    def combine(local_sum: Column, offset: Column) -> Column:
        return local_sum + F.coalesce(offset, F.lit(0))

    return RunningAggregate(column(value), over, lambda name, _: F.sum(name), combine)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Sum a non-null integer column over the following rows."""
    prefix_sum = sum_before(value)

    def over(name: str, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            F.sum(name).over(full_frame) - prefix_sum.over(name, window) - F.col(name)
        )

    return replace(prefix_sum, over=over)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum value among the preceding rows."""
    return RunningAggregate(
        column(value),
        lambda name, window: F.max(name).over(_preceding_rows_frame(window)),
        lambda name, _: F.max(name),
        F.greatest,
    )


class Split(NamedTuple):
    """Rows split by whether their key is among the materialized hot keys in ``crowded_keys``."""

    crowded_keys: DataFrame
    ordinary: DataFrame
    crowded: DataFrame

    @classmethod
    def of(cls, df: DataFrame, hot_keys: DataFrame) -> "Split":
        subsets = (
            df.join(hot_keys, hot_keys.columns, how)
            for how in ("left_anti", "left_semi")
        )
        return cls(hot_keys, *(subset.select(df.columns) for subset in subsets))


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by non-null ``keys`` and ordered by a column that is unique within each group.

    ``block`` assigns rows to blocks and must be non-decreasing along ``order``. Omit it only when
    the group size is bounded, for instance by the number of seconds in a service day. With a
    ``split``, only the groups with hot keys are divided into blocks.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: str
    block: Column | None = None
    split: Split | None = None

    @classmethod
    def numbered(
        cls, df: DataFrame, keys: Sequence[str], order_col: str
    ) -> "Sequences":
        """Build sequences from materialized rows ordered by a non-negative integer column.

        Small order values imply small groups, which need no blocks. The check is answered from
        the Parquet statistics.
        """
        if df.filter(F.col(order_col) >= BLOCK_NUMBERS).isEmpty():
            return cls(df, keys, order_col)
        return cls(df, keys, order_col, F.floor(F.col(order_col) / BLOCK_NUMBERS))

    @classmethod
    def deduplicated(
        cls,
        df: DataFrame,
        key: str,
        order_col: str,
        tiebreakers: Sequence[str],
        hot_keys: DataFrame | None,
    ) -> "Sequences":
        """Deduplicate on ``key`` and ``order_col``, keeping the first row by ``tiebreakers``.

        Subsequent scans reuse the same shuffle and sort. Only the groups in ``hot_keys`` are
        deduplicated map-side first and split into blocks.
        """
        if hot_keys is None:
            flagged = df.withColumn(
                "_loses", is_superseded([key], order_col, tiebreakers)
            )
            return cls(
                flagged.filter(~F.col("_loses")).drop("_loses"), [key], order_col
            )
        split = Split.of(df, hot_keys)
        regular_df = cls.deduplicated(
            split.ordinary, key, order_col, tiebreakers, None
        ).rows
        hot_df = materialize(
            first_row_per_key(split.crowded, [key, order_col], tiebreakers)
        )
        block = F.floor(F.col(order_col) / BLOCK_ROWS)
        return cls(
            regular_df.union(hot_df),
            [key],
            order_col,
            block,
            Split(hot_keys, regular_df, hot_df),
        )

    def of(self, df: DataFrame) -> "Sequences":
        """Apply the same ordering to a subset of the rows, or to the rows with other columns."""
        split = self.split and Split.of(df, self.split.crowded_keys)
        return replace(self, rows=df, split=split)

    def changed(self, transform: Callable[["Sequences"], DataFrame]) -> "Sequences":
        """Apply a transformation that handles each group independently, keeping the ordering."""
        if self.split is None:
            return replace(self, rows=transform(self))
        regular_df = transform(Sequences(self.split.ordinary, self.keys, self.order))
        hot_df = transform(
            Sequences(self.split.crowded, self.keys, self.order, self.block)
        )
        split = Split(self.split.crowded_keys, regular_df, hot_df)
        return replace(self, rows=regular_df.unionByName(hot_df), split=split)

    def among(self, keys_df: DataFrame) -> "Sequences":
        """Filter to the groups whose keys appear in ``keys_df``."""
        return self.changed(
            lambda subset: subset.rows.join(keys_df, list(self.keys), "left_semi")
        )

    def stored(self) -> "Sequences":
        return self.changed(lambda subset: materialize(subset.rows))

    def scanned(self, **columns: RunningAggregate) -> "Sequences":
        """Like ``scan``, but return ``Sequences`` so that scans can be chained."""
        return self.changed(lambda subset: subset.scan(**columns))

    def scan(self, **columns: RunningAggregate) -> DataFrame:
        """Return the rows with a column added for each named running aggregate."""
        if self.split is not None:
            return self.scanned(**columns).rows
        df = self.rows.withColumns({name: agg.value for name, agg in columns.items()})
        if self.block is None:
            return _add_window_columns(df, self.keys, self.order, columns)
        block_keys = [*self.keys, "_block"]
        blocked = df.withColumn("_block", self.block)
        carry_aggs = {f"_carried_{name}": agg for name, agg in columns.items()}
        block_summaries = (
            blocked.groupBy(block_keys)
            .agg(*(agg.summarise(name, self.order) for name, agg in columns.items()))
            .toDF(*block_keys, *carry_aggs)
        )
        carry_df = (
            _add_window_columns(block_summaries, self.keys, "_block", carry_aggs)
            .withColumn("_blocks", F.count("*").over(Window.partitionBy(*self.keys)))
            .filter(F.col("_blocks") > 1)
        )
        combined_cols = {
            name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in columns.items()
        }
        return (
            _add_window_columns(blocked, block_keys, self.order, columns)
            .join(carry_df, block_keys, "left")
            .withColumns(combined_cols)
            .select(df.columns)
        )


def crowded_keys(
    df: DataFrame,
    key: str,
    filter_valid: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame | None:
    """Return the materialized hot keys (about ``BLOCK_ROWS`` valid rows or more), or ``None``.

    Counts are estimated from a sample and only used to choose between two exact plans. A key with
    five times that many rows is missed with a probability below 1 in 10**18.
    """
    sample = filter_valid(
        df.sample(fraction=min(_SAMPLE_SIZE / BLOCK_ROWS, 1.0), seed=0)
    )
    hot_keys = (
        sample.groupBy(key).count().filter(F.col("count") >= _SAMPLE_SIZE).select(key)
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def has_hot_key(df: DataFrame, key: str) -> bool:
    return crowded_keys(df.select(key), key) is not None


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Columns given by name sort ascending with nulls last.

    Spark shuffles only each task's first row per key, so this is safe for heavily skewed keys.
    """
    sort_cols = (
        F.asc_nulls_last(col) if isinstance(col, str) else col for col in order_by
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def is_superseded(
    keys: Sequence[ColumnOrName], order_col: str, tiebreakers: Sequence[str]
) -> Column:
    """Flag rows that duplicate a preferred row on ``keys`` and ``order_col``. Not for hot keys."""
    window = Window.partitionBy(*keys).orderBy(
        order_col, *map(F.asc_nulls_last, tiebreakers)
    )
    return F.lag(order_col).over(window).eqNullSafe(F.col(order_col))


def _add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumns(
        {name: agg.over(name, window) for name, agg in columns.items()}
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _nearest_non_null(
    value: ColumnOrName, offset_function: str, block_agg: Callable
) -> RunningAggregate:
    return RunningAggregate(
        column(value),
        lambda name, window: F.expr(f"{offset_function}({name}) IGNORE NULLS").over(
            window
        ),
        lambda name, order_col: block_agg(
            name, F.when(F.isnotnull(name), F.col(order_col))
        ),
        F.coalesce,
    )
