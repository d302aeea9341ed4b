"""Exact order statistics from counts per distinct value, so no task collects a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import sum_or_zero
from kerbside.operators.sequences import Sequences, sum_after, sum_before
from kerbside.sources.scratch import materialize


def add_cumulative_counts(counts: Sequences) -> DataFrame:
    """Given each value's frequency ``n``, add the cumulative counts ``below`` and ``above`` it."""
    return counts.scan(below=sum_before("n"), above=sum_after("n"))


def lower_median(value_col: str) -> Column:
    """Aggregate the output of ``add_cumulative_counts`` to the lower median of ``value_col``."""
    reaches_median = (F.col("n") > 0) & (F.col("below") + F.col("n") >= F.col("above"))
    return F.min(F.when(reaches_median, F.col(value_col)))


def compute_percentiles(
    df: DataFrame, value: Column, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the non-null count ``n`` and a column per percentile.

    Values must be integers. Column ``p90`` is 100 times the linearly interpolated 90th percentile.
    Scaling keeps the result an integer, so the caller decides how to round.
    """
    group_keys = ["everything", *by]
    values = df.select(F.lit(0).alias("everything"), *by, value.alias("value"))
    counts = materialize(
        values.groupBy(*group_keys, "value").agg(F.count("value").alias("n"))
    )
    ranked = add_cumulative_counts(Sequences.numbered(counts, group_keys, "value"))

    def percentile(percent: int) -> Column:
        # Ranks are scaled by 100. A value weighs 100 in its rank range, falling to 0 one rank away.
        target = f"(below + n + above - 1) * {percent}"
        distance = (
            f"greatest(100 * below - {target}, {target} - 100 * (below + n - 1), 0)"
        )
        return F.expr(f"sum(value * greatest(100 - {distance}, 0))")

    return ranked.groupBy(*by).agg(
        sum_or_zero("n").alias("n"),
        *(percentile(percent).alias(f"p{percent}") for percent in percents),
    )
