"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.sources.scratch import materialize


def add_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the preceding rows of each row's group.

    ``df`` must be materialized. It is range-partitioned evenly, regardless of groups and ties.
    Each partition is summed locally and then offset by the preceding partitions, so no task has to
    process a whole group. Nulls sort first and form a group; ties are ordered arbitrarily.
    """
    keyed = df.select(
        F.struct("*").alias("row"),
        F.struct(F.lit(0), *within).alias("group"),
        F.struct(*order_by, F.monotonically_increasing_id()).alias("place"),
        value.alias("value"),
    )
    partitioned = materialize(
        keyed.repartitionByRange("group", "place").withColumn(
            "range", F.spark_partition_id()
        )
    )

    def sum_preceding(keys: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum("value").over(window)

    # At most one row per partition, as only its first group can start in an earlier partition.
    offsets = (
        partitioned.groupBy("group", "range")
        .agg(F.sum("value").alias("value"))
        .select("group", "range", sum_preceding(["group"], "range").alias("carried"))
        .dropna(subset="carried")
    )
    local_sums = partitioned.withColumn(
        "local", sum_preceding(["group", "range"], "place")
    )
    total = F.coalesce("carried", F.lit(0)) + F.coalesce("local", F.lit(0))
    input_cols = (
        F.col("row")[column].alias(column) for column in df.drop(name).columns
    )
    return local_sums.join(F.broadcast(offsets), ["group", "range"], "left").select(
        *input_cols, total.alias(name)
    )
