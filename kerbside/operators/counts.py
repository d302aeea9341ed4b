"""Row counts for multiple tables in a single job."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import sum_or_zero
from kerbside.operators.joins import union_all

# A task keeps two copies of each distinct row in memory, and a raw record takes about 500 bytes.
DISTINCT_ROWS_PER_TASK = 250_000


def count_rows(
    tables: Mapping[str, DataFrame],
    label_col: str,
    *extra_aggs: Column,
    by: Sequence[str] = (),
    most_rows: int = 0,
) -> DataFrame:
    """Return one row per table, including empty tables, with ``n_rows`` and ``n_distinct_rows``.

    Rows are compared with exact, null-safe equality. ``extra_aggs`` are evaluated over the
    deduplicated rows. If ``by`` is given, return one row per group in each table instead.

    Spark sizes partitions by compressed bytes. Pass ``most_rows``, the approximate row count of the
    largest table, to size them by row count instead.
    """
    return union_all(
        _repartition_by_all_columns(df, most_rows)
        .groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*by)
        .agg(
            F.lit(name).alias(label_col),
            sum_or_zero("_copies").alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            *extra_aggs,
        )
        for name, df in tables.items()
    )


def _repartition_by_all_columns(df: DataFrame, n_rows: int) -> DataFrame:
    if (n_partitions := math.ceil(n_rows / DISTINCT_ROWS_PER_TASK)) <= 1:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_partitions, n_cores), *df.columns)
