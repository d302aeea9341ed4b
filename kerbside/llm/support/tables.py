"""Readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.files import MarkerFolder

# Default Parquet row group size. A row group is the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file across cores."""
    df = read_table(spark, data_dir, name)
    path = MarkerFolder(spark, f"{data_dir}/{name}.parquet")
    if path.is_file() and path.n_bytes() <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
