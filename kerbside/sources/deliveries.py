"""Readers for deliveries: raw GTFS archives fetched from their publishers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.values import blank_to_null
from kerbside.sources.files import MarkerFolder

DELIVERY_TABLE = "feed_archives"
DELIVERY_SCHEMA = (
    "delivery_id bigint, feed_id string, dt string, fetched_at timestamp, forced boolean, "
    "source_host string, payload binary"
)


def read_deliveries(spark: SparkSession, directory: str) -> DataFrame:
    """Read the delivery table in ``directory``, falling back to the ZIP files under it."""
    if not MarkerFolder(spark, directory).has(f"{DELIVERY_TABLE}.parquet"):
        return read_zip_folder(spark, directory)
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        f"{directory}/{DELIVERY_TABLE}.parquet"
    )


def read_zip_folder(
    spark: SparkSession, directory: str, default_feed_id: str = "default"
) -> DataFrame:
    """Read ZIP files laid out as ``[feed_id=<id>/]dt=<date>/<name>.zip`` as deliveries.

    Files outside a ``feed_id=`` partition use ``default_feed_id``. The modification time is used
    as ``fetched_at``, so overwriting a file creates a new delivery.
    """
    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    if files_df.isEmpty():
        raise FileNotFoundError(
            f"{directory} holds neither {DELIVERY_TABLE}.parquet nor ZIP files"
        )
    path_feed_id = blank_to_null(F.regexp_extract("path", r".*/feed_id=([^/]*)/", 1))
    return files_df.select(
        F.xxhash64("path", "modificationTime", "length").alias("delivery_id"),
        F.coalesce(path_feed_id, F.lit(default_feed_id)).alias("feed_id"),
        F.regexp_extract("path", r".*/dt=([^/]*)/", 1).alias("dt"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(False).alias("forced"),
        F.col("path").alias("source_host"),
        F.col("content").alias("payload"),
    )
