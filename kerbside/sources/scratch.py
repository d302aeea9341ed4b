"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.session import run_concurrently


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/kerbside-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once, write them to Parquet and return a scan of the result.

    This truncates lineage, enables column pruning and filter pushdown for each reader, and gives
    joins accurate size statistics. Spark then broadcasts the result only if it is under the session's
    threshold, and otherwise shuffles two plain scans, whose skewed partitions AQE can split.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.partitionBy(*partition_by).parquet(path)
    return read_parquet_with_schema(spark, path, rows.schema)


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet directory with the types and column order of ``schema``."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(schema.names)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)
