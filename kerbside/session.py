"""Spark session setup and the configuration that the jobs are tuned for."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let the repeated stages of iterative jobs reuse their generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    # HotSpot never JIT-compiles longer methods, which would make wide aggregates four times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep a sketch per agency and hour in memory instead of falling back to sorting the visits.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Timetables compress to a few bytes per row, so even small inputs benefit from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Late timetable rows are never dropped, so streaming state is unbounded: keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCAL_PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the ``SQL_DEFAULTS`` that the session has not set. They never affect results."""
    defaults = dict(SQL_DEFAULTS)
    context = spark.sparkContext
    if context.master.partition("[")[0] == "local":
        defaults |= dict.fromkeys(
            _LOCAL_PARALLELISM_KEYS, str(context.defaultParallelism)
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` by default."""
    builder = SparkSession.builder.appName("kerbside").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return apply_defaults(builder.getOrCreate())


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one independent Spark job per item concurrently and wait for all of them."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
