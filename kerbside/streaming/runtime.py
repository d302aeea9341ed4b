"""Shared sources and execution helpers for the streaming jobs.

Late timetables and deliveries must still be processed, so no job uses a watermark. Every sink is
idempotent, so a micro-batch replayed after a restart takes effect exactly once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.gtfs import MODEL_COLUMNS
from kerbside.sources.deliveries import DELIVERY_SCHEMA, DELIVERY_TABLE
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import KeyedTable

STOP_TIMES_SCHEMA = ", ".join(f"{name} string" for name in MODEL_COLUMNS["stop_times"])

# Process a backlog in bounded, separately committed micro-batches, and never skip files by age.
_FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": 64 << 30, "maxFileAge": "36500d"}


def stream_deliveries(spark: SparkSession, directory: str) -> DataFrame:
    """Read the delivery table in ``directory`` as a stream."""
    return _read_table_stream(spark, directory, DELIVERY_TABLE, DELIVERY_SCHEMA)


def stream_stop_times(spark: SparkSession, directory: str) -> DataFrame:
    """Read the raw ``stop_times`` table in ``directory`` as a stream."""
    return _read_table_stream(spark, directory, "stop_times", STOP_TIMES_SCHEMA)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``, such as ``"5 minutes"``, or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows to ``process_batch``."""
    return stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: process_batch(df)
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


class Rollup:
    """A summary table maintained incrementally from a finer-grained streaming aggregate.

    Structured Streaming has no exact distinct count, and a set per key would make state unbounded.
    State is therefore kept at a finer grain, and each batch recomputes only the affected summary rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        detail_column: str,
        aggregate: Callable[[DataFrame], DataFrame],
    ):
        self.summary = KeyedTable(spark, f"{root}/summary", key)
        self._details = KeyedTable(spark, f"{root}/details", [*key, detail_column])
        self._summarise = aggregate

    def update(self, updates_df: DataFrame) -> None:
        updates_df = materialize(updates_df)
        self._details.upsert(updates_df)
        affected_keys_df = updates_df.select(self.summary.key).distinct()
        details_df = self._details.read().join(
            affected_keys_df, self.summary.key, "left_semi"
        )
        self.summary.upsert(self._summarise(details_df))


def _read_table_stream(
    spark: SparkSession, directory: str, table_name: str, schema: str
) -> DataFrame:
    # A glob pattern matches both a single file and a directory that is still receiving files.
    pattern = f"{directory}/{{{table_name}.parquet}}"
    return (
        spark.readStream.schema(schema).options(**_FILE_SOURCE_OPTIONS).parquet(pattern)
    )
