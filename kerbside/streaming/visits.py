"""Streaming jobs over raw visits. Each job stores its tables and checkpoints under its ``root``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.arithmetic import hash_128
from kerbside.functions.times import has_invalid_time, parse_valid_time
from kerbside.gtfs import MODEL_COLUMNS
from kerbside.sources.feed import Feed
from kerbside.sources.tables import KeyedTable
from kerbside.streaming.runtime import (
    STOP_TIMES_SCHEMA,
    Rollup,
    foreach_batch_writer,
    start,
)
from kerbside.warehouse.frequency import (
    MART_KEY,
    filter_to_located_stops,
    compute_frequency_measures,
    pre_aggregate_visits,
)
from kerbside.warehouse.star import compute_fact_multiplicity, build_weighted_visits


class FrequencyStream:
    """Incrementally update one agency's stop measures from streamed visits and static tables."""

    def __init__(self, spark: SparkSession, root: str, feed: Feed, agency_id: str):
        self.root = root
        self.feed = feed
        self.agency_id = agency_id
        self._measures = Rollup(
            spark, root, MART_KEY, "hour_page", self._located_measures
        )

    def start(
        self, stop_times: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        visits = build_weighted_visits(
            stop_times, compute_fact_multiplicity(self.feed, self.agency_id)
        )
        partial_aggs = pre_aggregate_visits(visits, MART_KEY, copies=F.col("copies"))
        writer = foreach_batch_writer(partial_aggs, self._measures.update)
        return [start(writer, f"{self.root}/checkpoint", interval)]

    def read(self) -> DataFrame:
        return self._measures.summary.read()

    def _located_measures(self, partial_aggs: DataFrame) -> DataFrame:
        return filter_to_located_stops(
            compute_frequency_measures(partial_aggs, MART_KEY), self.feed
        )


class TimeCheckStream:
    """Validate streamed visit times, maintain a per-trip summary and quarantine invalid visits.

    Redelivered rows are deduplicated no matter how late they arrive, including across restarts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._trips = KeyedTable(spark, f"{root}/trips", ["trip_id"])

    def start(
        self, stop_times: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        visits = stop_times.select(*MODEL_COLUMNS["stop_times"])
        is_valid = F.col("passes")
        departure_s, arrival_s = map(
            parse_valid_time, ("departure_time", "arrival_time")
        )
        # The state store retains every visit, so deduplicate on a hash to keep it small.
        # Hashing skips nulls, so include a null flag for each column.
        hash_columns = hash_128(*visits.columns, *map(F.isnull, visits.columns))
        summaries = (
            visits.withColumns(hash_columns)
            .dropDuplicates(list(hash_columns))
            .withColumn("passes", ~has_invalid_time())
            .groupBy("trip_id")
            .agg(
                F.count_if(is_valid).alias("n_passed"),
                F.count_if(~is_valid).alias("n_flagged"),
                F.min(F.when(is_valid, departure_s)).alias("first_departure_s"),
                F.max(F.when(is_valid, arrival_s)).alias("last_arrival_s"),
            )
        )
        flagged = visits.filter(has_invalid_time()).dropDuplicates()
        quarantine = flagged.writeStream.format("parquet").option(
            "path", f"{self.root}/quarantine"
        )
        return [
            start(
                foreach_batch_writer(summaries, self._trips.upsert),
                f"{self.root}/checkpoint",
                interval,
            ),
            start(quarantine, f"{self.root}/quarantine_checkpoint", interval),
        ]

    def read(self) -> DataFrame:
        return self._trips.read()

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(STOP_TIMES_SCHEMA).parquet(
            f"{self.root}/quarantine"
        )
