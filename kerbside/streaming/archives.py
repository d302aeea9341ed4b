"""Streaming jobs that consume deliveries. Each stores its tables and checkpoints under its ``root``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.defaults import FEED_BUCKETS
from kerbside.functions.arithmetic import sum_or_zero
from kerbside.functions.times import utc_date
from kerbside.history.marts import FEED_MART_KEY, FrequencyHistory
from kerbside.ingest import snapshots
from kerbside.ingest.landing import ArchiveStore
from kerbside.sources.archives import SNAPSHOT_KEY, validate_deliveries
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import KeyedTable
from kerbside.streaming.runtime import Rollup, foreach_batch_writer, start
from kerbside.warehouse.frequency import MEASURES

_HEALTH_KEY = ["fetch_date", "status"]


class LandingStream:
    """Land archives as they arrive, and quarantine invalid ones with a ``reason``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.archives = ArchiveStore(spark, f"{root}/archives", FEED_BUCKETS)
        self.quarantine = KeyedTable(spark, f"{root}/quarantine", ["delivery_id"])

    def start(
        self, deliveries_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start(
                foreach_batch_writer(deliveries_df, self._land),
                f"{self.root}/checkpoint",
                interval,
            )
        ]

    def read(self) -> DataFrame:
        """Return the stored archive's metadata for each feed and date, excluding the payload."""
        return self.archives.read().select(
            *SNAPSHOT_KEY,
            "delivery_id",
            "fetched_at",
            "source_host",
            "n_bytes",
            "sha256",
        )

    def _land(self, deliveries_df: DataFrame) -> None:
        reason = F.when(F.col("action") == "bad_date", "bad_date").otherwise(
            F.col("status")
        )
        ledger_df = self.archives.land(deliveries_df, validate_skipped=True)
        reasons_df = ledger_df.select("delivery_id", reason.alias("reason"))
        self.quarantine.upsert(
            deliveries_df.join(reasons_df.filter("reason != 'ok'"), "delivery_id")
        )


class LatestMartStream:
    """Serve each feed's mart from its latest snapshot that builds successfully.

    Marts for earlier dates are retained. If a forced replacement breaks the date being served, the
    feed falls back to the previous one, so the result does not depend on arrival order.
    """

    def __init__(self, spark: SparkSession, root: str, agency_id: str):
        self.root = root
        self.agency_id = agency_id
        self.history = FrequencyHistory(spark, f"{root}/frequency_history")
        self._sources = KeyedTable(spark, f"{root}/sources", SNAPSHOT_KEY)
        self._serving = KeyedTable(spark, f"{root}/serving", ["feed_id"])

    def start(
        self, deliveries_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start(
                foreach_batch_writer(deliveries_df, self._refresh),
                f"{self.root}/checkpoint",
                interval,
            )
        ]

    def read(self) -> DataFrame:
        return self._serving.read()

    def _refresh(self, deliveries_df: DataFrame) -> None:
        accepted_df = materialize(
            self._not_outranked(snapshots.resolve_snapshots(deliveries_df))
        )
        self.history.process(accepted_df, self.agency_id)
        precedence = snapshots.delivery_precedence().alias("standing")
        self._sources.upsert(accepted_df.select(*SNAPSHOT_KEY, precedence))
        feeds_df = accepted_df.select("feed_id").distinct()
        latest_df = self.history.newest_measures(feeds_df)
        self._serving.upsert(
            latest_df.select(*FEED_MART_KEY, "dt", *MEASURES), clear=feeds_df
        )

    def _not_outranked(self, incoming_df: DataFrame) -> DataFrame:
        """Drop deliveries with lower precedence than the one stored for the same snapshot.

        Ties are kept: they are the same delivery in a replayed batch, which must be reprocessed.
        """
        if not self._sources.exists():
            return incoming_df
        should_process = F.col("standing").isNull() | (
            snapshots.delivery_precedence() >= F.col("standing")
        )
        joined_df = incoming_df.join(self._sources.read(), SNAPSHOT_KEY, "left")
        return joined_df.filter(should_process).drop("standing")


class DeliveryHealthStream:
    """Count deliveries by validation status and UTC fetch date."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._counts = Rollup(
            spark, root, _HEALTH_KEY, "feed_id", _aggregate_daily_health
        )

    def start(
        self, deliveries_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        per_feed = (
            validate_deliveries(deliveries_df)
            .groupBy(utc_date("fetched_at").alias("fetch_date"), "status", "feed_id")
            .agg(
                F.count("*").alias("n_deliveries"),
                F.count_if("forced").alias("n_forced"),
                sum_or_zero(F.octet_length("payload")).alias("n_bytes"),
            )
        )
        writer = foreach_batch_writer(per_feed, self._counts.update)
        return [start(writer, f"{self.root}/checkpoint", interval)]

    def read(self) -> DataFrame:
        return self._counts.summary.read()


def _aggregate_daily_health(per_feed: DataFrame) -> DataFrame:
    return per_feed.groupBy(_HEALTH_KEY).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count("*").alias("n_feeds"),
        F.sum("n_forced").alias("n_forced"),
        F.sum("n_bytes").alias("n_bytes"),
    )
