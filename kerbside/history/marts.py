"""Build per-snapshot frequency marts and detect changes between them."""

import logging
from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.gtfs import MODEL_COLUMNS
from kerbside.history.changes import compare_snapshot_values, get_snapshot_dates
from kerbside.operators.joins import union_all
from kerbside.sources.archives import SNAPSHOT_KEY, read_snapshots
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    collect_distinct_dates,
)
from kerbside.warehouse.conversions import get_build_status, filter_buildable_feeds
from kerbside.warehouse.frequency import MART_KEY, MEASURES, stop_measures

log = logging.getLogger(__name__)

FEED_MART_KEY = ["feed_id", *MART_KEY]


class SnapshotMarts(NamedTuple):
    """Per-snapshot build status (null ``failure`` on success) and successful builds' stop measures."""

    builds: DataFrame
    measures: DataFrame

    @property
    def good(self) -> DataFrame:
        """Keys of the successfully built snapshots, including those with an empty mart."""
        return self.builds.filter(F.col("failure").isNull()).select(SNAPSHOT_KEY)


def build_marts(snapshots: DataFrame, agency_id: str) -> SnapshotMarts:
    """Build all snapshots' marts in a single query plan. A failed build does not block the others."""
    feed = read_snapshots(snapshots, MODEL_COLUMNS)
    builds = materialize(get_build_status(feed, agency_id))
    return SnapshotMarts(
        builds, stop_measures(filter_buildable_feeds(feed, builds), agency_id)
    )


class FrequencyHistory:
    """Persisted marts for all snapshots, partitioned by date, with the status of each build."""

    def __init__(self, spark: SparkSession, root: str):
        self.measures = DatePartitionedTable(spark, f"{root}/measures", SNAPSHOT_KEY)
        self.builds = KeyedTable(spark, f"{root}/builds", SNAPSHOT_KEY)

    def process(self, snapshots: DataFrame, agency_id: str) -> None:
        """Build and upsert the given snapshots' marts, leaving the rest of the history unchanged."""
        marts = build_marts(snapshots, agency_id)
        self.measures.upsert(marts.measures, marts.builds)
        self.builds.upsert(marts.builds)
        if n_failed := marts.builds.filter(F.col("failure").isNotNull()).count():
            log.warning(
                "%d snapshots could not be built; see %s", n_failed, self.builds.path
            )

    def newest_measures(self, feeds: DataFrame) -> DataFrame:
        """Read the mart of each feed's latest successful build, pruning other date partitions."""
        successful_builds = (
            self.builds.read()
            .filter(F.isnull("failure"))
            .join(feeds, "feed_id", "left_semi")
        )
        latest_dates = materialize(
            successful_builds.groupBy("feed_id").agg(F.max("dt").alias("dt"))
        )
        return self.measures.read(collect_distinct_dates(latest_dates)).join(
            latest_dates, SNAPSHOT_KEY, "left_semi"
        )


def build_latest_marts(
    snapshots: DataFrame, agency_id: str, n_good: int
) -> SnapshotMarts:
    """Build each feed's snapshots, latest first, until ``n_good`` builds have succeeded.

    A feed's next batch size is its shortfall times a multiplier that starts at 1 and doubles on
    each iteration.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("feed_id").orderBy(F.desc("dt"))
    )
    ranked = materialize(snapshots.select(*SNAPSHOT_KEY, recency_rank.alias("age")))
    pending = ranked.filter(F.col("age") <= n_good)
    batch_results = []
    for iteration in count():
        batch_results.append(
            build_marts(snapshots.join(pending, SNAPSHOT_KEY, "left_semi"), agency_id)
        )
        marts = SnapshotMarts(*map(union_all, zip(*batch_results)))
        next_batch_size = (n_good - F.count_if(F.isnull("failure"))) * 2**iteration
        progress = marts.builds.groupBy("feed_id").agg(F.count("*"), next_batch_size)
        progress = progress.toDF("feed_id", "n", "more")
        pending = materialize(
            ranked.join(progress, "feed_id").filter("age > n AND age <= n + more")
        )
        if pending.isEmpty():
            return marts


def get_previous_and_latest_measures(
    marts: SnapshotMarts,
) -> tuple[DataFrame, DataFrame]:
    """Return the measures of each feed's previous and latest successful builds, in that order."""
    ranked_dates = (
        get_snapshot_dates(marts.good)
        .filter(F.col("next_dt").isNull())
        .select("feed_id", F.posexplode(F.array("dt", "previous_dt")))
        .toDF("feed_id", "age", "dt")
    )
    recent_measures = materialize(marts.measures.join(ranked_dates, SNAPSHOT_KEY))
    return tuple(
        recent_measures.filter(F.col("age") == age).drop("age", "dt") for age in (1, 0)
    )


def merge_mart(target: KeyedTable, measures: DataFrame, feeds: DataFrame) -> DataFrame:
    """Merge ``measures`` into the target, replacing the rows of ``feeds``, and return the changes.

    Each key's ``action`` is ``insert``, ``update``, ``delete`` or ``keep``. Only the first three
    are written, in a single commit.
    """

    def pack_measures(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(*FEED_MART_KEY, F.struct(*MEASURES).alias(struct_name))

    existing_measures = target.read() if target.exists() else measures.limit(0)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old.eqNullSafe(new), "keep")
        .otherwise("update")
    )
    changes = materialize(
        pack_measures(
            existing_measures.join(feeds.select("feed_id"), "feed_id", "left_semi"),
            "old",
        )
        .join(pack_measures(measures, "new"), FEED_MART_KEY, "full")
        .select(
            *FEED_MART_KEY,
            action.alias("action"),
            old["total_pasadas"].alias("old_total_pasadas"),
            "new.*",
        )
    )
    target.upsert(
        changes.filter(F.col("action").isin("insert", "update")).select(
            *FEED_MART_KEY, *MEASURES
        ),
        clear=changes.filter(F.col("action") == "delete"),
    )
    return changes


def detect_service_cuts(marts: SnapshotMarts, max_share: float) -> DataFrame:
    """Detect stops left with at most ``max_share`` of their visits in the previous successful build.

    ``recovered_dt`` is the date of the first later successful build with at least the old visit
    count. Recovery requires an increase, so alerts are joined only to the dates on which the
    stop's count increased rather than to its full history.
    """
    if not 0 <= (share := Fraction(max_share).limit_denominator()) < 1:
        raise ValueError("max_share must be from 0 to below 1")
    dates = get_snapshot_dates(marts.good)
    changes = materialize(
        compare_snapshot_values(marts.measures, dates, MART_KEY, F.col("total_pasadas"))
        .fillna(0, ["new"])
        .filter("old IS DISTINCT FROM new")
    )
    alerts = (
        changes.filter(
            F.col("new") * share.denominator <= F.col("old") * share.numerator
        )
        .join(dates, SNAPSHOT_KEY)
        .select(*SNAPSHOT_KEY, *MART_KEY, "previous_dt", "old", "new")
        .withColumn("severity", F.when(F.col("new") == 0, "lost").otherwise("cut"))
        .withColumnsRenamed({"old": "old_visits", "new": "new_visits"})
    )
    increases = changes.filter("new > coalesce(old, 0)").toDF(
        *(f"rise_{c}" for c in changes.columns)
    )
    recovery_conditions = [
        F.col("rise_dt") > F.col("dt"),
        F.col("rise_new") >= F.col("old_visits"),
    ]
    key_conditions = [F.col(name) == F.col(f"rise_{name}") for name in FEED_MART_KEY]
    return (
        alerts.join(increases, key_conditions + recovery_conditions, "left")
        .groupBy(alerts.columns)
        .agg(F.min("rise_dt").alias("recovered_dt"))
    )
