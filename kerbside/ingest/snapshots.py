"""Deduplicate deliveries to one snapshot per feed and extraction date.

Deliveries are ordered by ``fetched_at``, then ``delivery_id``. The snapshot is the last valid
forced delivery, or the first valid delivery if none is forced. The rule is expressed as a ranking,
so the result is unaffected by batching, duplicates or late arrivals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.values import parse_iso_date
from kerbside.operators.sequences import first_row_per_key
from kerbside.sources.archives import SNAPSHOT_KEY, validate_deliveries
from kerbside.sources.scratch import materialize


def is_forced() -> Column:
    return F.coalesce("forced", F.lit(False))


def delivery_precedence() -> Column:
    """Return a sort key whose maximum over a feed and date's valid deliveries is the snapshot."""

    def invert_unless_forced(value: Column, name: str) -> Column:
        return F.when(is_forced(), value).otherwise(F.bitwise_not(value)).alias(name)

    return F.struct(
        is_forced().alias("forced"),
        invert_unless_forced(F.unix_micros("fetched_at"), "by_time"),
        invert_unless_forced(F.col("delivery_id"), "by_id"),
    )


def with_typed_date(df: DataFrame) -> DataFrame:
    """Parse ``dt`` as a date and drop rows where it is invalid."""
    return df.withColumn("dt", parse_iso_date("dt")).filter(F.col("dt").isNotNull())


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with a valid date and archive, with ``dt`` parsed as a date."""
    validated = validate_deliveries(with_typed_date(deliveries))
    return validated.filter(F.col("status") == "ok").select(deliveries.columns)


def select_winning_deliveries(
    deliveries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the highest-precedence delivery per feed and date among the eligible ``candidates``.

    The winning keys are computed from metadata columns and materialized to avoid sorting payloads.
    """
    precedence = delivery_precedence().alias("standing")
    winning_keys = materialize(
        candidates.groupBy(*SNAPSHOT_KEY, precedence)
        .count()
        .groupBy(SNAPSHOT_KEY)
        .agg(F.max(F.struct("standing", "count")).alias("best"))
        .select(*SNAPSHOT_KEY, "best.*")
    )
    ranked = deliveries.select("*", precedence)
    selected = ranked.join(winning_keys, [*SNAPSHOT_KEY, "standing"], "semi").select(
        deliveries.columns
    )
    if winning_keys.filter(F.col("count") > 1).isEmpty():
        return selected
    return first_row_per_key(selected, SNAPSHOT_KEY, ["source_host"])


def resolve_snapshots(deliveries: DataFrame) -> DataFrame:
    """Return the snapshots that ingesting the deliveries would produce, without persisting them."""
    return select_winning_deliveries(
        with_typed_date(deliveries), filter_valid_deliveries(deliveries)
    )


def split_latest(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into each feed's earlier snapshots and its latest snapshot."""
    latest_dates = materialize(
        snapshots.groupBy("feed_id").agg(F.max("dt").alias("dt"))
    )
    return tuple(
        snapshots.join(latest_dates, SNAPSHOT_KEY, how)
        for how in ("left_anti", "left_semi")
    )


def find_feeds_without_snapshots(
    deliveries: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return feeds that have deliveries but no rows in ``snapshots``."""
    feeds = deliveries.select("feed_id").distinct()
    return feeds.join(snapshots.select("feed_id").distinct(), "feed_id", "left_anti")
