"""Entry points that run a streaming job on the files in ``data_dir`` and return its output table.

With a ``store``, which must be unique to each job, later calls resume from the checkpoint and process
only new files. With a trigger ``interval`` such as ``"5 minutes"``, the job runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.defaults import AGENCY_ID
from kerbside.sources.feed import read_feed
from kerbside.sources.scratch import new_scratch_path
from kerbside.streaming.archives import (
    DeliveryHealthStream,
    LandingStream,
    LatestMartStream,
)
from kerbside.streaming.runtime import await_all, stream_deliveries, stream_stop_times
from kerbside.streaming.visits import FrequencyStream, TimeCheckStream


def stream_land_archives(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate and land archives as they arrive, and return the stored archives' metadata."""
    job = LandingStream(spark, store or new_scratch_path(spark, "landing"))
    await_all(job.start(stream_deliveries(spark, data_dir), interval))
    return job.read()


def stream_latest_mart(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    store: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep each feed's mart up to date. A late or invalid archive never replaces a newer valid one."""
    job = LatestMartStream(
        spark, store or new_scratch_path(spark, "latest-mart"), agency_id
    )
    await_all(job.start(stream_deliveries(spark, data_dir), interval))
    return job.read()


def stream_delivery_health(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return daily delivery counts by validation status."""
    job = DeliveryHealthStream(
        spark, store or new_scratch_path(spark, "delivery-health")
    )
    await_all(job.start(stream_deliveries(spark, data_dir), interval))
    return job.read()


def stream_stop_frequency(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    store: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update stop frequencies incrementally as ``stop_times`` files arrive."""
    root = store or new_scratch_path(spark, "frequency")
    job = FrequencyStream(spark, root, read_feed(spark, data_dir), agency_id)
    await_all(job.start(stream_stop_times(spark, data_dir), interval))
    return job.read()


def stream_time_check(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count each trip's stop visits with valid and invalid times, ignoring redelivered duplicates."""
    job = TimeCheckStream(spark, store or new_scratch_path(spark, "time-check"))
    await_all(job.start(stream_stop_times(spark, data_dir), interval))
    return job.read()
