"""Machine learning queries over the tables in ``data_dir``.

Fitted models are saved under ``store``, or in a new scratch directory if it is not set.
"""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from kerbside.defaults import AGENCY_ID
from kerbside.ingest.snapshots import resolve_snapshots
from kerbside.learning import anomalies, profiles, run_times, weekend
from kerbside.operators.joins import create_literal_df
from kerbside.sources.deliveries import read_deliveries
from kerbside.sources.feed import read_feed
from kerbside.sources.scratch import materialize, new_scratch_path
from kerbside.sources.tables import VersionedTable
from kerbside.timetable.cleaning import VISIT_KEY, clean_visits, materialize_clean_stops
from kerbside.warehouse.frequency import stop_measures
from kerbside.warehouse.star import build_agency_visits

log = logging.getLogger(__name__)


def stop_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    k: int = 5,
    store: str | None = None,
) -> DataFrame:
    """Cluster stops by hourly weekday service and save each cluster's mean profile."""
    visits = build_agency_visits(read_feed(spark, data_dir), agency_id)
    clustered = profiles.cluster_profiles(profiles.build_weekday_profiles(visits), k)
    means_table = VersionedTable(
        spark, f"{store or new_scratch_path(spark, 'models')}/profile_means"
    )
    return profiles.distances_to_means(
        clustered, means_table.replace(profiles.cluster_means(clustered))
    )


def run_time_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Fit a run time model on about 80% of trips, save it, and predict the held-out trips."""
    is_held_out = run_times.is_held_out()
    with _run_time_examples(spark, data_dir) as legs:
        training, held_out = legs.filter(~is_held_out), legs.filter(is_held_out)
        model = run_times.RunTimeModel.fit(training)
        if model.pairs.isEmpty():
            held_out = held_out.limit(0)
        else:
            model.save(f"{store or new_scratch_path(spark, 'models')}/run_times")
        return materialize(
            model.predict(held_out).select(*VISIT_KEY, "run_s", "predicted_s")
        )


def odd_run_times(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Return legs over ``factor`` times slower or faster than a model fitted on the feed predicts.

    A stop pair that is mistimed on all its trips is compared with the distance curve fitted on
    the other pairs.
    """
    with _run_time_examples(spark, data_dir) as legs:
        model = run_times.RunTimeModel.fit(
            run_times.filter_plausible_stop_pairs(legs, factor)
        )
        return materialize(run_times.find_outliers(model.predict(legs), factor))


def weekend_service_model(
    spark: SparkSession,
    data_dir: str,
    agency_id: str = AGENCY_ID,
    store: str | None = None,
) -> DataFrame:
    """Compare each stop's weekend visits with those predicted from its weekday service.

    The regression coefficients are saved.
    """
    stops = materialize(
        weekend.build_weekday_examples(
            stop_measures(read_feed(spark, data_dir), agency_id)
        )
    )
    coefficients = weekend.fit(stops)
    log.info("Weekend service coefficients: %s", coefficients)
    table = VersionedTable(
        spark, f"{store or new_scratch_path(spark, 'models')}/weekend_coefficients"
    )
    table.replace(
        create_literal_df(spark, coefficients.items(), "term string, value double")
    )
    return weekend.score(stops, coefficients)


def snapshot_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score how far each snapshot deviates from its feed's typical day-to-day change."""
    signals = anomalies.compute_snapshot_signals(
        resolve_snapshots(read_deliveries(spark, data_dir))
    )
    return anomalies.score_anomalies(signals, threshold)


def _run_time_examples(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[DataFrame]:
    feed = read_feed(spark, data_dir)
    stop_times = feed["stop_times"]
    return run_times.examples(
        clean_visits(stop_times), materialize_clean_stops(feed), stop_times.count()
    )
