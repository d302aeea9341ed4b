"""A model of the scheduled run time between two stops.

Log run time is modelled as a polynomial in log distance, plus a stop pair effect and an hour of day
effect. Effects are median residuals, which makes them robust to timetable errors. An unseen pair or
hour has an effect of zero, so the prediction falls back to the distance curve.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.times import service_hour
from kerbside.operators.joins import create_literal_df, kept_by
from kerbside.operators.regression import predict_linear, fit_least_squares
from kerbside.operators.sequences import Sequences
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import VersionedTable
from kerbside.timetable.trips import SEGMENT_KEY, legs, with_distance

HOLDOUT_MODULUS = 5
# Above this many visits, there may be too many stop pairs to broadcast.
MAX_UNSORTED_VISITS = 2_000_000

# Run times range from one second to two days, so predictions are clamped to that range.
_RUN_TIME_RANGE_S = (1.0, 48 * 3600.0)
_MEDIAN_ACCURACY = 100
# Accelerating and braking take about as long as driving this distance.
_STOP_PENALTY_M = 200


@contextmanager
def examples(visits: Sequences, stops: DataFrame, n_visits: int) -> Iterator[DataFrame]:
    """Yield legs with a positive run time and known stop coordinates, materialized for reuse.

    Fitting and prediction join the legs to several tables on the stop pair. For large feeds the
    legs are partitioned by that join key, so only the other side of each join is shuffled.
    """
    timed_legs = legs(visits).filter(F.col("run_s") > 0)
    if n_visits <= MAX_UNSORTED_VISITS:
        yield _segments_with_distance(timed_legs, stops)
        return
    with kept_by(timed_legs, SEGMENT_KEY, n_visits) as partitioned_legs:
        distances = _segments_with_distance(
            partitioned_legs.select(SEGMENT_KEY).distinct(), stops
        )
        yield partitioned_legs.join(distances, SEGMENT_KEY).select(
            *timed_legs.columns, "distance_m"
        )


def is_held_out() -> Column:
    """Return the holdout predicate. Splitting by trip avoids leakage into the test set."""
    return F.crc32(F.col("trip_id").cast("binary")) % HOLDOUT_MODULUS == 0


@dataclass(frozen=True)
class RunTimeModel:
    """Distance coefficients and hour effects (``terms``), and a ``pair_effect`` per stop pair."""

    terms: dict[str, float]
    pairs: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> "RunTimeModel":
        coefficients = fit_least_squares(training, _distance_features(), F.log("run_s"))
        residual = F.log("run_s") - predict_linear(coefficients, _distance_features())
        pair_effect = _approx_median(residual).alias("pair_effect")
        pairs = materialize(training.groupBy(SEGMENT_KEY).agg(pair_effect))
        hour_effects = (
            training.join(pairs, SEGMENT_KEY)
            .groupBy(_departure_hour())
            .agg(_approx_median(residual - F.col("pair_effect")))
        )
        return cls(
            coefficients
            | {f"hour_{hour}": effect for hour, effect in hour_effects.collect()},
            pairs,
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_s`` to each leg, using only its stops, distance and departure time."""
        hour_effects = F.lit(
            [self.terms.get(f"hour_{hour}", 0.0) for hour in range(24)]
        )
        hour_effect = F.get(hour_effects, _departure_hour())
        effects = (
            F.coalesce(effect, F.lit(0.0)) for effect in ("pair_effect", hour_effect)
        )
        estimate = F.exp(sum(effects, predict_linear(self.terms, _distance_features())))
        min_run_s, max_run_s = map(F.lit, _RUN_TIME_RANGE_S)
        predicted_s = F.when(
            estimate.isNotNull(), F.least(F.greatest(estimate, min_run_s), max_run_s)
        )
        joined = rows.join(self.pairs, SEGMENT_KEY, "left")
        return joined.select(*rows.columns, predicted_s.alias("predicted_s"))

    def save(self, path: str) -> None:
        """Save terms and pairs in a single table so that readers never mix model versions."""
        spark = self.pairs.sparkSession
        terms = create_literal_df(
            spark, self.terms.items(), "term string, value double"
        )
        VersionedTable(spark, path).replace(
            self.pairs.unionByName(terms, allowMissingColumns=True)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RunTimeModel":
        model_df = VersionedTable(spark, path).read()
        is_term = F.col("term").isNotNull()
        terms = dict(model_df.filter(is_term).select("term", "value").collect())
        return cls(terms, model_df.filter(~is_term).select(*SEGMENT_KEY, "pair_effect"))


def filter_plausible_stop_pairs(rows: DataFrame, factor: float) -> DataFrame:
    """Keep legs whose stop pair has a median pace within ``factor`` of the median across pairs.

    A model fitted on these legs falls back to the distance curve for the excluded pairs. It can
    then detect an error shared by every trip of a pair, which the pair effect would otherwise absorb.
    """
    log_pace = F.log(F.col("run_s") / (F.col("distance_m") + _STOP_PENALTY_M))
    pairs = materialize(
        rows.groupBy(SEGMENT_KEY).agg(_approx_median(log_pace).alias("pace"))
    )
    (median_log_pace,) = pairs.agg(F.percentile_approx("pace", 0.5)).first()
    plausible_pairs = pairs.filter(
        F.abs(F.col("pace") - median_log_pace) <= math.log(factor)
    )
    return rows.join(plausible_pairs, SEGMENT_KEY, "left_semi")


def find_outliers(predictions: DataFrame, factor: float) -> DataFrame:
    """Return legs off by more than ``factor``, with the ``ratio`` of scheduled to predicted time."""
    ratio = F.col("run_s") / F.col("predicted_s")
    return predictions.filter((ratio > factor) | (ratio * factor < 1)).withColumn(
        "ratio", ratio
    )


def _segments_with_distance(segments: DataFrame, stops: DataFrame) -> DataFrame:
    return materialize(with_distance(segments, stops).dropna(subset="distance_m"))


def _distance_features() -> dict[str, Column]:
    log_distance = F.log1p("distance_m")
    return {f"log_distance_{power}": log_distance**power for power in (1, 2, 3)}


def _departure_hour() -> Column:
    return (service_hour("departure_s") % 24).cast("int")


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)
