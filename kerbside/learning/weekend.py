"""Predict each stop's weekend service from its weekday service and flag underserved stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.coverage.ranking import measure_for_day_type
from kerbside.gtfs import WEEKDAY, WEEKEND
from kerbside.operators.regression import predict_linear, fit_least_squares

UNDERSERVED_THRESHOLD = 0.5


def build_weekday_examples(measures: DataFrame) -> DataFrame:
    """Build one training example per stop with weekday service."""
    return (
        measures.groupBy("stop_id")
        .agg(
            measure_for_day_type(WEEKDAY, "total_pasadas").alias("weekday_visits"),
            measure_for_day_type(WEEKDAY, "horas_con_servicio").alias("weekday_hours"),
            measure_for_day_type(WEEKEND, "total_pasadas").alias("weekend_visits"),
        )
        .filter(F.col("weekday_visits") > 0)
    )


def fit(stops: DataFrame) -> dict[str, float]:
    """Fit coefficients for log weekend visits. The log scale keeps busy hubs from dominating."""
    return fit_least_squares(stops, _features(), F.log1p("weekend_visits"))


def score(stops: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Compare each stop's weekend visits with the prediction and flag underserved stops."""
    log_expected = predict_linear(coefficients, _features())
    ratio = (1 + F.col("weekend_visits")) / F.exp(log_expected)
    return stops.select(
        "stop_id",
        "weekend_visits",
        F.expm1(log_expected).alias("expected_visits"),
        ratio.alias("service_ratio"),
        (ratio < UNDERSERVED_THRESHOLD).alias("underserved"),
    )


def _features() -> dict[str, Column]:
    return {
        "log_weekday_visits": F.log1p("weekday_visits"),
        "weekday_hours": F.col("weekday_hours"),
    }
