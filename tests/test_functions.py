import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kerbside.coverage.distribution import BIN_SCALE, choose_bin_width
from kerbside.coverage.maps import frequency_color
from kerbside.functions import arithmetic, geo, times, values
from tests.support import feeds


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


PARSER_CASES = [
    (values.parse_integer, {" +07 ": 7, "-2147483648": -(2**31)}, feeds.BAD_INTEGERS),
    (values.parse_decimal, {" -3.50 ": -3.5, "4": 4.0}, ("", *feeds.BAD_DECIMALS)),
    (values.parse_date, {"20280229": date(2028, 2, 29)}, feeds.BAD_DATES),
    (
        values.parse_iso_date,
        {"2026-08-03": date(2026, 8, 3)},
        ("2026-8-3", "2026-13-01", "latest"),
    ),
    (times.parse_duration, {"8:30:00": 30600, "100:00:01": 360001}, feeds.BAD_TIMES),
    (
        times.parse_valid_time,
        {"47:59:59": 172799},
        ("48:00:00", "008:00:00", *feeds.BAD_TIMES),
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("parse", "good", "bad"), PARSER_CASES)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, settings, ansi, parse, good, bad
):
    settings({"spark.sql.ansi.enabled": ansi})
    expected = good | dict.fromkeys([*bad, None])
    assert apply_column_function(spark, parse, expected) == list(expected.values())


def test_integer_division_rounds_exactly(spark):
    pairs = [
        (a, b) for a in (*range(60), 4100, 10**17 + 5) for b in (1, 2, 3, 8, 10, 40)
    ]
    a, b = F.col("a"), F.col("b")
    actual_df = spark.createDataFrame(pairs, "a long, b long").select(
        arithmetic.div_half_up(a, b),
        arithmetic.div_half_even(a, b),
        arithmetic.div_floor(-a, b),
    )
    quotients = [Fraction(*pair) for pair in pairs]
    expected = [
        (math.floor(x + Fraction(1, 2)), round(x), math.floor(-x)) for x in quotients
    ]
    assert actual_df.collect() == expected


def test_distance_handles_antimeridian_and_propagates_nulls(spark):
    rows = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (None, 0.0, 0.0, 0.0),
    ]
    coordinates_df = spark.createDataFrame(
        rows, "a double, b double, c double, d double"
    )
    half_circumference_m = math.pi * geo.EARTH_RADIUS_M
    actual = [
        row[0] for row in coordinates_df.select(geo.distance_m(*"abcd")).collect()
    ]
    assert actual == [
        pytest.approx(half_circumference_m / 180),
        pytest.approx(half_circumference_m),
        None,
    ]


def test_frequency_color_interpolates_from_red_to_green_at_threshold(spark):
    expected = {
        0.0: "#ff3b30",
        1.0: "#ff9500",
        1.5: "#99ae2c",
        900.0: "#34c759",
        None: None,
    }
    actual = apply_column_function(
        spark, lambda frequency: frequency_color(frequency, 2.0), expected, "double"
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    ("span", "width"),
    [("3", "0.1"), ("3.0001", "0.2"), ("0.0001", "0.000005"), ("1501", "100")],
)
def test_bin_width_is_smallest_round_number_covering_span(spark, span, width):
    spans = [int(Fraction(span) * BIN_SCALE)]
    actual = apply_column_function(
        spark, lambda scaled_span: choose_bin_width(scaled_span, 30), spans, "long"
    )
    assert actual == [Fraction(width) * BIN_SCALE]
