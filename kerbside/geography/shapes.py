"""Shape geometry: path lengths and checks that stops lie on their trips' shapes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import EARTH_RADIUS_M, distance_m, is_valid_position
from kerbside.functions.values import is_non_empty, parse_decimal, parse_integer
from kerbside.operators.proximity import Axis, closest_candidates
from kerbside.operators.sequences import Sequences, crowded_keys, previous_non_null
from kerbside.sources.scratch import materialize, materialize_all

_METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def clean_shape_points(shapes: DataFrame) -> Sequences:
    """Deduplicate valid points by shape and ``sequence``, keeping the minimum ``lat, lon``."""
    valid_points = _parse_valid_points(shapes)
    skewed_keys = crowded_keys(shapes, "shape_id", _parse_valid_points)
    return Sequences.deduplicated(
        valid_points, "shape_id", "sequence", ["lat", "lon"], skewed_keys
    )


def _parse_valid_points(shapes: DataFrame) -> DataFrame:
    parsed_points = shapes.select(
        "shape_id",
        parse_integer("shape_pt_sequence").alias("sequence"),
        parse_decimal("shape_pt_lat").alias("lat"),
        parse_decimal("shape_pt_lon").alias("lon"),
    )
    return parsed_points.filter(
        is_non_empty("shape_id")
        & (F.col("sequence") >= 0)
        & is_valid_position("lat", "lon")
    )


def build_shape_segments(points: Sequences) -> DataFrame:
    """Return the line segment ending at each point. A shape's first segment has zero length."""
    return (
        points.scan(
            from_lat=previous_non_null("lat"), from_lon=previous_non_null("lon")
        )
        .withColumns(
            {
                f"from_{name}": F.coalesce(f"from_{name}", name)
                for name in ("lat", "lon")
            }
        )
        .drop("sequence")
    )


def shape_lengths(points: Sequences) -> DataFrame:
    """Compute the point count, length and bounding box of each shape."""
    return (
        build_shape_segments(points)
        .groupBy("shape_id")
        .agg(
            F.count("*").alias("n_points"),
            F.sum(distance_m("from_lat", "from_lon", "lat", "lon")).alias("length_m"),
            F.min("lat").alias("min_lat"),
            F.max("lat").alias("max_lat"),
            F.min("lon").alias("min_lon"),
            F.max("lon").alias("max_lon"),
        )
    )


def find_stops_off_shape(
    visits: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    points: Sequences,
    max_offset_m: float,
) -> DataFrame:
    """Return stops more than ``max_offset_m`` from the shape of a trip that serves them.

    Offsets are computed once per shape and stop, in a planar projection centred on the stop.
    """
    key_columns = ["shape_id", "stop_id"]
    trip_shapes, segments = materialize_all(
        trips.filter(is_non_empty("shape_id")).select("trip_id", "shape_id").distinct(),
        build_shape_segments(points),
    )
    shape_stops = materialize(
        visits.select("trip_id", "stop_id")
        .distinct()
        .join(trip_shapes, "trip_id")
        .groupBy(key_columns)
        .agg(F.count("*").alias("n_trips"))
        .join(stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id")
    )
    axis_scales = {
        "lat": _METRES_PER_DEGREE,
        "lon": _METRES_PER_DEGREE * F.cos(F.radians("stop_lat")),
    }
    axes = [
        Axis(
            F.col(f"stop_{coord}"),
            F.least(f"from_{coord}", coord),
            F.greatest(f"from_{coord}", coord),
            scale,
        )
        for coord, scale in axis_scales.items()
    ]
    projected_coords = {
        f"{prefix}{coord}": (F.col(f"{prefix}{coord}") - F.col(f"stop_{coord}")) * scale
        for coord, scale in axis_scales.items()
        for prefix in ("from_", "")
    }
    return (
        closest_candidates(shape_stops, segments, "shape_id", key_columns, axes)
        .withColumns(projected_coords)
        .groupBy(*key_columns, "n_trips")
        .agg(
            F.min(_segment_distance_from_origin(*map(F.col, projected_coords))).alias(
                "offset_m"
            )
        )
        .filter(F.col("offset_m") > max_offset_m)
        .select(*key_columns, "offset_m", "n_trips")
    )


def _segment_distance_from_origin(
    from_y: Column, to_y: Column, from_x: Column, to_x: Column
) -> Column:
    dx, dy = to_x - from_x, to_y - from_y
    projection = F.try_divide(-(from_x * dx + from_y * dy), dx * dx + dy * dy)
    clamped_projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.sqrt(
        (from_x + clamped_projection * dx) ** 2
        + (from_y + clamped_projection * dy) ** 2
    )
