"""Infer road geometry from labelled pings and use it to map-match new pings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    covar_pop,
    floor,
    hypot,
    log1p,
    radians,
    sin,
    sqrt,
    struct,
    var_pop,
    zeroifnull,
)

from roadpulse.functions.times import timestamp_literal
from roadpulse.operators.cleaning import has_segment_label, filter_valid_coordinates
from roadpulse.operators.matching import RoadIndex
from roadpulse.operators.polylines import (
    join_lines_within_radius,
    split_into_line_segments,
)
from roadpulse.session import materialise

# Grid cells are about 550 m long, over which a road is nearly straight.
_CELLS_PER_DEGREE = 200
# If a segment has fewer positions than this in a cell, they are treated as GPS outliers or mislabelled pings.
_MIN_POSITIONS = 4
_SEARCH_RADIUS_KM = 0.3
# Scale and degrees of freedom of the Student's t-distribution used to model GPS error.
_NOISE_KM = 0.015
_NOISE_DEGREES_OF_FREEDOM = 6


def fit_road_pieces(positions: DataFrame) -> DataFrame:
    """Fit one line per road segment and grid cell, along the principal axis of its positions."""
    grid_cell = (
        floor(col(name) * _CELLS_PER_DEGREE) for name in ("latitude", "longitude")
    )
    lon_scale = cos(radians(avg("latitude")))
    moments = positions.groupBy("segment_id", *grid_cell).agg(
        count("*").alias("positions"),
        avg("latitude").alias("lat"),
        avg("longitude").alias("lon"),
        (var_pop("longitude") * lon_scale**2).alias("east"),
        var_pop("latitude").alias("north"),
        (covar_pop("longitude", "latitude") * lon_scale).alias("joint"),
    )
    var_east = col("east")
    var_north = col("north")
    covariance = col("joint")
    axis_angle = atan2(2 * covariance, var_east - var_north) / 2
    # Isotropic noise adds equally to both eigenvalues, so their difference is the variance along the road.
    # Positions are assumed to be uniformly distributed along it.
    half_length = sqrt(3 * hypot(2 * covariance, var_east - var_north))

    def endpoint(sign: int) -> Column:
        lat = col("lat") + sign * half_length * sin(axis_angle)
        lon = col("lon") + sign * half_length * cos(axis_angle) / cos(radians("lat"))
        return struct(lat.alias("lat"), lon.alias("lon"))

    dense_cells = moments.filter(col("positions") >= _MIN_POSITIONS)
    return dense_cells.select(
        "segment_id", endpoint(-1).alias("tail"), endpoint(1).alias("head")
    )


def predict_segments(
    pings: DataFrame,
    segments: DataFrame,
    road_index: RoadIndex,
    train_before: datetime | str,
) -> DataFrame:
    """Return the cleaned pings from ``train_before`` onwards, with ``nearest_segment`` and ``predicted_segment``.

    The prediction is the most probable segment, given its training traffic volume and the distance to its
    inferred or mapped geometry. It may be a segment missing from ``segments``. If no geometry is within the
    search radius, the prediction falls back to the nearest segment.
    """
    is_training = col("event_time") < timestamp_literal(train_before)
    coord_cols = ["latitude", "longitude"]
    has_gps_fix = (col("latitude") != 0) | (col("longitude") != 0)
    labelled = filter_valid_coordinates(pings).filter(
        is_training & has_segment_label() & has_gps_fix
    )
    train_df = materialise(
        labelled.select(
            col("segment_id_actual").alias("segment_id"), *coord_cols
        ).distinct()
    )
    lines = (
        fit_road_pieces(train_df)
        .unionByName(split_into_line_segments(segments).drop("ord"))
        .join(train_df.groupBy("segment_id").count(), "segment_id", "left")
        .groupBy("tail", "head")
        .agg(
            F.max(
                struct(log1p(zeroifnull("count")).alias("log_traffic"), "segment_id")
            ).alias("busiest")
        )
        .select("tail", "head", "busiest.*")
    )

    test_df = materialise(
        road_index.match(pings.filter(~is_training)).withColumnRenamed(
            "segment_id", "nearest_segment"
        )
    )
    log_likelihood = (
        -(_NOISE_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((col("distance_km") / _NOISE_KM) ** 2 / _NOISE_DEGREES_OF_FREEDOM)
    )
    best_matches = (
        join_lines_within_radius(
            filter_valid_coordinates(test_df).select(coord_cols).distinct(),
            lines,
            _SEARCH_RADIUS_KM,
        )
        .groupBy(coord_cols)
        .agg(
            F.max(struct(col("log_traffic") + log_likelihood, "segment_id")).alias(
                "best"
            )
        )
    )
    predicted = coalesce("best.segment_id", "nearest_segment").alias(
        "predicted_segment"
    )
    return test_df.join(best_matches, coord_cols, "left").select(
        *pings.columns, "nearest_segment", predicted
    )
