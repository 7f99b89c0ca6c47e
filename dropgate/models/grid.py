"""Outlier-robust regression from latitude and longitude to grid coordinates.

At city scale, a map projection is affine to within a few feet. The fit uses iteratively
reweighted least squares: each iteration is one aggregation of weighted moments, and only those
dozen or so numbers are collected to the driver.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hypot,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from dropgate.feeds import listings
from dropgate.functions.arrays import evaluate_once
from dropgate.models.imputation import is_held_out
from dropgate.reports.audits import SERVICE_AREA, BoundingBox
from dropgate.sources.scratch import materialize

_COORDINATE_COLUMNS = ("latitude", "longitude", "easting", "northing")
# The fit has converged once the median error is at least this fraction of its previous value.
_CONVERGENCE_THRESHOLD = 0.9
# Points more than this many IQRs beyond a quartile get negligible weight in the first iteration.
_OUTLIER_IQR_MULTIPLIER = 3
# In later iterations, a point with this many times the median error gets a quarter of the weight.
_RESIDUAL_TOLERANCE = 3
# Grid coordinates are integers, so rounding limits the accuracy that can be expected.
_MIN_ERROR = 0.5


@dataclass(frozen=True)
class GridMap:
    """Affine map: ``(1, latitude, longitude)``, relative to ``origin``, times the 3x2 ``weights``."""

    origin: tuple[float, float]
    weights: np.ndarray

    def predict(self) -> list[Column]:
        terms = _build_regression_terms(self.origin)
        return [
            sum(t * float(w) for t, w in zip(terms, axis)) for axis in self.weights.T
        ]

    def error(self) -> Column:
        easting, northing = self.predict()
        return hypot(easting - col("easting"), northing - col("northing"))


def fit_grid_map(points: DataFrame) -> GridMap | None:
    """Fit a map to the four coordinate columns, scanning ``points`` once or twice per iteration."""
    quartile_exprs = [
        percentile_approx(name, [0.25, 0.5, 0.75]) for name in _COORDINATE_COLUMNS
    ]
    quartiles = points.agg(*quartile_exprs).first()
    if quartiles[0] is None:
        return None
    origin = (quartiles[0][1], quartiles[1][1])
    is_inlier = lit(True)
    for name, (q1, _, q3) in zip(_COORDINATE_COLUMNS, quartiles):
        is_inlier &= col(name).between(
            q1 - _OUTLIER_IQR_MULTIPLIER * (q3 - q1),
            q3 + _OUTLIER_IQR_MULTIPLIER * (q3 - q1),
        )
    grid_map = _fit_weighted_least_squares(
        points, origin, when(is_inlier, 1.0).otherwise(1e-12)
    )
    previous_error = float("inf")
    # Always terminates: continuing requires a 10% drop in the error, which has a lower bound.
    while True:
        error = max(
            points.agg(percentile_approx(grid_map.error(), 0.5)).first()[0], _MIN_ERROR
        )
        if not error < _CONVERGENCE_THRESHOLD * previous_error:
            return grid_map
        weight = (1 + (grid_map.error() / (_RESIDUAL_TOLERANCE * error)) ** 2) ** -2
        grid_map = _fit_weighted_least_squares(points, origin, weight)
        previous_error = error


def _build_regression_terms(origin: tuple[float, float]) -> list[Column]:
    return [lit(1.0), col("latitude") - origin[0], col("longitude") - origin[1]]


def _fit_weighted_least_squares(
    points: DataFrame, origin: tuple[float, float], weight: Column
) -> GridMap:
    terms = _build_regression_terms(origin)
    factors = product(terms, [*terms, col("easting"), col("northing")])
    sums = [F.sum(col("weight") * left * right) for left, right in factors]
    moments = np.array(points.withColumn("weight", weight).agg(*sums).first()).reshape(
        3, 5
    )
    return GridMap(
        origin, np.linalg.lstsq(moments[:, :3], moments[:, 3:], rcond=None)[0]
    )


def impute_grid(raw: DataFrame, area: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Predict grid coordinates for rows in ``area`` that are held out or are missing them."""
    coordinate_exprs = [
        listings.parse_latitude(),
        listings.parse_longitude(),
        listings.parse_easting(),
        listings.parse_northing(),
    ]
    coordinates = struct(
        *[
            value.alias(name)
            for value, name in zip(coordinate_exprs, _COORDINATE_COLUMNS)
        ]
    )
    parsed = raw.withColumn("held_out", is_held_out()).withColumn(
        "at", evaluate_once(coordinates)
    )
    df = parsed.select("row_id", "held_out", "at.*")
    df = df.filter(area.contains(col("latitude"), col("longitude")))
    df = df.withColumn("labelled", isnotnull("easting") & isnotnull("northing"))
    is_training = col("labelled") & ~col("held_out")
    # Deduplicate the points so that a frequently repeated outlier can't dominate the fit.
    points = materialize(
        df.filter(is_training).select(*_COORDINATE_COLUMNS).distinct(), "grid-points"
    )
    grid_map = fit_grid_map(points)
    easting, northing = (
        grid_map.predict() if grid_map else [lit(None).cast("double")] * 2
    )
    return df.filter(~is_training).select(
        "row_id",
        "held_out",
        "labelled",
        easting.alias("predicted_easting"),
        northing.alias("predicted_northing"),
    )
