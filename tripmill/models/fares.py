"""Predict a trip's expected fare from its distance, hour and route.

The model has three additive components, each fitted to the residuals of the previous ones:

1. a least-squares regression of fare on distance;
2. a correction per distance bucket and hour of day, for traffic and nonlinear meter rates;
3. a linear correction per route, which captures flat fares.

Corrections based on few trips are shrunk towards 0, and are 0 for groups unseen in training.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    get,
    hour,
    isnotnull,
    lit,
    log2,
    var_pop,
)

from tripmill.functions.trips import DROPOFF_ID, PICKUP_ID, PICKUP_TIME, is_clean
from tripmill.plans.joins import join_group_aggregates

MAX_DISTANCE = 100
MAX_FARE = 1000

_BANDS_PER_DOUBLING = 4
_MAX_CELLS = (MAX_DISTANCE + 1).bit_length() * _BANDS_PER_DOUBLING * 24
# Priors that shrink corrections towards 0: a trip pseudo-count and a ridge penalty in miles^2.
_PRIOR_TRIPS = 20
_PRIOR_SPREAD = 50
_ROUTE_KEY = [PICKUP_ID, DROPOFF_ID]


def _cell() -> Column:
    distance_bucket = floor(log2(1 + col("trip_distance")) * _BANDS_PER_DOUBLING)
    return (distance_bucket * 24 + hour(PICKUP_TIME)).cast("int")


@dataclass(frozen=True)
class BaseFareModel:
    """The first two components: a linear fit and a correction per (distance bucket, hour) cell."""

    base: float
    per_mile: float
    corrections: list[float]

    def fare(self) -> Column:
        """Return the predicted fare before the route correction."""
        correction = get(lit(np.array(self.corrections)), _cell())
        return self.base + self.per_mile * col("trip_distance") + correction


def predict_fares(trips: DataFrame, score_from: date) -> DataFrame:
    """Train on plausible fares before `score_from` and add `predicted_fare` to trips from then on.

    Only clean trips up to `MAX_DISTANCE` are used. Predictions are null without training data.
    """
    fare = col("fare_amount")
    distance = col("trip_distance")
    valid_df = trips.filter(is_clean() & (distance <= MAX_DISTANCE))
    valid_df = valid_df.select(PICKUP_TIME, *_ROUTE_KEY, distance, fare)
    in_scoring_period = col(PICKUP_TIME) >= lit(score_from).cast("timestamp_ntz")
    train_df = valid_df.filter(~in_scoring_period & (fare > 0) & (fare <= MAX_FARE))
    scoring_df = valid_df.filter(in_scoring_period)

    base_model = _fit_base_model(train_df)
    if base_model is None:
        return scoring_df.withColumn("predicted_fare", lit(None).cast("double"))
    route_correction = coalesce(col("offset") + col("slope") * distance, lit(0.0))
    return join_group_aggregates(
        scoring_df, _fit_route_residuals(train_df, base_model), _ROUTE_KEY, how="left"
    ).select(
        *valid_df.columns,
        (base_model.fare() + route_correction).alias("predicted_fare")
    )


def _fit_base_model(train_df: DataFrame) -> BaseFareModel | None:
    """Fit the base model from per-cell moments, collecting at most `_MAX_CELLS` rows."""
    cell_stats = train_df.groupBy(_cell()).agg(
        count("*"),
        avg("trip_distance"),
        avg("fare_amount"),
        var_pop("trip_distance"),
        covar_pop("trip_distance", "fare_amount"),
    )
    moments = np.array(sorted(cell_stats.collect()))
    if not moments.size:
        return None
    cell_ids, trip_counts, distance, fare, variance, covariance = moments.T
    mean_distance, mean_fare = np.average([distance, fare], axis=1, weights=trip_counts)
    centered_distance = distance - mean_distance
    total_variance = np.average(variance + centered_distance**2, weights=trip_counts)
    total_covariance = np.average(
        covariance + centered_distance * (fare - mean_fare), weights=trip_counts
    )
    per_mile = total_covariance / total_variance if total_variance > 1e-12 else 0.0
    base_fare = mean_fare - per_mile * mean_distance
    corrections = np.zeros(_MAX_CELLS)
    residuals = fare - base_fare - per_mile * distance
    corrections[cell_ids.astype(int)] = (
        residuals * trip_counts / (trip_counts + _PRIOR_TRIPS)
    )
    return BaseFareModel(float(base_fare), float(per_mile), corrections.tolist())


def _fit_route_residuals(train_df: DataFrame, base_model: BaseFareModel) -> DataFrame:
    """Fit a per-route ridge regression (`offset`, `slope`) to the base model's residuals."""
    trip_count = count("*")
    distance_sum_sq = var_pop("trip_distance") * trip_count
    slope = (
        covar_pop("trip_distance", "left_over")
        * trip_count
        / (distance_sum_sq + _PRIOR_SPREAD)
    )
    offset = avg("left_over") - slope * avg("trip_distance")
    shrinkage_factor = trip_count / (trip_count + _PRIOR_TRIPS)
    return (
        train_df.filter(isnotnull(DROPOFF_ID))
        .withColumn("left_over", col("fare_amount") - base_model.fare())
        .groupBy(*_ROUTE_KEY)
        .agg(
            (offset * shrinkage_factor).alias("offset"),
            (slope * shrinkage_factor).alias("slope"),
        )
    )
