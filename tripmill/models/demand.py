"""Forecast daily demand per pickup location."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tripmill.functions.numbers import sum_or_zero
from tripmill.functions.trips import PICKUP_ID, is_clean, pickup_date
from tripmill.plans.lineage import materialize

_WEEKDAYS = range(7)


def forecast_demand(
    trips: DataFrame, train_from: date, train_to: date, forecast_to: date
) -> DataFrame:
    """Return predicted and actual clean trip counts per location for each day after `train_to`.

    Each location's weekday means are shrunk towards its overall mean scaled by the pooled weekday
    seasonality of all locations. The James-Stein weight on the location's own pattern grows with
    its signal-to-noise ratio. All aggregations sum integers, so results are deterministic.
    """
    n_train_days = (train_to - train_from).days + 1
    if n_train_days < 14 or forecast_to <= train_to:
        raise ValueError(
            "need two weeks to train on and at least one later day to forecast"
        )
    day_counts = Counter(
        (train_from + timedelta(offset)).weekday() for offset in range(n_train_days)
    )

    trip_date = col("trip_date")
    count = col("count")
    is_training = trip_date <= train_to
    weekday_trips = [
        sum_or_zero(when(is_training & (F.weekday(trip_date) == weekday), count))
        for weekday in _WEEKDAYS
    ]
    location_stats = materialize(
        trips.filter(is_clean() & pickup_date().between(train_from, forecast_to))
        .groupBy(PICKUP_ID, pickup_date())
        .count()
        .groupBy(PICKUP_ID)
        .agg(
            F.sum(when(is_training, count)).alias("trips"),
            array(*weekday_trips).alias("weekday_trips"),
            F.sum(when(is_training, count.cast("decimal(18)") * count)).alias(
                "squares"
            ),
            map_from_entries(
                collect_list(when(~is_training, struct(trip_date, count)))
            ).alias("actual"),
        )
        .filter(isnotnull("trips"))
    )
    weekday_sums = [col("weekday_trips")[weekday] for weekday in _WEEKDAYS]
    pooled_sums = location_stats.agg(*map(sum_or_zero, weekday_sums)).first()

    local_means = [weekday_sums[weekday] / day_counts[weekday] for weekday in _WEEKDAYS]
    prior_means = [
        col("trips")
        * (pooled_sums[weekday] / max(sum(pooled_sums), 1) / day_counts[weekday])
        for weekday in _WEEKDAYS
    ]
    explained_sum_sq = sum(
        local_means[weekday] * weekday_sums[weekday] for weekday in _WEEKDAYS
    )
    residual_variance = (col("squares").cast("double") - explained_sum_sq) / (
        n_train_days - 7
    )
    deviation_sum_sq = sum(
        day_counts[weekday] * (local_means[weekday] - prior_means[weekday]) ** 2
        for weekday in _WEEKDAYS
    )
    # The weekday deviations have p = 6 degrees of freedom, so the James-Stein factor p - 2 is 4.
    weight = greatest(lit(0.0), 1 - try_divide(4 * residual_variance, deviation_sum_sq))
    models = location_stats.select(
        PICKUP_ID,
        "actual",
        least(weight, lit(1.0)).alias("weight"),
        array(*local_means).alias("own"),
        array(*prior_means).alias("shared"),
    )
    horizon = sequence(lit(train_to + timedelta(1)), lit(forecast_to))
    local_mean = get("own", F.weekday(trip_date))
    prior_mean = get("shared", F.weekday(trip_date))
    return models.withColumn("trip_date", explode(horizon)).select(
        PICKUP_ID,
        trip_date,
        coalesce(try_element_at("actual", trip_date), lit(0)).alias("actual_trips"),
        (col("weight") * local_mean + (1 - col("weight")) * prior_mean).alias(
            "predicted_trips"
        ),
    )
