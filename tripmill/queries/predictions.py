"""Queries that fit and apply models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.models import demand, fares, flow_rank, task_time
from tripmill.sources.event_logs import read_event_lines
from tripmill.sources.tables import read_input_table


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by a PageRank-style score over the observed trip flows."""
    return flow_rank.flow_rank(read_input_table(spark, data_dir, "trips"))


def task_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of task duration, in milliseconds per MiB of input, shuffle and spill."""
    return task_time.task_time_model(read_event_lines(spark, data_dir))


def location_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Train on each location's daily demand from January to November and forecast December."""
    trips = read_input_table(spark, data_dir, "trips")
    return demand.forecast_demand(
        trips, date(year, 1, 1), date(year, 11, 30), date(year, 12, 31)
    )


def expected_fare_model(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Train on trips before December and predict later fares to detect missing or outlier fares."""
    return fares.predict_fares(
        read_input_table(spark, data_dir, "trips"), date(year, 12, 1)
    )
