"""Filters that split trips into valid and rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripmill.functions.trips import (
    cleaning_outcome,
    is_clean,
    month_label,
    pickup_date,
)
from tripmill.plans.joins import flag_in_list


def clean_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a pickup time and location, a positive distance and no negative total.

    Adds `trip_date` and `trip_month`. Duplicates, unknown locations and outlier years are kept.
    """
    date_columns = {
        "trip_date": pickup_date(),
        "trip_month": month_label(pickup_date()),
    }
    return trips.filter(is_clean()).withColumns(date_columns)


def get_rejected_trips(trips: DataFrame) -> DataFrame:
    """Return the rows that `clean_trips` drops, with the first failed rule as `outcome`."""
    return trips.filter(~is_clean()).withColumn("outcome", cleaning_outcome())


def mark_reissued(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Add a `reissued` flag, true if `updates` has a new version of the row's monthly file."""
    return flag_in_list(trips, updates.select("source_file"), "reissued")


def row_count_and_revenue_aggs() -> list[Column]:
    """Return the row count and revenue aggregates used to reconcile any set of trips."""
    return [count("*").alias("rows"), F.sum("total_amount").alias("revenue")]
