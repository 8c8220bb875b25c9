"""Exact ranks and percentiles of trip totals within their pickup location.

Ranks are computed from counts per distinct total rather than from individual trips, which avoids
sorting the busiest location in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tripmill.functions.numbers import ceil_div
from tripmill.functions.trips import PICKUP_ID, PICKUP_TIME, is_clean
from tripmill.plans.joins import join_group_aggregates, fits_broadcast_by_row_count
from tripmill.plans.quantiles import (
    count_values,
    rank_value_counts,
    rank_values,
    value_at_rank,
)

_TOTAL_AMOUNT = "total_amount"


def _select_finite_totals(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter(is_clean() & (col(_TOTAL_AMOUNT) < float("inf")))
    return valid_trips.select(PICKUP_TIME, PICKUP_ID, _TOTAL_AMOUNT)


def total_percentiles(
    trips: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of the finite totals of clean trips, per pickup id."""
    percentiles = [
        value_at_rank(_TOTAL_AMOUNT, ceil_div(col("group_rows") * percent, 100)).alias(
            f"p{percent}_total"
        )
        for percent in percents
    ]
    ranked = rank_values(_select_finite_totals(trips), [PICKUP_ID], _TOTAL_AMOUNT)
    return ranked.groupBy(PICKUP_ID).agg(
        F.sum("value_rows").alias("trip_count"),
        *percentiles,
        F.max(_TOTAL_AMOUNT).alias("max_total"),
    )


def rank_in_location(trips: DataFrame) -> DataFrame:
    """Rank clean trips with finite totals by descending total within each pickup location."""
    totals = _select_finite_totals(trips)
    rows_above = col("group_rows") - col("rows_below") - col("value_rows")
    value_counts = count_values(totals, [PICKUP_ID], _TOTAL_AMOUNT)
    ranks = rank_value_counts(value_counts, [PICKUP_ID], _TOTAL_AMOUNT).select(
        PICKUP_ID,
        _TOTAL_AMOUNT,
        "value_rows",
        col("group_rows").alias("location_trips"),
        (col("group_sum") / col("group_rows")).alias("location_avg_total"),
        (rows_above + 1).alias("total_rank"),
    )
    if fits_broadcast_by_row_count(ranks, value_counts.n_rows):
        ranked = totals.join(broadcast(ranks), [PICKUP_ID, _TOTAL_AMOUNT])
    else:
        ranked = join_group_aggregates(
            totals, ranks, [PICKUP_ID, _TOTAL_AMOUNT], "value_rows"
        )
    return ranked.select(
        *totals.columns, "location_trips", "location_avg_total", "total_rank"
    )
