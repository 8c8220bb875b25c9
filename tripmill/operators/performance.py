"""Zone performance: trips, revenue and averages by zone name.

Every operator pre-aggregates the trips to additive totals per location id, then joins the lookup
to those totals. This avoids shuffling trips or hashing names per trip, and reduces a hot key to one
row per period like any other. Ids with the same name are merged in a second, small aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    grouping,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from tripmill.functions.trips import (
    DROPOFF_ID,
    PICKUP_ID,
    is_clean,
    month_label,
    pickup_date,
    pickup_month_start,
)
from tripmill.operators.zones import attach_zones

ZONE_NAME_COLUMNS = ("borough", "zone")
DAILY_KEY = ["trip_date", *ZONE_NAME_COLUMNS]


def trip_count_and_revenue_aggs() -> list[Column]:
    """Return the `trip_count` and `total_revenue` aggregates over trips."""
    return [
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
    ]


def additive_aggs() -> list[Column]:
    """Return additive aggregates over clean trips, storing each average as a sum and a count."""
    return [
        *trip_count_and_revenue_aggs(),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_count"),
        F.sum("tip_amount").alias("tip_sum"),
        F.count("tip_amount").alias("tip_count"),
        F.sum("trip_distance").alias("distance_sum"),
    ]


def _count_and_revenue_rollup_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("trip_count", "total_revenue")]


def _published_metric_aggs() -> list[Column]:
    """Return aggregates that compute the published metrics from `additive_aggs` output."""
    return [
        *_count_and_revenue_rollup_aggs(),
        try_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("avg_fare"),
        try_divide(F.sum("tip_sum"), F.sum("tip_count")).alias("avg_tip"),
        try_divide(F.sum("distance_sum"), F.sum("trip_count")).alias(
            "avg_trip_distance"
        ),
    ]


def aggregate_by_location(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate clean trips by `keys` and pickup id using `additive_aggs`."""
    return trips.filter(is_clean()).groupBy(*keys, PICKUP_ID).agg(*additive_aggs())


def build_daily_from_totals(
    totals: DataFrame, zones: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Build the daily table from `aggregate_by_location` output that includes `trip_date`."""
    enriched = attach_zones(totals, zones, strategy=strategy)
    return enriched.groupBy(*DAILY_KEY).agg(*_published_metric_aggs())


def daily_zone_performance(
    trips: DataFrame, zones: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Compute clean trip count, revenue and average fare, tip and distance by date, borough and zone."""
    return build_daily_from_totals(
        aggregate_by_location(trips, pickup_date()), zones, strategy
    )


def with_month(daily: DataFrame) -> DataFrame:
    """Add `trip_month`, derived from `trip_date`."""
    return daily.withColumn("trip_month", month_label("trip_date"))


def repartition_by_month(daily: DataFrame) -> DataFrame:
    """Add `trip_month` to daily zone or location rows and repartition by it."""
    num_partitions = daily.sparkSession.sparkContext.defaultParallelism
    return with_month(daily).repartition(num_partitions, "trip_month")


def build_daily_by_month(
    trips: DataFrame, zones: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Build `daily_zone_performance` with `trip_month`, partitioned to write one file per month.

    The aggregation that merges ids with the same name reuses the shuffle by month.
    """
    enriched = attach_zones(
        aggregate_by_location(trips, pickup_date()), zones, strategy=strategy
    )
    daily = (
        repartition_by_month(enriched)
        .groupBy("trip_month", *DAILY_KEY)
        .agg(*_published_metric_aggs())
    )
    return daily.select(*daily.columns[1:], "trip_month")


def monthly_zone_totals(
    daily: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Roll the daily table up to the requested months, pruning any other month partitions."""
    total_distance = F.sum(col("avg_trip_distance") * col("trip_count"))
    return (
        daily.filter(col("trip_month").between(first_month, last_month))
        .groupBy("trip_month", "borough", "zone")
        .agg(
            F.count("*").alias("active_days"),
            *_count_and_revenue_rollup_aggs(),
            (total_distance / F.sum("trip_count")).alias("avg_trip_distance"),
        )
    )


def revenue_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly zone metrics with subtotals; `level` distinguishes these from null names."""
    enriched = attach_zones(aggregate_by_location(trips, pickup_month_start()), zones)
    level = (
        when(grouping("month_start") == 1, "all")
        .when(grouping("borough") == 1, "month")
        .when(grouping("zone") == 1, "borough")
        .otherwise("zone")
    )
    return (
        enriched.rollup("month_start", "borough", "zone")
        .agg(level.alias("level"), *_published_metric_aggs())
        .filter(col("trip_count") > 0)
        .select(
            "level",
            month_label("month_start"),
            "borough",
            "zone",
            "trip_count",
            "total_revenue",
            "avg_fare",
            "avg_tip",
        )
    )


def route_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute clean trip count, revenue and average distance per pickup and drop-off zone pair."""
    routes = aggregate_by_location(trips, DROPOFF_ID)
    routes = attach_zones(routes, zones, PICKUP_ID, "pickup_")
    routes = attach_zones(routes, zones, DROPOFF_ID, "dropoff_")
    route_key = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
    return (
        routes.groupBy(*route_key)
        .agg(*_published_metric_aggs())
        .drop("avg_fare", "avg_tip")
    )


def top_zones(daily: DataFrame, count: int = 3) -> DataFrame:
    """Return the busiest zones per day and borough. Windows hold one row per zone, not per trip."""
    borough_day_window = Window.partitionBy("trip_date", "borough")
    position = row_number().over(borough_day_window.orderBy(desc("trip_count"), "zone"))
    return daily.select(
        "trip_date",
        "borough",
        position.alias("position"),
        "zone",
        "trip_count",
        "total_revenue",
        (col("trip_count") / F.sum("trip_count").over(borough_day_window)).alias(
            "trip_share"
        ),
    ).filter(col("position") <= count)


def busiest_zones(trips: DataFrame, zones: DataFrame, count: int = 3) -> DataFrame:
    """Compute `top_zones` directly from raw trips. The optimizer prunes the unused averages."""
    return top_zones(daily_zone_performance(trips, zones), count)


def weekly_trend(trips: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day totals per location. Windows hold one row per date."""
    date_window = Window.partitionBy(PICKUP_ID).orderBy(unix_date("trip_date"))
    rolling_7d = date_window.rangeBetween(-6, 0)
    lag_7d = date_window.rangeBetween(-7, -7)
    return aggregate_by_location(trips, pickup_date()).select(
        PICKUP_ID,
        "trip_date",
        "trip_count",
        "total_revenue",
        F.sum("trip_count").over(rolling_7d).alias("trips_7d"),
        F.sum("total_revenue").over(rolling_7d).alias("revenue_7d"),
        coalesce(F.sum("trip_count").over(lag_7d), lit(0)).alias("trips_week_before"),
    )


def date_location_revenue(trips: DataFrame) -> DataFrame:
    """Compute raw trip count and revenue per pickup date and id, including null keys."""
    return trips.groupBy(pickup_date(), PICKUP_ID).agg(*trip_count_and_revenue_aggs())


def raw_zone_revenue(
    trips: DataFrame,
    zones: DataFrame,
    names: Sequence[str] = ZONE_NAME_COLUMNS,
    strategy: str = "auto",
) -> DataFrame:
    """Compute raw trip count and revenue per zone, or per the lookup columns given in `names`.

    The join input has one row per id, including null, so it avoids skew under every strategy
    without needing a list of hot keys.
    """
    location_totals = trips.groupBy(PICKUP_ID).agg(*trip_count_and_revenue_aggs())
    enriched = attach_zones(location_totals, zones, strategy=strategy)
    return enriched.groupBy(*names).agg(*_count_and_revenue_rollup_aggs())
