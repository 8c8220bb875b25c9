"""Data skew metrics for keys and partitions.

All metrics are computed from per-key row counts, so a hot key costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    trunc,
    unix_date,
    when,
)

from tripmill.functions.numbers import ceil_div, sum_or_zero
from tripmill.functions.trips import (
    DROPOFF_ID,
    PICKUP_ID,
    PICKUP_TIME,
    month_label,
    pickup_date,
    pickup_month_start,
)
from tripmill.operators.cleaning import row_count_and_revenue_aggs
from tripmill.plans.ordering import top_rows
from tripmill.sources.tables import create_local_dataframe

RESIZE_METHODS = ("repartition", "coalesce")


def count_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the row `count` per key combination, excluding rows with a null in any key."""
    for key in keys:
        rows = rows.filter(col(key).isNotNull())
    return rows.groupBy(*keys).count()


def _total_row_count(counts: DataFrame) -> Column:
    """Return the sum of the counts as a scalar subquery that reuses their shuffle."""
    return counts.agg(F.sum("count")).scalar()


def skew_report(rows: DataFrame, key: str = PICKUP_ID) -> DataFrame:
    """Summarize rows per key in one row: max, mean, approximate median and max-to-mean ratio."""
    ratio = F.max("count").cast("double") * F.count("*") / F.sum("count")
    return count_by_key(rows, key).agg(
        F.max("count").alias("max_key_rows"),
        avg("count").alias("avg_key_rows"),
        percentile_approx("count", 0.5, 20_000).alias("median_key_rows"),
        F.round(ratio, 2).alias("max_to_avg_ratio"),
    )


def top_keys(rows: DataFrame, key: str = PICKUP_ID, count: int = 30) -> DataFrame:
    """Return the most frequent non-null keys with their individual and cumulative row shares."""
    counts = count_by_key(rows, key)
    running_total = F.sum("count").over(Window.orderBy("position"))
    top_counts = top_rows(counts, [desc("count"), key], count).withColumn(
        "all", _total_row_count(counts)
    )
    return top_counts.select(
        "position",
        key,
        "count",
        (col("count") / col("all")).alias("share"),
        (running_total / col("all")).alias("cumulative_share"),
    )


def split_plan(
    rows: DataFrame, key: str = PICKUP_ID, partitions: int = 32
) -> DataFrame:
    """Compute the splits needed per key so that no split exceeds the average partition size."""
    counts = count_by_key(rows, key)
    splits = ceil_div(col("count") * partitions, _total_row_count(counts)).cast("int")
    with_splits = counts.withColumn("splits", splits)
    return with_splits.withColumn(
        "rows_per_split", ceil_div(col("count"), col("splits"))
    )


def hot_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least `min_share` of the trips with both location ids.

    The counts are exact. Each task emits one counter per route, no more than a frequent-items
    sketch would, and the counters merge in parallel whereas sketches merge in a single task.
    """
    counts = count_by_key(trips, PICKUP_ID, DROPOFF_ID)
    routes = counts.withColumn("total_rows", _total_row_count(counts))
    frequent_routes = routes.filter(col("count") / col("total_rows") >= min_share)
    return frequent_routes.withColumnRenamed("count", "estimated_rows")


def candidate_key_skew(trips: DataFrame) -> DataFrame:
    """Compute skew metrics for five candidate keys, rolled up from two trip count aggregations.

    The exact median stores one entry per distinct count, fewer than sqrt(2n) entries for n rows.
    """
    pickup = col(PICKUP_ID)
    dropoff = col(DROPOFF_ID)
    day = unix_date("trip_date")
    month = unix_date(trunc("trip_date", "month"))
    route_keys = {"pickup": [pickup], "dropoff": [dropoff], "route": [pickup, dropoff]}
    date_keys = {"date_pickup": [day, pickup], "month": [month]}
    zero_counts = create_local_dataframe(
        trips.sparkSession,
        [(candidate, None, None, 0) for candidate in route_keys | date_keys],
        "candidate string, first bigint, last bigint, count bigint",
    )
    counts = (
        _explode_candidate_keys(trips.groupBy(pickup, dropoff).count(), route_keys)
        .unionByName(
            _explode_candidate_keys(
                trips.groupBy(pickup_date(), pickup).count(), date_keys
            )
        )
        .unionByName(zero_counts)
        .groupBy("candidate", "first", "last")
        .agg(F.sum("count").alias("count"))
    )
    has_null = isnull("first") | isnull("last")
    key_rows = when(~has_null, col("count"))
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY key_rows)")
    return (
        counts.withColumn("key_rows", key_rows)
        .groupBy("candidate")
        .agg(
            F.count("key_rows").alias("key_count"),
            sum_or_zero(when(has_null, col("count"))).alias("null_rows"),
            F.max("key_rows").alias("max_key_rows"),
            avg("key_rows").alias("avg_key_rows"),
            median.cast("bigint").alias("median_key_rows"),
            (F.max("key_rows") / avg("key_rows")).alias("max_to_avg_ratio"),
        )
    )


def _explode_candidate_keys(
    counts: DataFrame, candidates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Explode each count into one row per candidate key of one or two integer columns."""
    key_structs = [
        struct(
            lit(name).alias("candidate"),
            columns[0].cast("bigint").alias("first"),
            columns[-1].cast("bigint").alias("last"),
        )
        for name, columns in candidates.items()
    ]
    return counts.select(inline(array(*key_structs)), "count")


def monthly_key_counts(trips: DataFrame) -> DataFrame:
    """Count rows per pickup month and pickup id. Also supports streaming DataFrames."""
    pickups = trips.filter(col(PICKUP_TIME).isNotNull()).select(
        pickup_month_start(), PICKUP_ID
    )
    return count_by_key(pickups, "month_start", PICKUP_ID)


def monthly_key_skew(counts: DataFrame) -> DataFrame:
    """Find each month's hottest pickup id in `monthly_key_counts`, breaking ties by lowest id."""
    sort_key = struct(-col("count"), PICKUP_ID)
    return counts.groupBy(month_label("month_start")).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("key_count"),
        min_by(PICKUP_ID, sort_key).alias("hot_key"),
        F.max("count").alias("max_key_rows"),
        (F.max("count") / avg("count")).alias("max_to_avg_ratio"),
    )


def partition_balance(
    rows: DataFrame, key: str = PICKUP_ID, partitions: int = 32
) -> DataFrame:
    """Return each key's partition id and that partition's row count under hash partitioning.

    A key's count hashes to the same partition as its rows, so only the counts are shuffled.
    """
    counts = rows.groupBy(key).count()
    partitioned = counts.repartition(partitions, key).select(
        key, col("count").alias("key_rows"), spark_partition_id().alias("partition_id")
    )
    with_totals = partitioned.withColumn(
        "partition_rows", F.sum("key_rows").over(Window.partitionBy("partition_id"))
    )
    ratio = col("partition_rows") * partitions / _total_row_count(counts)
    return with_totals.withColumn("partition_to_avg_ratio", ratio)


def resize(rows: DataFrame, method: str, partitions: int) -> DataFrame:
    """Repartition evenly into `partitions`, or coalesce to at most that many, based on `method`."""
    if method not in RESIZE_METHODS:
        raise ValueError(f"method must be one of {RESIZE_METHODS}, not {method!r}")
    return (
        rows.repartition(partitions)
        if method == "repartition"
        else rows.coalesce(partitions)
    )


def partition_totals(trips: DataFrame) -> DataFrame:
    """Return one row with the non-empty partition count, max partition rows and overall totals."""
    with_partition_id = trips.select(
        spark_partition_id().alias("partition_id"), "total_amount"
    )
    return (
        with_partition_id.groupBy("partition_id")
        .agg(*row_count_and_revenue_aggs())
        .agg(
            F.count("*").cast("int").alias("partitions"),
            coalesce(F.max("rows"), lit(0)).alias("max_partition_rows"),
            sum_or_zero("rows").alias("rows"),
            F.sum("revenue").alias("revenue"),
        )
    )


def bucket_counts(rows: DataFrame, key: str, num_buckets: int = 10) -> DataFrame:
    """Count rows by integer key modulo `num_buckets`. Each task shuffles one count per bucket."""
    return rows.groupBy(pmod(key, num_buckets).alias("bucket")).count()
