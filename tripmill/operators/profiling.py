"""Profiling of the raw input, before any cleaning or tuning."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from tripmill.functions.numbers import is_finite, sum_or_zero
from tripmill.functions.trips import (
    DROPOFF_ID,
    PICKUP_ID,
    PICKUP_TIME,
    is_clean,
    month_label,
    pickup_date,
    pickup_month_start,
)
from tripmill.plans.ordering import top_rows
from tripmill.sources.tables import create_local_dataframe

QUANTILE_MEASURES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")

_OVERVIEW_SCHEMA = (
    "section string, position int, locationid bigint, borough string, zone string, "
    "n bigint, pickup_time timestamp_ntz"
)
# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# At this size, the normalized rank error is within 0.04% for 99% of quantiles.
_KLL_SIZE = 8000
_MERGE_SALT_BUCKETS = 64


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return each table's name and row count as `table` and `rows`."""
    counts = [
        df.agg(lit(name).alias("table"), F.count("*").alias("rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def get_pickup_time_range(trips: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest pickup times."""
    return trips.agg(
        F.min(PICKUP_TIME).alias("min_pickup"), F.max(PICKUP_TIME).alias("max_pickup")
    )


def get_top_pickup_locations(trips: DataFrame, count: int = 25) -> DataFrame:
    """Return the most frequent pickup ids. Null is included because it can also skew a shuffle."""
    return top_rows(trips.groupBy(PICKUP_ID).count(), [desc("count"), PICKUP_ID], count)


def zone_sample(zones: DataFrame, count: int = 10) -> DataFrame:
    """Return the first `count` rows of the zone lookup, ordered by location id."""
    columns = ["locationid", "borough", "zone"]
    return top_rows(zones.select(*columns), columns, count)


def dataset_overview(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Combine the profiles above as sections of one table. No trip column is read twice."""
    default_position = lit(1).alias("position")
    sections = [
        create_local_dataframe(trips.sparkSession, [], _OVERVIEW_SCHEMA),
        trips.agg(
            lit("input_files").alias("section"),
            default_position,
            count_distinct("source_file").alias("n"),
        ),
        count_table_rows(trip_rows=trips, zone_rows=zones)
        .toDF("section", "n")
        .select("*", default_position),
        get_pickup_time_range(trips)
        .unpivot([], None, "section", "pickup_time")
        .select("*", default_position),
        get_top_pickup_locations(trips)
        .toDF("position", "locationid", "n")
        .withColumn("section", lit("top_pickup")),
        zone_sample(zones).withColumn("section", lit("zone_sample")),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)


def _merge_salt() -> Column:
    """Return a salt for the first sketch merge, so a hot key is spread across tasks."""
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")


def key_cardinality(trips: DataFrame) -> DataFrame:
    """Estimate distinct routes, date-location pairs and pickup times, per file and overall.

    One scan builds HyperLogLog sketches per file, and the overall row merges them.
    """
    keys = {
        "routes": (col(PICKUP_ID), col(DROPOFF_ID)),
        "date_locations": (pickup_date(), col(PICKUP_ID)),
        "pickup_times": (col(PICKUP_TIME),),
    }
    hashes = [
        when(
            columns[0].isNotNull() & columns[-1].isNotNull(), xxhash64(*columns)
        ).alias(name)
        for name, columns in keys.items()
    ]
    merge_aggs = [
        sum_or_zero("rows").alias("rows"),
        *(hll_union_agg(key).alias(key) for key in keys),
    ]
    file_sketches = (
        trips.select("source_file", _merge_salt(), *hashes)
        .groupBy("source_file", "lane")
        .agg(
            F.count("*").alias("rows"),
            *(hll_sketch_agg(key, _HLL_BITS).alias(key) for key in keys),
        )
        .groupBy("source_file")
        .agg(lit("file").alias("scope"), *merge_aggs)
    )
    overall_sketches = file_sketches.agg(lit("all").alias("scope"), *merge_aggs)
    return file_sketches.unionByName(overall_sketches, allowMissingColumns=True).select(
        "scope",
        "source_file",
        "rows",
        *(hll_sketch_estimate(key).alias(key) for key in keys),
    )


def monthly_quantiles(
    trips: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate monthly quantiles of the finite values of clean trips using KLL sketches.

    Each quantile is an observed value. The sketches are randomised, so reruns may differ slightly.
    """
    finite_measures = [
        when(is_finite(name), col(name)).alias(name) for name in measures
    ]
    probabilities = lit([percent / 100 for percent in percents])
    quantiles = kll_sketch_get_quantile_double("sketch", probabilities)
    return (
        trips.filter(is_clean())
        .select(pickup_month_start(), _merge_salt(), *finite_measures)
        .groupBy("month_start", "lane")
        .agg(*(kll_sketch_agg_double(name, _KLL_SIZE).alias(name) for name in measures))
        .unpivot("month_start", list(measures), "measure", "sketch")
        .groupBy("month_start", "measure")
        .agg(kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
        .withColumn("n", kll_sketch_get_n_double("sketch"))
        .select("*", posexplode(when(col("n") > 0, quantiles)).alias("index", "value"))
        .select(
            month_label("month_start"),
            "measure",
            get(lit(list(percents)), "index").alias("percent"),
            "n",
            "value",
        )
    )
