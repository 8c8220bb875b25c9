"""Data quality checks on source files and outputs: duplicates, late data, reconciliation and diffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    least,
    lit,
    month,
    regexp_extract,
    size,
    struct,
    when,
    year,
)

from tripmill.functions.numbers import sum_or_zero
from tripmill.functions.trips import (
    DROPOFF_ID,
    PICKUP_ID,
    PICKUP_TIME,
    is_clean,
    month_label,
    pickup_date,
    pickup_month_start,
)
from tripmill.operators.cleaning import mark_reissued, row_count_and_revenue_aggs
from tripmill.operators.performance import (
    DAILY_KEY,
    build_daily_from_totals,
    aggregate_by_location,
)
from tripmill.plans.joins import filter_in_list
from tripmill.plans.lineage import materialize
from tripmill.plans.repeats import group_duplicate_candidates

_FILE_MONTH_PATTERN = r"([0-9]{4})-(0[1-9]|1[0-2])"


def delivery_summary(trips: DataFrame) -> DataFrame:
    """Return the row count, pickup time range and revenue of each monthly file."""
    row_count, revenue = row_count_and_revenue_aggs()
    min_pickup = F.min(PICKUP_TIME).alias("min_pickup")
    max_pickup = F.max(PICKUP_TIME).alias("max_pickup")
    return trips.groupBy("source_file").agg(row_count, min_pickup, max_pickup, revenue)


def schema_drift_coverage(trips: DataFrame) -> DataFrame:
    """Report each monthly file's coverage of the columns that differ between yearly schemas."""
    return trips.groupBy("source_file").agg(
        count("*").alias("rows"),
        F.sum("passenger_count").alias("passengers"),
        count("airport_fee").alias("airport_fee_rows"),
        count("cbd_congestion_fee").alias("cbd_fee_rows"),
    )


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Find groups of rows that are identical in every column except `source_file`.

    Each task partially aggregates duplicates into a count and a set of source files. Spark sorts
    whole rows to run `collect_set`, so only trips that share a hash with another are aggregated.
    """
    output_columns = [
        PICKUP_TIME,
        "tpep_dropoff_datetime",
        PICKUP_ID,
        DROPOFF_ID,
        "total_amount",
    ]
    key_columns = [name for name in trips.columns if name != "source_file"]
    return (
        group_duplicate_candidates(trips, key_columns)
        .agg(count("*").alias("copies"), collect_set("source_file").alias("sources"))
        .filter(col("copies") > 1)
        .select(
            *output_columns,
            "copies",
            size("sources").cast("bigint").alias("files"),
            array_min("sources").alias("first_file"),
        )
    )


def late_trips(trips: DataFrame) -> DataFrame:
    """Count rows per monthly file and pickup month, with their arrival delay in months."""
    file_year, file_month = (
        regexp_extract("source_file", _FILE_MONTH_PATTERN, group_index).try_cast("int")
        for group_index in (1, 2)
    )
    months_late = (
        (file_year - year("month_start")) * 12 + file_month - month("month_start")
    )
    return (
        trips.groupBy("source_file", pickup_month_start())
        .agg(count("*").alias("rows"), count_if(is_clean()).alias("clean_rows"))
        .select(
            "source_file",
            month_label("month_start"),
            months_late.alias("months_late"),
            "rows",
            "clean_rows",
        )
    )


def reconcile_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Reconcile monthly totals: raw - rejected + fan-out from duplicate lookup ids = curated."""
    grouped_trips = trips.groupBy(
        pickup_month_start(), PICKUP_ID, is_clean().alias("clean")
    )
    lookup_fanout = zones.groupBy(col("locationid").alias(PICKUP_ID)).agg(
        (count("*") - 1).alias("extra")
    )
    clean_flag = col("clean")
    extra_matches = coalesce("extra", lit(0))
    # Excluded rows get a null weight rather than 0, because 0 times a NaN total is still NaN.
    weights = {
        "raw": lit(1),
        "rejected": when(~clean_flag, 1),
        "fanout": when(clean_flag & (extra_matches > 0), extra_matches),
        "curated": when(clean_flag, extra_matches + 1),
    }
    weighted_sums = [
        sum_or_zero(weight * col(measure)).alias(f"{name}_{measure}")
        for name, weight in weights.items()
        for measure in ("rows", "revenue")
    ]
    joined = grouped_trips.agg(*row_count_and_revenue_aggs()).join(
        lookup_fanout, PICKUP_ID, "left"
    )
    return joined.groupBy(month_label("month_start")).agg(*weighted_sums)


def delivery_diff(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows per file in `updates`, comparing them as multisets."""
    existing_trips = filter_in_list(trips, updates.select("source_file")).withColumn(
        "is_new", lit(False)
    )
    return (
        existing_trips.unionByName(updates.withColumn("is_new", lit(True)))
        .groupBy(*trips.columns)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy("source_file")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.sum(least("old", "new")).alias("unchanged_rows"),
        )
        .withColumns(
            {
                "removed_rows": col("old_rows") - col("unchanged_rows"),
                "added_rows": col("new_rows") - col("unchanged_rows"),
            }
        )
    )


def daily_table_diff(
    old: DataFrame, new: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return the groups "added", "removed" or "changed" between two daily tables.

    Revenues are treated as equal if they are within `tolerance` or both NaN.
    """

    def select_diff_columns(daily: DataFrame, prefix: str) -> DataFrame:
        measures = daily.select(struct(*DAILY_KEY), "trip_count", "total_revenue")
        return measures.toDF("key", f"{prefix}_count", f"{prefix}_revenue")

    old_revenue = col("old_revenue")
    new_revenue = col("new_revenue")
    same_revenue = old_revenue.eqNullSafe(new_revenue) | (
        F.abs(new_revenue - old_revenue) <= tolerance
    )
    change_type = (
        when(isnull("old_count"), "added")
        .when(isnull("new_count"), "removed")
        .when((col("old_count") == col("new_count")) & same_revenue, None)
        .otherwise("changed")
    )
    return (
        select_diff_columns(old, "old")
        .join(select_diff_columns(new, "new"), "key", "full")
        .select(
            "key.*",
            change_type.alias("change"),
            "old_count",
            "new_count",
            old_revenue,
            new_revenue,
        )
        .filter(col("change").isNotNull())
    )


def reissue_impact(trips: DataFrame, updates: DataFrame, zones: DataFrame) -> DataFrame:
    """Diff the daily table before and after applying `updates`. The trips are read once."""
    current_totals = materialize(
        aggregate_by_location(mark_reissued(trips, updates), "reissued", pickup_date())
    )
    unaffected_totals = current_totals.filter(~col("reissued")).drop("reissued")
    updated_totals = unaffected_totals.unionByName(
        aggregate_by_location(updates, pickup_date())
    )
    return daily_table_diff(
        build_daily_from_totals(current_totals, zones),
        build_daily_from_totals(updated_totals, zones),
    )
