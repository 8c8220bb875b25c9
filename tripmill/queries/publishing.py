"""Queries that publish, incrementally update and read the daily zone performance table."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.jobs import daily
from tripmill.jobs.incremental import DailyStore
from tripmill.operators import quality
from tripmill.operators.zones import upsert_zone_release
from tripmill.queries.data_quality import ZONE_LOOKUP_UPSERT_SQL
from tripmill.queries.sql_parts import (
    DAILY_SQL_TEMPLATE,
    ENRICHED_TRIPS_CTE,
    UPDATED_TRIPS_SUBQUERY,
)
from tripmill.sources.storage import create_temp_folder
from tripmill.sources.tables import read_input_table, table_path
from tripmill.sources.zone_files import parse_zone_lines


def _publish(
    spark: SparkSession, data_dir: str, folder: str, variant: str
) -> DataFrame:
    trips_path = table_path(data_dir, "trips")
    zones_path = table_path(data_dir, "zones")
    run = daily.publish_daily(
        spark, trips_path, zones_path, f"{folder}/daily", variant, f"{folder}/runs"
    )
    return run.result


def daily_zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job to publish daily trip counts, revenue and averages per zone."""
    return _publish(spark, data_dir, create_temp_folder(spark, "daily"), "baseline")


DAILY_ZONE_PERFORMANCE_SQL = DAILY_SQL_TEMPLATE.format(trips="trips", zones="zones")


def daily_zone_performance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with output partitioned by month to enable partition pruning."""
    return _publish(spark, data_dir, create_temp_folder(spark, "daily"), "optimized")


DAILY_ZONE_PERFORMANCE_MONTHLY_SQL = f"""
SELECT *, strftime(trip_date, '%Y-%m') AS trip_month FROM ({DAILY_ZONE_PERFORMANCE_SQL})
"""


def curated_month_read(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2025-01",
    last_month: str = "2025-03",
) -> DataFrame:
    """Publish by month, then compute monthly zone totals from only the requested partitions."""
    folder = create_temp_folder(spark, "daily")
    _publish(spark, data_dir, folder, "optimized")
    return daily.read_monthly_totals(spark, f"{folder}/daily", first_month, last_month)


CURATED_MONTH_READ_SQL = f"""
WITH {ENRICHED_TRIPS_CTE}
SELECT trip_month, borough, zone, count(DISTINCT trip_date) AS active_days, count(*) AS trip_count,
       sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_trip_distance
FROM named WHERE trip_month BETWEEN '2025-01' AND '2025-03' GROUP BY ALL
"""


def incremental_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load one, three, then all monthly files, and rerun to exercise idempotency."""
    trips = read_input_table(spark, data_dir, "trips")
    zones = read_input_table(spark, data_dir, "zones")
    store = DailyStore(spark, create_temp_folder(spark, "store"))
    source_files = trips.select("source_file").distinct().orderBy("source_file")
    first_files = [row.source_file for row in source_files.take(3)]
    for available_files in (first_files[:1], first_files):
        store.load_new(trips.filter(trips.source_file.isin(available_files)), zones)
    store.load_new(trips, zones)
    store.load_new(trips, zones)
    return store.read().drop("trip_month")


INCREMENTAL_MONTH_LOAD_SQL = DAILY_ZONE_PERFORMANCE_SQL


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table, then upsert reissued and new monthly files."""
    zones = read_input_table(spark, data_dir, "zones")
    store = DailyStore(spark, create_temp_folder(spark, "store"))
    store.replace_files(read_input_table(spark, data_dir, "trips"), zones)
    store.replace_files(read_input_table(spark, data_dir, "trip_updates"), zones)
    return store.read().drop("trip_month")


REPLACE_REISSUED_MONTHS_SQL = DAILY_SQL_TEMPLATE.format(
    trips=UPDATED_TRIPS_SUBQUERY, zones="zones"
)


def republish_renamed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table, then apply the updated zone lookup without rereading trips."""
    zones = read_input_table(spark, data_dir, "zones")
    zone_updates = parse_zone_lines(read_input_table(spark, data_dir, "zone_lines"))
    store = DailyStore(spark, create_temp_folder(spark, "store"))
    store.replace_files(read_input_table(spark, data_dir, "trips"), zones)
    store.rename_zones(upsert_zone_release(zones, zone_updates))
    return store.read().drop("trip_month")


REPUBLISH_RENAMED_ZONES_SQL = DAILY_SQL_TEMPLATE.format(
    trips="trips", zones=f"({ZONE_LOOKUP_UPSERT_SQL})"
)


def curated_output_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily aggregates that the trip updates add, remove or change."""
    tables = (
        read_input_table(spark, data_dir, name)
        for name in ("trips", "trip_updates", "zones")
    )
    return quality.reissue_impact(*tables)


CURATED_OUTPUT_DIFF_SQL = f"""
SELECT coalesce(o.trip_date, n.trip_date) AS trip_date, coalesce(o.borough, n.borough) AS borough,
       coalesce(o.zone, n.zone) AS zone,
       CASE WHEN o.trip_count IS NULL THEN 'added' WHEN n.trip_count IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.trip_count AS old_count, n.trip_count AS new_count,
       o.total_revenue AS old_revenue, n.total_revenue AS new_revenue
FROM ({DAILY_ZONE_PERFORMANCE_SQL}) o FULL JOIN ({REPLACE_REISSUED_MONTHS_SQL}) n
  ON o.trip_date = n.trip_date AND o.borough IS NOT DISTINCT FROM n.borough
 AND o.zone IS NOT DISTINCT FROM n.zone
WHERE o.trip_count IS DISTINCT FROM n.trip_count
   OR isnan(o.total_revenue) <> isnan(n.total_revenue)
   OR (o.total_revenue <> n.total_revenue AND abs(o.total_revenue - n.total_revenue) > 0.005)
"""
