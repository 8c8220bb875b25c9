"""Queries that profile, clean and validate the raw trips and the zone lookup table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tripmill.jobs import lookup
from tripmill.jobs.inspection import inspect_input
from tripmill.jobs.quarantine import split_trips
from tripmill.operators import cleaning, columns, profiling, quality, zones
from tripmill.queries.sql_parts import CLEAN_TRIPS_CTE, IS_CLEAN, TRIP_MONTH
from tripmill.sources import schemas
from tripmill.sources.storage import create_temp_folder
from tripmill.sources.tables import overwrite_table, read_input_table, table_path
from tripmill.sources.trip_files import REQUIRED_COLUMNS

log = logging.getLogger(__name__)


def inspect_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file and row counts, the pickup time range, top pickup locations and sample zones."""
    inspection = inspect_input(
        spark, table_path(data_dir, "trips"), table_path(data_dir, "zones")
    )
    for name, value in inspection.facts.items():
        log.info("%s: %s", name, value)
    return inspection.overview


INSPECT_DATASET_SQL = """
SELECT section, coalesce(position, 1)::INT AS position, locationid, borough, zone, n, pickup_time
FROM (
    SELECT 'input_files' AS section, count(DISTINCT source_file) AS n FROM trips
    UNION ALL BY NAME SELECT 'trip_rows' AS section, count(*) AS n FROM trips
    UNION ALL BY NAME SELECT 'zone_rows' AS section, count(*) AS n FROM zones
    UNION ALL BY NAME
    SELECT 'min_pickup' AS section, min(tpep_pickup_datetime) AS pickup_time FROM trips
    UNION ALL BY NAME
    SELECT 'max_pickup' AS section, max(tpep_pickup_datetime) AS pickup_time FROM trips
    UNION ALL BY NAME
    SELECT 'top_pickup' AS section, pulocationid AS locationid, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, pulocationid NULLS FIRST) AS position
    FROM trips GROUP BY pulocationid QUALIFY position <= 25
    UNION ALL BY NAME
    SELECT 'zone_sample' AS section, locationid, borough, zone, row_number() OVER (
               ORDER BY locationid, borough NULLS FIRST, zone NULLS FIRST) AS position
    FROM zones QUALIFY position <= 10)
"""


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, NaN and distinct counts and the value range of each raw trip column."""
    return columns.column_profile(read_input_table(spark, data_dir, "trips"))


TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, count(*) AS rows, count(*) - count(value) AS null_rows,
           count(*) FILTER (isnan(number)) AS nan_rows, count(DISTINCT value) AS distinct_values,
           min(number) FILTER (isfinite(number)) AS min_value,
           max(number) FILTER (isfinite(number)) AS max_value
    FROM (SELECT {field.name} AS value,
                 {"value" if isinstance(field.dataType, NumericType) else "NULL"}::DOUBLE AS number
          FROM trips)
    """ for field in schemas.TRIPS)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distance, fare, tip and total quantiles to supplement published averages."""
    return profiling.monthly_quantiles(read_input_table(spark, data_dir, "trips"))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips with the main job's columns plus the pickup date and month."""
    return cleaning.clean_trips(
        read_input_table(spark, data_dir, "trips").select(*REQUIRED_COLUMNS)
    )


CLEAN_TRIPS_SQL = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT tpep_pickup_datetime, pulocationid, trip_distance, fare_amount, tip_amount, total_amount,
       trip_date, trip_month
FROM clean
"""


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected trips separately, and count rows by source file and outcome."""
    output_dir = create_temp_folder(spark, "cleaning")
    trips_df = read_input_table(spark, data_dir, "trips")
    return split_trips(trips_df, f"{output_dir}/accepted", f"{output_dir}/quarantine")


QUARANTINE_REJECTED_TRIPS_SQL = """
SELECT source_file,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup_time'
            WHEN pulocationid IS NULL THEN 'no_location'
            WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
            WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_total'
            ELSE 'accepted' END AS outcome,
       count(*) AS rows, sum(total_amount) AS revenue
FROM trips GROUP BY ALL
"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within or across files. The main job does not deduplicate them."""
    return quality.duplicate_trips(read_input_table(spark, data_dir, "trips"))


DUPLICATE_TRIPS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount,
       copies, files, first_file
FROM (SELECT * EXCLUDE (source_file), count(*) AS copies, count(DISTINCT source_file) AS files,
             min(source_file) AS first_file
      FROM trips GROUP BY ALL)
WHERE copies > 1
"""


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's trips by pickup month to identify late-arriving data."""
    return quality.late_trips(read_input_table(spark, data_dir, "trips"))


LATE_TRIP_REPORT_SQL = f"""
SELECT source_file, {TRIP_MONTH} AS trip_month,
       date_diff('month', date_trunc('month', tpep_pickup_datetime), TRY_CAST(
           regexp_extract(source_file, '[0-9]{{4}}-(0[1-9]|1[0-2])') || '-01' AS DATE))::INT
         AS months_late,
       count(*) AS rows, count(*) FILTER ({IS_CLEAN}) AS clean_rows
FROM trips GROUP BY ALL
"""


def input_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows per redelivered file to compare two runs' inputs."""
    return quality.delivery_diff(
        read_input_table(spark, data_dir, "trips"),
        read_input_table(spark, data_dir, "trip_updates"),
    )


INPUT_DELIVERY_DIFF_SQL = """
SELECT source_file, coalesce(o, 0) AS old_rows, n AS new_rows, coalesce(u, 0) AS unchanged_rows,
       old_rows - unchanged_rows AS removed_rows, new_rows - unchanged_rows AS added_rows
FROM (SELECT source_file, count(*) AS n FROM trip_updates GROUP BY ALL)
LEFT JOIN (SELECT source_file, count(*) AS o FROM trips GROUP BY ALL) USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS u
           FROM (FROM trips INTERSECT ALL FROM trip_updates) GROUP BY ALL) USING (source_file)
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and revenue between the raw trips and the published table."""
    return quality.reconcile_revenue(
        read_input_table(spark, data_dir, "trips"),
        read_input_table(spark, data_dir, "zones"),
    )


REVENUE_RECONCILIATION_SQL = f"""
WITH numbered AS (
    SELECT row_number() OVER () AS trip_no, {TRIP_MONTH} AS trip_month, {IS_CLEAN} AS clean,
           pulocationid, total_amount AS total
    FROM trips),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY trip_no) AS copy_no
    FROM numbered LEFT JOIN zones ON CASE WHEN clean THEN pulocationid END = locationid)
SELECT trip_month,
       count(*) FILTER (copy_no = 1) AS raw_rows,
       coalesce(sum(total) FILTER (copy_no = 1), 0) AS raw_revenue,
       count(*) FILTER (NOT clean) AS rejected_rows,
       coalesce(sum(total) FILTER (NOT clean), 0) AS rejected_revenue,
       count(*) FILTER (copy_no > 1) AS fanout_rows,
       coalesce(sum(total) FILTER (copy_no > 1), 0) AS fanout_revenue,
       count(*) FILTER (clean) AS curated_rows,
       coalesce(sum(total) FILTER (clean), 0) AS curated_revenue
FROM copies GROUP BY trip_month
"""


def zone_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, duplicate and unused zone lookup IDs, and count the trips each affects."""
    return zones.audit_join(
        read_input_table(spark, data_dir, "trips"),
        read_input_table(spark, data_dir, "zones"),
    )


ZONE_JOIN_AUDIT_SQL = """
SELECT locationid, count(*) FILTER (names IS NULL) AS trip_rows, count(names) AS lookup_rows,
       count(DISTINCT names) AS lookup_names, trip_rows * greatest(lookup_rows, 1) AS joined_rows,
       CASE WHEN lookup_rows = 0 THEN 'unmatched' WHEN lookup_rows > 1 THEN 'repeated'
            WHEN trip_rows = 0 THEN 'unused' ELSE 'ok' END AS status
FROM (SELECT locationid, [borough, zone] AS names FROM zones
      UNION ALL SELECT pulocationid, NULL FROM trips)
GROUP BY locationid
"""


def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a raw CSV release of the lookup into a typed table, quarantining malformed lines."""
    output_dir = create_temp_folder(spark, "lookup")
    lines_df = read_input_table(spark, data_dir, "zone_lines")
    return lookup.load_lookup(
        lines_df, f"{output_dir}/zones", f"{output_dir}/quarantine"
    )


LOAD_ZONE_LOOKUP_SQL = """
WITH split AS (
    SELECT line_no, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM zone_lines WHERE replace(line, ' ', '') <> ''),
records AS (
    SELECT line_no, CASE WHEN array_to_string(raw, ',') = line THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN raw] END AS fields
    FROM split)
SELECT line_no,
       coalesce(len(fields) = 4 AND regexp_full_match(fields[1], '[0-9]{1,18}'), false) AS valid,
       CASE WHEN valid THEN fields[1]::BIGINT END AS locationid,
       CASE WHEN valid THEN fields[2] END AS borough, CASE WHEN valid THEN fields[3] END AS zone,
       CASE WHEN valid THEN fields[4] END AS service_zone
FROM records WHERE fields[1] IS DISTINCT FROM 'LocationID'
"""


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV release into the zone lookup table and count the trips each change affects."""
    lookup_path = f"{create_temp_folder(spark, 'lookup')}/zones"
    overwrite_table(read_input_table(spark, data_dir, "zones"), lookup_path)
    merged_df = lookup.apply_release(
        read_input_table(spark, data_dir, "zone_lines"), lookup_path
    )
    return zones.with_trip_counts(merged_df, read_input_table(spark, data_dir, "trips"))


ZONE_LOOKUP_UPSERT_SQL = f"""
WITH latest AS (
    SELECT locationid, borough, zone, service_zone FROM ({LOAD_ZONE_LOOKUP_SQL}) WHERE valid
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY line_no DESC) = 1),
merged AS (
    SELECT n.*, CASE WHEN count(o.locationid) = 0 THEN 'inserted'
                     WHEN bool_and(o.borough IS NOT DISTINCT FROM n.borough
                                   AND o.zone IS NOT DISTINCT FROM n.zone
                                   AND o.service_zone IS NOT DISTINCT FROM n.service_zone)
                     THEN 'unchanged' ELSE 'updated' END AS change
    FROM latest n LEFT JOIN zones o ON o.locationid = n.locationid GROUP BY ALL
    UNION ALL BY NAME
    SELECT *, 'kept' AS change FROM zones ANTI JOIN latest USING (locationid))
SELECT *, (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS trip_rows FROM merged
"""
