"""Queries that write, scan and compact file layouts, and report on storage listings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.jobs import layouts
from tripmill.jobs.compaction import compact_folder
from tripmill.operators import pruning, storage_reports
from tripmill.queries.sql_parts import TRIP_MONTH
from tripmill.sources.storage import create_temp_folder
from tripmill.sources.tables import overwrite_table, read_input_table


def _write_variant(
    spark: SparkSession, data_dir: str, folder: str, variant: str
) -> DataFrame:
    trips = read_input_table(spark, data_dir, "trips")
    run = layouts.write_layout(
        trips, f"{folder}/{variant}", variant, run_log=f"{folder}/runs"
    )
    return run.result


def _prepare_layout(
    spark: SparkSession, data_dir: str, folder: str, variant: str
) -> DataFrame:
    layout_df = layouts.apply_layout(
        read_input_table(spark, data_dir, "trips"), variant
    )
    return overwrite_table(layout_df, f"{folder}/{variant}")


def write_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips as 200 files to reproduce the small-files problem and summarize the output."""
    return layouts.summarize_layout(
        _write_variant(spark, data_dir, create_temp_folder(spark, "files"), "small")
    )


def write_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips as at most eight files and summarize the output."""
    folder = create_temp_folder(spark, "files")
    return layouts.summarize_layout(_write_variant(spark, data_dir, folder, "compact"))


def layout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and aggregate both layouts to compare their scan cost on the same data."""
    folder = create_temp_folder(spark, "files")
    scans = []
    for variant in layouts.LAYOUTS:
        _prepare_layout(spark, data_dir, folder, variant)
        scans.append(
            layouts.scan_layout(spark, f"{folder}/{variant}", variant).labelled()
        )
    return reduce(DataFrame.unionByName, scans)


def compact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small-file layout and return before and after summaries for reconciliation."""
    folder = create_temp_folder(spark, "files")
    dfs_by_state = {
        "before": _prepare_layout(spark, data_dir, folder, "small"),
        "after": compact_folder(spark, f"{folder}/small", f"{folder}/compacted"),
    }
    summaries = [
        layouts.summarize_layout(df).select(lit(state).alias("state"), "*")
        for state, df in dfs_by_state.items()
    ]
    return reduce(DataFrame.unionByName, summaries).drop("min_pickup", "max_pickup")


def write_time_ordered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compact layout sorted by pickup time and return each file's time range."""
    trips = read_input_table(spark, data_dir, "trips")
    return layouts.write_time_ordered(trips, create_temp_folder(spark, "files"))


def write_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean trips partitioned by month, with at most one million rows per file."""
    trips = read_input_table(spark, data_dir, "trips")
    return layouts.write_by_month(trips, create_temp_folder(spark, "files"))


def month_scan_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-month read amplification on the source files to assess partitioning by month."""
    return pruning.month_scan_cost(read_input_table(spark, data_dir, "trips"))


MONTH_SCAN_COST_SQL = f"""
WITH dated AS (SELECT source_file, {TRIP_MONTH} AS trip_month FROM trips),
months AS (
    SELECT trip_month, count(*) AS n, count(DISTINCT source_file) AS files_with_rows
    FROM dated GROUP BY ALL),
files AS (
    SELECT source_file, min(trip_month) AS low, max(trip_month) AS high, count(*) AS file_rows
    FROM dated GROUP BY ALL)
SELECT trip_month, n AS rows, files_with_rows, count(*) AS files_read,
       sum(file_rows)::BIGINT AS rows_read, sum(file_rows) / n AS read_factor
FROM months JOIN files ON trip_month BETWEEN low AND high GROUP BY trip_month, n, files_with_rows
"""


def file_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Parquet file counts and sizes per folder to detect small-file problems."""
    return storage_reports.file_layout(
        read_input_table(spark, data_dir, "file_listing")
    )


_FOLDER_EXPR = "regexp_replace(file_path, '/?[^/]*$', '')"

FILE_LAYOUT_REPORT_SQL = f"""
SELECT {_FOLDER_EXPR} AS folder, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       min(size_bytes) AS min_bytes, max(size_bytes) AS max_bytes, avg(size_bytes) AS avg_bytes
FROM file_listing WHERE ends_with(file_path, '.parquet') GROUP BY ALL
"""


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recursive file counts and sizes so flat and partitioned outputs can be compared."""
    return storage_reports.directory_usage(
        read_input_table(spark, data_dir, "file_listing")
    )


DIRECTORY_USAGE_SQL = """
SELECT folder, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (parquet) AS parquet_files,
       coalesce(sum(size_bytes) FILTER (parquet), 0)::BIGINT AS parquet_bytes,
       max(modified_at) AS last_modified
FROM (SELECT *, ends_with(file_path, '.parquet') AS parquet,
             unnest([array_to_string(parts[1:n], '/') FOR n IN range(1, len(parts))]) AS folder
      FROM (SELECT *, string_split(file_path, '/') AS parts FROM file_listing))
WHERE folder <> '' GROUP BY folder
"""


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each folder's small files into compaction batches of about 128 MiB."""
    return storage_reports.compaction_plan(
        read_input_table(spark, data_dir, "file_listing")
    )


COMPACTION_PLAN_SQL = f"""
SELECT folder, (bytes_before // 134217728)::BIGINT AS batch_no, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes, min(file_path) AS first_path,
       max(file_path) AS last_path
FROM (SELECT *, {_FOLDER_EXPR} AS folder,
             sum(size_bytes) OVER (PARTITION BY folder ORDER BY file_path) - size_bytes
               AS bytes_before
      FROM file_listing
      WHERE ends_with(file_path, '.parquet') AND NOT contains(file_path, '/_temporary/')
        AND size_bytes >= 0 AND size_bytes < 134217728)
GROUP BY ALL HAVING count(*) > 1
"""


def unfinished_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly incomplete tables: those with uncommitted/empty files or no success marker."""
    return storage_reports.unfinished_outputs(
        read_input_table(spark, data_dir, "file_listing")
    )


UNFINISHED_OUTPUTS_SQL = """
WITH split AS (
    SELECT *, string_split(file_path, '/') AS parts, parts[-1] LIKE 'part-%.parquet' AS is_data,
           [n FOR n IN range(2, len(parts))
            IF parts[n] = '_temporary' OR starts_with(parts[n], '.spark-staging-')] AS staging,
           [n FOR n IN range(2, len(parts)) IF strpos(parts[n], '=') > 1] AS partitions,
           [n FOR n IN range(2, len(parts)) IF parts[n] = '_spark_metadata'] AS logs,
           len(staging) = 0 AS committed
    FROM file_listing)
SELECT coalesce(array_to_string(
           parts[1:list_min(staging || partitions || logs || [len(parts)]) - 1], '/'),
           '') AS table_path,
       count(*) FILTER (is_data AND committed) AS data_files,
       count(*) FILTER (is_data AND committed AND size_bytes = 0) AS empty_files,
       count(*) FILTER (is_data AND NOT committed) AS uncommitted_files,
       coalesce(sum(size_bytes) FILTER (is_data AND NOT committed), 0)::BIGINT AS uncommitted_bytes,
       bool_or(committed AND NOT is_data) AS has_success_marker, max(modified_at) AS last_modified
FROM split WHERE is_data OR parts[-1] = '_SUCCESS' OR len(logs) > 0
GROUP BY 1 HAVING empty_files > 0 OR uncommitted_files > 0 OR NOT has_success_marker
"""
