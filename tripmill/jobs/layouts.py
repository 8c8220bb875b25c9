"""Write trips in different file layouts and collect statistics on the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tripmill.functions.numbers import sum_or_zero
from tripmill.functions.trips import PICKUP_TIME
from tripmill.jobs.timing import TimedRun, time_query, time_write
from tripmill.operators.cleaning import clean_trips, row_count_and_revenue_aggs
from tripmill.operators.skew import resize
from tripmill.plans.inspection import input_partitions
from tripmill.plans.ordering import top_rows
from tripmill.plans.sharding import shard
from tripmill.sources import schemas
from tripmill.sources.listing import get_file_size_stats
from tripmill.sources.tables import overwrite_table, read_stored_table

# Layout name -> (partitioning method, default file count).
LAYOUTS = {"small": ("repartition", 200), "compact": ("coalesce", 8)}

_FILE_PATH_COLUMN = "_metadata.file_path"


def write_layout(
    trips: DataFrame,
    output: str,
    variant: str,
    files: int | None = None,
    run_log: str | None = None,
) -> TimedRun:
    """Overwrite `output` with five raw trip columns in the given layout.

    The "small" layout writes `files` files; "compact" writes at most that many.
    """
    layout_df = apply_layout(trips, variant, files)
    method, default_files = LAYOUTS[variant]
    notes_suffix = ", too many on purpose" if variant == "small" else ""
    notes = f"{method} to {files or default_files} files{notes_suffix}"
    run = time_write("small_files", variant, layout_df, output, notes=notes).append_to(
        run_log
    )
    return run.with_facts(**get_file_size_stats(trips.sparkSession, output))


def apply_layout(trips: DataFrame, variant: str, files: int | None = None) -> DataFrame:
    """Select the layout columns and repartition or coalesce to one partition per output file."""
    method, default_files = _get_layout(variant)
    return resize(
        trips.select(*schemas.LAYOUT_TRIPS.names), method, files or default_files
    )


def scan_layout(spark: SparkSession, folder: str, variant: str) -> TimedRun:
    """Time an aggregation over `write_layout` output and report its input partition count."""
    _get_layout(variant)
    stored_df = read_stored_table(spark, folder, schemas.LAYOUT_TRIPS)
    num_partitions = input_partitions(stored_df)
    totals = stored_df.agg(
        lit(num_partitions).alias("input_partitions"), *row_count_and_revenue_aggs()
    )
    return time_query("read_files", variant, totals).with_facts(
        input_partitions=num_partitions
    )


def _get_layout(variant: str) -> tuple[str, int]:
    if variant not in LAYOUTS:
        raise ValueError(f"variant must be one of {tuple(LAYOUTS)}, not {variant!r}")
    return LAYOUTS[variant]


def summarize_layout(stored_df: DataFrame) -> DataFrame:
    """Return one row with the file, row and distinct row counts, pickup range and revenue."""
    row_counts = stored_df.groupBy(*stored_df.columns).count()
    return row_counts.agg(
        lit(len(stored_df.inputFiles())).cast("bigint").alias("file_count"),
        sum_or_zero("count").alias("rows"),
        count("*").alias("distinct_rows"),
        F.min(PICKUP_TIME).alias("min_pickup"),
        F.max(PICKUP_TIME).alias("max_pickup"),
        F.sum(col("total_amount") * col("count")).alias("revenue"),
    )


def write_time_ordered(trips: DataFrame, output: str, files: int = 8) -> DataFrame:
    """Overwrite `output` with trips range-partitioned by pickup time and return each file's range.

    Writes at most `files` files. Their ranges are disjoint, so date range scans can use Parquet
    statistics to skip files.
    """
    layout_df = trips.select(*schemas.LAYOUT_TRIPS.names)
    sorted_df = layout_df.repartitionByRange(files, PICKUP_TIME).sortWithinPartitions(
        PICKUP_TIME
    )
    file_ranges = (
        overwrite_table(sorted_df, output)
        .groupBy(_FILE_PATH_COLUMN)
        .agg(
            count("*").alias("rows"),
            count_if(isnull(PICKUP_TIME)).alias("null_rows"),
            F.min(PICKUP_TIME).alias("min_pickup"),
            F.max(PICKUP_TIME).alias("max_pickup"),
        )
        .drop("file_path")
    )
    return top_rows(file_ranges, ["min_pickup"], files).withColumnRenamed(
        "position", "file_no"
    )


def write_by_month(
    trips: DataFrame, output: str, max_file_rows: int = 1_000_000
) -> DataFrame:
    """Overwrite `output` with cleaned trips partitioned by month and summarize each partition.

    Each month gets one task per output file, so large months are written in parallel and small
    months avoid the small-files problem. A task that exceeds `max_file_rows` starts a new file.
    """
    sharded_df = shard(clean_trips(trips), ["trip_month"], max_file_rows)
    stored_df = overwrite_table(
        sharded_df, output, "trip_month", maxRecordsPerFile=max_file_rows
    )
    return summarize_month_partitions(stored_df)


def summarize_month_partitions(stored_df: DataFrame) -> DataFrame:
    """Return each month's row count, revenue, non-empty file count and maximum rows per file."""
    return (
        stored_df.groupBy("trip_month", _FILE_PATH_COLUMN)
        .agg(*row_count_and_revenue_aggs())
        .groupBy("trip_month")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("file_count"),
            F.max("rows").alias("max_file_rows"),
        )
    )
