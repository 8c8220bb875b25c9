"""Compact small Parquet files, validating the rewritten rows before replacing anything.

Files are coalesced without a shuffle: each row is read and written once, preserving data locality.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripmill.functions.numbers import ceil_div
from tripmill.operators.cleaning import row_count_and_revenue_aggs
from tripmill.operators.storage_reports import TARGET_FILE_BYTES
from tripmill.plans.concurrency import run_concurrently
from tripmill.sources import storage
from tripmill.sources.listing import data_files
from tripmill.sources.rewrite import (
    recover_interrupted_swap,
    staging_folder,
    archive_table,
    swapping_partitions,
)
from tripmill.sources.tables import (
    create_local_dataframe,
    overwrite_table,
    read_stored_table,
)

_MONTH_PARTITION_PATTERN = "/trip_month=([^/]+)/[^/]+$"
_MONTHS_BEFORE_SCHEMA = "trip_month string, files_before bigint, bytes_before bigint"
_RECONCILIATION_SCHEMA = "trip_month string, total_amount double"


class CompactionError(RuntimeError):
    """Raised when the rewritten rows do not match the originals. Nothing has been replaced."""


def compact_folder(
    spark: SparkSession, source: str, target: str, files: int = 8
) -> DataFrame:
    """Compact the trip files in `source` into at most `files` files at `target` and read them back.

    `source` is not modified. The new files are staged, validated and then renamed to `target`. An
    existing target is moved to `backup_folder(target)`. If interrupted, run it again.
    """
    storage.require_disjoint_paths(spark, target, source)
    source_df = _read_with_merged_schema(spark, source, [source])
    with storage.staging_folder(spark, staging_folder(target)) as staging_path:
        staged_df = overwrite_table(source_df.coalesce(files), f"{staging_path}/rows")
        _validate_rewrite(source_df, staged_df)
        archive_table(spark, target)
        storage.move(spark, f"{staging_path}/rows", target)
    return read_stored_table(spark, target, source_df.schema)


def compact_months(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact, in place, the `trip_month` partitions that have more files than their size requires.

    Returns each month's file count before and after, with its row count and revenue. Compaction
    uses one task per output file and leaves other months untouched. Concurrent writes to the table
    are not supported. The original files are moved to `backup_folder(table_path)`.
    """
    if storage.exists(spark, f"{table_path}/_spark_metadata"):
        raise ValueError(
            f"{table_path} belongs to a stream, whose log names the files to be replaced"
        )
    recover_interrupted_swap(spark, table_path)
    file_limit = ceil_div(col("bytes"), target_bytes).alias("limit")
    stats_before = (
        _get_month_partition_stats(spark, table_path).select("*", file_limit).collect()
    )
    fragmented = [month for month in stats_before if month.files > month.limit]
    if fragmented:
        file_limits = {
            f"trip_month={month.trip_month}": month.limit for month in fragmented
        }
        _compact_partitions(spark, table_path, file_limits)

    files_after_df = _get_month_partition_stats(spark, table_path).select(
        "trip_month", "files"
    )
    trips_by_month = read_stored_table(
        spark, table_path, StructType.fromDDL(_RECONCILIATION_SCHEMA)
    ).groupBy("trip_month")
    return (
        create_local_dataframe(spark, stats_before, _MONTHS_BEFORE_SCHEMA)
        .join(files_after_df.toDF("trip_month", "files_after"), "trip_month")
        .join(trips_by_month.agg(*row_count_and_revenue_aggs()), "trip_month")
    )


def _compact_partitions(
    spark: SparkSession, table_path: str, file_limits: dict[str, int]
) -> None:
    original_df = _read_with_merged_schema(
        spark, table_path, [f"{table_path}/{name}" for name in file_limits]
    )
    file_schema = original_df.drop("trip_month").schema
    with swapping_partitions(spark, table_path) as staging_path:

        def compact_partition(partition: str, files: int) -> None:
            df = read_stored_table(spark, f"{table_path}/{partition}", file_schema)
            overwrite_table(df.coalesce(files), f"{staging_path}/{partition}")

        run_concurrently(
            spark, [partial(compact_partition, *item) for item in file_limits.items()]
        )
        _validate_rewrite(
            original_df,
            read_stored_table(spark, staging_path, original_df.schema),
            ["trip_month"],
        )


def _get_month_partition_stats(spark: SparkSession, table_path: str) -> DataFrame:
    month = regexp_extract("file_path", _MONTH_PARTITION_PATTERN, 1).alias("trip_month")
    files_by_month = data_files(spark, table_path).filter(month != "").groupBy(month)
    return files_by_month.agg(
        count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )


def _read_with_merged_schema(
    spark: SparkSession, table_path: str, folders: Sequence[str]
) -> DataFrame:
    """Read with schema merging, so a rewrite preserves columns present in only some files."""
    return spark.read.options(mergeSchema=True, basePath=table_path).parquet(
        *map(storage.literal, folders)
    )


def _validate_rewrite(
    original_df: DataFrame, rewritten_df: DataFrame, keys: Sequence[str] = ()
) -> None:
    before, after = run_concurrently(
        original_df.sparkSession,
        [_compute_checksums(df, keys).collect for df in (original_df, rewritten_df)],
    )
    if differences := set(before) ^ set(after):
        raise CompactionError(
            f"the rewritten rows differ: {sorted(map(str, differences))}"
        )


def _compute_checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, revenue in cents and a checksum of all columns, grouped by `keys`.

    Results are exact in any row order. Tasks sum 32-bit values as bigint, so only the final sum
    needs the slower decimal type. Amounts outside the 32-bit range are covered by the checksum.
    """
    measures = {
        "rows": lit(1),
        "revenue_cents": (col("total_amount") * 100).try_cast("int"),
        "checksum": shiftright(xxhash64(*df.columns), 32),
    }
    return (
        df.groupBy(*keys, spark_partition_id())
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .groupBy(*keys)
        .agg(*(F.sum(col(name).cast("decimal(20)")).alias(name) for name in measures))
    )
