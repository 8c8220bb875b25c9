"""Reports over a storage listing with columns `file_path`, `size_bytes` and `modified_at`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from tripmill.functions.numbers import MEBIBYTE, int_div, sum_or_zero
from tripmill.functions.paths import folder_and_ancestors, is_parquet, parent_folder
from tripmill.plans.ordering import with_exclusive_running_sum

TARGET_FILE_BYTES = 128 * MEBIBYTE

# A table's root path ends before the first partition, staging or streaming metadata folder.
_STREAM_METADATA_DIR = "/_spark_metadata/"
_UNCOMMITTED_FOLDER_PATTERN = r"/(?:_temporary|\.spark-staging-[^/]*)/"
_TABLE_SUBPATH_PATTERN = (
    rf"(?s)(?:{_UNCOMMITTED_FOLDER_PATTERN}|{_STREAM_METADATA_DIR}|/[^/=]+=[^/]*/).*"
)


def file_layout(listing: DataFrame) -> DataFrame:
    """Return the count and size statistics of the Parquet files directly in each folder."""
    path = col("file_path")
    return (
        listing.filter(is_parquet(path))
        .groupBy(parent_folder(path).alias("folder"))
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("size_bytes").alias("min_bytes"),
            F.max("size_bytes").alias("max_bytes"),
            avg("size_bytes").alias("avg_bytes"),
        )
    )


def directory_usage(listing: DataFrame) -> DataFrame:
    """Compute recursive file counts and sizes, aggregating per folder before rolling up."""
    path = col("file_path")
    aggs = {
        "file_count": count("*"),
        "total_bytes": F.sum("size_bytes"),
        "parquet_files": count_if(is_parquet(path)),
        "parquet_bytes": sum_or_zero(when(is_parquet(path), col("size_bytes"))),
    }
    folder_totals = listing.groupBy(parent_folder(path).alias("folder")).agg(
        *(agg.alias(name) for name, agg in aggs.items()),
        F.max("modified_at").alias("last_modified"),
    )
    return (
        folder_totals.withColumn("folder", explode(folder_and_ancestors(col("folder"))))
        .groupBy("folder")
        .agg(
            *(F.sum(name).alias(name) for name in aggs),
            F.max("last_modified").alias("last_modified"),
        )
    )


def compaction_plan(
    listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Group adjacent small Parquet files into compaction batches of about `target_bytes`."""
    path = col("file_path")
    small_files = listing.filter(
        is_parquet(path)
        & ~path.contains("/_temporary/")
        & col("size_bytes").between(0, target_bytes - 1)
    ).select(parent_folder(path).alias("folder"), "file_path", "size_bytes")
    return (
        with_exclusive_running_sum(
            small_files, ["folder"], ["file_path"], "size_bytes", "bytes_before"
        )
        .groupBy("folder", int_div(col("bytes_before"), target_bytes).alias("batch_no"))
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min(path).alias("first_path"),
            F.max(path).alias("last_path"),
        )
        .filter(col("file_count") > 1)
    )


def unfinished_outputs(listing: DataFrame) -> DataFrame:
    """Find tables with incomplete Spark writes, which make file counts or reads unreliable.

    A table is reported if it has `uncommitted_files` from an interrupted write, `empty_files`
    (which fail a Parquet scan), or no success marker. A streaming commit log counts as a marker.
    Use `last_modified` to distinguish abandoned writes from those in progress. Spark data files
    are identified by the name pattern `part-*.parquet`.
    """
    path = col("file_path")
    size = col("size_bytes")
    file_name = substring_index(path, "/", -1)
    is_data = file_name.startswith("part-") & is_parquet(path)
    folders = (
        listing.filter(
            is_data | (file_name == "_SUCCESS") | path.contains(_STREAM_METADATA_DIR)
        )
        .groupBy(concat(parent_folder(path), lit("/")).alias("folder"))
        .agg(
            count_if(is_data).alias("files"),
            count_if(is_data & (size == 0)).alias("empty"),
            F.sum(when(is_data, size)).alias("bytes"),
            bool_or(~is_data).alias("marked"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    table_path = parent_folder(regexp_replace("folder", _TABLE_SUBPATH_PATTERN, "/"))
    is_committed = col("committed")
    tables = (
        folders.withColumn(
            "committed", ~col("folder").rlike(_UNCOMMITTED_FOLDER_PATTERN)
        )
        .groupBy(table_path.alias("table_path"))
        .agg(
            sum_or_zero(when(is_committed, col("files"))).alias("data_files"),
            sum_or_zero(when(is_committed, col("empty"))).alias("empty_files"),
            sum_or_zero(when(~is_committed, col("files"))).alias("uncommitted_files"),
            sum_or_zero(when(~is_committed, col("bytes"))).alias("uncommitted_bytes"),
            bool_or(is_committed & col("marked")).alias("has_success_marker"),
            F.max("last_modified").alias("last_modified"),
        )
    )
    return tables.filter(
        "empty_files > 0 OR uncommitted_files > 0 OR NOT has_success_marker"
    )
