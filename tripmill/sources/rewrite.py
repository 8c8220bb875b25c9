"""Crash-safe, in-place rewrites of Parquet tables.

Spark overwrites a folder by deleting it and then moving the new files in. If the application is
interrupted in between, rows that existed only in that folder are lost. New data is therefore first
staged in a hidden `_pending` folder next to the table, so the next run can recover from it. Staged
data is committed in one of two ways:

* `safety_copy` is for small tables that change often. The table is overwritten from the copy.
* `swapping_partitions` is for large tables. Staged partitions are renamed into place, so rows are
  written once. Replaced partitions are kept in a hidden `_replaced` folder for rollback.

`append_idempotent` uses the same staging area for exactly-once appends. A table must have only one
writer at a time.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmill.sources import storage
from tripmill.sources.tables import write_success_marker, overwrite_table

# Marker files. A staging folder marked _IN_USE or _SWAPPING is needed until it is marked _SETTLED.
_IN_USE = "_IN_USE"
_SWAPPING = "_SWAPPING"
_SETTLED = "_SETTLED"
_WHOLLY_RETIRED = "_WHOLLY_RETIRED"


def _hidden_sibling_path(table: str, hidden_folder: str) -> str:
    parent, separator, table_name = table.rstrip("/").rpartition("/")
    return f"{parent}{separator}{hidden_folder}/{table_name}"


def staging_folder(table: str) -> str:
    """Return the hidden folder next to a table where its new data is staged."""
    return _hidden_sibling_path(table, "_pending")


def backup_folder(table: str) -> str:
    """Return the hidden folder next to a table where replaced partitions are backed up per run."""
    return _hidden_sibling_path(table, "_replaced")


def _recover_interrupted_runs(
    spark: SparkSession, table: str, marker: str, recover: Callable[[str], object]
) -> None:
    """Call `recover` on each staging folder that has `marker` but no `_SETTLED` marker."""
    staging_root = staging_folder(table)
    started_runs = storage.list_folders_with_marker(spark, staging_root, marker)
    for run_id in started_runs - storage.list_folders_with_marker(
        spark, staging_root, _SETTLED
    ):
        recover(f"{staging_root}/{run_id}")
        storage.write_text(spark, f"{staging_root}/{run_id}/{_SETTLED}")


@contextmanager
def safety_copy(rows: DataFrame, table: str) -> Iterator[DataFrame]:
    """Yield a durable copy of `rows` from which `table` can be overwritten.

    If the block does not exit normally, the copy is kept for `recover_interrupted_rewrite`.
    """
    spark = rows.sparkSession
    with storage.staging_folder(spark, staging_folder(table)) as staging_path:
        staged_df = overwrite_table(rows, f"{staging_path}/rows")
        storage.write_text(spark, f"{staging_path}/{_IN_USE}")
        yield staged_df
        storage.write_text(spark, f"{staging_path}/{_SETTLED}")


def recover_interrupted_rewrite(
    spark: SparkSession, table: str, recover: Callable[[DataFrame], object]
) -> None:
    """Call `recover` with the staged copy left by an interrupted run, if any. The copy is kept."""

    def recover_from_staging(staging_path: str) -> None:
        recover(spark.read.parquet(storage.literal(f"{staging_path}/rows")))

    _recover_interrupted_runs(spark, table, _IN_USE, recover_from_staging)


def archive_partition(spark: SparkSession, table: str, partition: str) -> None:
    """Take a partition folder, such as `trip_month=2025-01`, out of a table if it is there."""
    if storage.exists(spark, f"{table}/{partition}"):
        backup_path = f"{backup_folder(table)}/{uuid.uuid4().hex}/{partition}"
        storage.move(spark, f"{table}/{partition}", backup_path)


def archive_table(spark: SparkSession, table: str) -> None:
    """Move an entire table to the backup folder. No-op if missing."""
    if storage.exists(spark, table):
        storage.move(spark, table, f"{backup_folder(table)}/{uuid.uuid4().hex}")


@contextmanager
def swapping_partitions(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a staging path whose partitions replace the matching partitions of `table` on exit.

    If the block raises, the table is unchanged. An interrupted swap is repaired by
    `recover_interrupted_swap`.
    """
    with storage.staging_folder(spark, staging_folder(table)) as staging_path:
        staged_table, backup_path = _get_swap_folders(table, staging_path)
        yield staged_table
        storage.write_text(spark, f"{staging_path}/{_SWAPPING}")
        for partition in storage.children(spark, staged_table):
            storage.move(spark, f"{table}/{partition}", f"{backup_path}/{partition}")
            storage.write_text(spark, f"{backup_path}/{partition}/{_WHOLLY_RETIRED}")
            storage.move(spark, f"{staged_table}/{partition}", f"{table}/{partition}")
        storage.write_text(spark, f"{staging_path}/{_SETTLED}")


def recover_interrupted_swap(spark: SparkSession, table: str) -> None:
    """Roll each partition of an interrupted swap either fully forward or fully back.

    Files are moved individually because a folder rename is not atomic on object stores, and
    because files may have been appended to the partition since the interruption.
    """

    def recover_partitions(staging_path: str) -> None:
        staged_table, backup_path = _get_swap_folders(table, staging_path)
        backed_up_partitions = storage.list_folders_with_marker(
            spark, backup_path, _WHOLLY_RETIRED
        )
        for partition in storage.children(spark, backup_path):
            source = staged_table if partition in backed_up_partitions else backup_path
            storage.move_missing_files(
                spark, f"{source}/{partition}", f"{table}/{partition}"
            )

    _recover_interrupted_runs(spark, table, _SWAPPING, recover_partitions)


def _get_swap_folders(table: str, staging_path: str) -> tuple[str, str]:
    """Return the paths where a run stages new partitions and backs up the old ones."""
    return (
        f"{staging_path}/rows",
        f"{backup_folder(table)}/{posixpath.basename(staging_path)}",
    )


def append_idempotent(
    rows: DataFrame, table: str, batch_id: str, partition_by: str = ""
) -> None:
    """Append rows in well-sized files. Retrying the latest `batch_id` never adds duplicates.

    Rows are staged next to the table, marked with the batch ID, and then moved into the table. A
    retry that finds the marker only moves the remaining staged files.
    """
    spark = rows.sparkSession
    staged_table = f"{staging_folder(table)}/appending"
    partition_columns = [partition_by] if partition_by else []
    if not storage.exists(spark, f"{staged_table}/_{batch_id}"):
        overwrite_table(
            rows.hint("rebalance", *partition_columns), staged_table, *partition_columns
        )
        storage.write_text(spark, f"{staged_table}/_{batch_id}")
    for name in storage.children(spark, staged_table):
        if name.startswith(f"{partition_by}="):
            storage.move_missing_files(
                spark, f"{staged_table}/{name}", f"{table}/{name}"
            )
        elif name.endswith(".parquet") and not storage.exists(spark, f"{table}/{name}"):
            storage.move(spark, f"{staged_table}/{name}", f"{table}/{name}")
    write_success_marker(spark, table)
