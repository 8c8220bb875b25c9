"""Incrementally update tables from a stream of trip files.

Each micro-batch is loaded the same way `sources.trip_files` loads a directory: files with an older
schema are converted, and a file missing a required column fails the stream with an error naming it.
No watermark is used because trips can arrive months late. The state kept between batches holds
per-location totals rather than individual trips.

Each writer function takes the stream from `files.stream_file_paths` and returns an unstarted
writer. `checkpoint_dir` is the checkpoint location that the query resumes from.
"""

from collections.abc import Callable, Collection, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripmill.functions.trips import PICKUP_ID, PICKUP_TIME, month_label, pickup_date
from tripmill.operators import performance
from tripmill.operators.cleaning import (
    clean_trips,
    get_rejected_trips,
    row_count_and_revenue_aggs,
)
from tripmill.operators.skew import monthly_key_counts, monthly_key_skew
from tripmill.sources import schemas
from tripmill.sources.rewrite import append_idempotent
from tripmill.sources.tables import overwrite_partitions, read_or_empty
from tripmill.sources.trip_files import REQUIRED_COLUMNS, read_trips
from tripmill.streaming.merged_table import MergedTable

_SKEW_REPORT_SCHEMA = (
    "trip_month string, rows bigint, key_count bigint, "
    "hot_key bigint, max_key_rows bigint, max_to_avg_ratio double"
)


def daily_table_writer(
    files: DataFrame, zones: DataFrame, table_path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that upserts daily aggregates by overwriting each batch's month partitions.

    Trips are pre-aggregated by date and location ID to avoid skew in the zone lookup join.
    """

    def upsert_batch(trips: DataFrame, batch_id: int, _: str) -> None:
        batch_totals = performance.with_month(
            performance.aggregate_by_location(trips, pickup_date())
        )
        running_totals = _update_running_totals(
            batch_totals, ["trip_date", PICKUP_ID], batch_id, checkpoint_dir
        )
        daily_df = performance.repartition_by_month(
            performance.build_daily_from_totals(running_totals, zones)
        )
        overwrite_partitions(daily_df, table_path, "trip_month")

    return _for_each_batch(files, checkpoint_dir, upsert_batch)


def trip_store_writer(
    files: DataFrame, store_path: str, quarantine_path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that appends clean trips to month partitions and quarantines all other rows.

    Each row is written exactly once, and each input file is read once for both outputs. A batch
    adds as few files to a partition as their size allows. The store is a plain Parquet table,
    which `compact_months` can compact while the stream is stopped.
    """

    def append_batch(trips: DataFrame, _: int, idempotency_key: str) -> None:
        trips.persist()
        try:
            append_idempotent(
                clean_trips(trips), store_path, idempotency_key, "trip_month"
            )
            append_idempotent(
                get_rejected_trips(trips), quarantine_path, idempotency_key
            )
        finally:
            trips.unpersist()

    return _for_each_batch(files, checkpoint_dir, append_batch)


def summarize_ingestion(
    spark: SparkSession, store_path: str, quarantine_path: str
) -> DataFrame:
    """Total the rows and revenue `trip_store_writer` wrote by destination, source file and month."""
    valid_df = read_or_empty(spark, store_path, schemas.CLEAN_TRIPS).select(
        lit("store").alias("destination"), "source_file", "trip_month", "total_amount"
    )
    rejected_df = read_or_empty(spark, quarantine_path, schemas.REJECTED_TRIPS).select(
        lit("quarantine"), "source_file", month_label(pickup_date()), "total_amount"
    )
    grouped = valid_df.union(rejected_df).groupBy(
        "destination", "source_file", "trip_month"
    )
    return grouped.agg(*row_count_and_revenue_aggs())


def key_skew_writer(
    files: DataFrame, report_path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that refreshes the skew report for the months present in each batch."""

    def refresh_report(trips: DataFrame, batch_id: int, _: str) -> None:
        batch_counts = monthly_key_counts(trips).withColumn(
            "trip_month", month_label("month_start")
        )
        running_counts = _update_running_totals(
            batch_counts, ["month_start", PICKUP_ID], batch_id, checkpoint_dir
        )
        overwrite_partitions(
            monthly_key_skew(running_counts), report_path, "trip_month"
        )

    return _for_each_batch(
        files, checkpoint_dir, refresh_report, needed=[PICKUP_TIME, PICKUP_ID]
    )


def read_key_skew(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the report maintained by `key_skew_writer`."""
    return read_or_empty(spark, report_path, StructType.fromDDL(_SKEW_REPORT_SCHEMA))


def _for_each_batch(
    files: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int, str], None],
    needed: Collection[str] = REQUIRED_COLUMNS,
) -> DataStreamWriter:
    """Build a writer that passes each batch's trips, ID and file-path digest to `process_batch`."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := sorted(row.path for row in batch_df.collect()):
            idempotency_key = sha256("\n".join(paths).encode()).hexdigest()
            process_batch(
                read_trips(files.sparkSession, paths, needed), batch_id, idempotency_key
            )

    return files.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        load_batch
    )


def _update_running_totals(
    batch_totals: DataFrame, keys: Sequence[str], batch_id: int, checkpoint_dir: str
) -> DataFrame:
    """Merge a batch into the running totals and return all totals for the affected months."""
    keys = ["trip_month", *keys]
    sum_aggs = [
        F.sum(name).alias(name) for name in batch_totals.columns if name not in keys
    ]
    totals_table = MergedTable(
        batch_totals.sparkSession,
        f"{checkpoint_dir}/totals",
        batch_totals.schema,
        "trip_month",
    )
    return totals_table.merge(
        batch_totals,
        batch_id,
        lambda existing, updates: existing.unionByName(updates)
        .groupBy(*keys)
        .agg(*sum_aggs),
    )
