"""The main job: publish daily zone performance from raw trip files and the zone lookup."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.jobs.timing import TimedRun, time_write
from tripmill.operators.performance import (
    build_daily_by_month,
    daily_zone_performance,
    monthly_zone_totals,
)
from tripmill.operators.quality import daily_table_diff
from tripmill.plans.joins import BroadcastTooLarge
from tripmill.sources import schemas, storage
from tripmill.sources.tables import read_stored_table
from tripmill.sources.trip_files import read_trips
from tripmill.sources.zone_files import read_zones

EXPERIMENT = "main_pipeline"
VARIANTS = ("baseline", "optimized")


def publish_daily(
    spark: SparkSession,
    trips: str,
    zones: str,
    output: str,
    variant: str = "baseline",
    run_log: str | None = None,
) -> TimedRun:
    """Overwrite `output` with the daily table built from trip files and a CSV or Parquet lookup.

    The run's notes record the join strategy used for the lookup.
    """
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}, not {variant!r}")
    storage.require_disjoint_paths(
        spark, output, *filter(None, [trips, zones, run_log])
    )
    inputs = read_trips(spark, trips), read_zones(spark, zones)
    if variant == "baseline":
        daily_df = daily_zone_performance(*inputs)
        partition_columns = []
        notes = "The optimizer picks the join; one unpartitioned table."
    else:
        try:
            daily_df, join_note = (
                build_daily_by_month(*inputs, "broadcast"),
                "broadcast after a size check",
            )
        except BroadcastTooLarge:
            daily_df, join_note = (
                build_daily_by_month(*inputs, "shuffle"),
                "too large to broadcast: merge join",
            )
        partition_columns = ["trip_month"]
        notes = f"Lookup {join_note}; one file per month folder."
    return time_write(
        EXPERIMENT, variant, daily_df, output, *partition_columns, notes=notes
    ).append_to(run_log)


def read_monthly_totals(
    spark: SparkSession, table_path: str, first_month: str, last_month: str
) -> DataFrame:
    """Return monthly zone totals from a daily table, reading only the selected month partitions."""
    daily_df = read_stored_table(spark, table_path, schemas.DAILY_BY_MONTH)
    return monthly_zone_totals(daily_df, first_month, last_month)


def diff_outputs(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Return the groups that differ between two published daily tables, partitioned or not."""
    return daily_table_diff(
        *(
            read_stored_table(spark, path, schemas.DAILY)
            for path in (old_path, new_path)
        )
    )
