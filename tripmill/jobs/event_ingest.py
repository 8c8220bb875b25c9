"""Ingest raw event-log lines into typed tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tripmill.plans.concurrency import run_concurrently
from tripmill.plans.joins import filter_in_list
from tripmill.plans.lineage import materialize
from tripmill.sources import event_logs as logs
from tripmill.sources import storage
from tripmill.sources.event_logs import LINE_KEY
from tripmill.sources.tables import read_stored_table

QUARANTINE = "quarantine"

# Maps each table name to its event types and fields.
EVENT_TABLES = {
    "applications": (
        (logs.APPLICATION_START, logs.APPLICATION_END),
        ("app_name", "timestamp_ms"),
    ),
    "jobs": (
        (logs.JOB_START, logs.JOB_END),
        ("job_id", "job_submitted_ms", "job_completed_ms", "stage_ids"),
    ),
    "stages": (
        (logs.STAGE_SUBMITTED, logs.STAGE_COMPLETED),
        (
            "info_stage_id",
            "info_stage_attempt",
            "planned_tasks",
            "parent_ids",
            "stage_submitted_ms",
            "stage_completed_ms",
            "failure_reason",
        ),
    ),
    "tasks": (
        (logs.TASK_END,),
        (
            "stage_id",
            "stage_attempt",
            "task_id",
            "task_index",
            "executor_id",
            "end_reason",
            "launch_ms",
            "finish_ms",
            "input_bytes",
            "remote_read_bytes",
            "local_read_bytes",
            "shuffle_write_bytes",
            "memory_spill_bytes",
            "disk_spill_bytes",
        ),
    ),
}


def ingest_events(event_lines: DataFrame, root: str) -> DataFrame:
    """Append event lines to the `EVENT_TABLES` under `root` and quarantine malformed lines.

    A valid line is a single JSON object with a string `Event`. Ingestion is idempotent: each table
    skips lines it already contains, so a rerun or resumed load adds no duplicates. Returns this
    batch's line counts per application and event type, with malformed lines under a null type.
    """
    fields = [
        field for _, table_fields in EVENT_TABLES.values() for field in table_fields
    ]
    is_malformed = isnull("event")
    events_df = materialize(
        logs.parse_lines(event_lines, fields, logs.FIELDS)
        .groupBy(
            *LINE_KEY, "event", when(is_malformed, col("line")).alias("line"), *fields
        )
        .agg(count("*").alias("copies"))
    )
    tables = {QUARANTINE: events_df.filter(is_malformed).select(*LINE_KEY, "line")}
    for name, (event_types, table_fields) in EVENT_TABLES.items():
        columns = [
            col(field).alias(field.removeprefix("info_")) for field in table_fields
        ]
        tables[name] = events_df.filter(col("event").isin(*event_types)).select(
            *LINE_KEY, "event", *columns
        )
    append_jobs = [
        partial(_append_new_rows, df, f"{root}/{name}") for name, df in tables.items()
    ]
    run_concurrently(event_lines.sparkSession, append_jobs)
    return events_df.groupBy("app_id", "event").agg(
        count("*").alias("lines"),
        F.sum(col("copies") - 1).alias("repeats_dropped"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def _append_new_rows(rows: DataFrame, table: str) -> None:
    """Append rows not yet in the table, anti-joining only against keys of the same applications."""
    spark = rows.sparkSession
    if storage.exists(spark, table):
        existing_keys_df = read_stored_table(spark, table, rows.schema).select(
            *LINE_KEY
        )
        rows = rows.join(
            filter_in_list(existing_keys_df, rows.select("app_id")),
            LINE_KEY,
            "left_anti",
        )
    rows.write.mode("append").parquet(table)
