"""Collect input, execution and output metrics for timed runs from their event logs."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from tripmill.functions.numbers import sum_or_zero
from tripmill.functions.tasks import (
    SHUFFLE_READ_FIELDS,
    TIME_FIELDS,
    duration_ms,
    shuffle_read_bytes,
)
from tripmill.jobs.timing import TimedRun
from tripmill.operators.query_plans import join_changes
from tripmill.plans.inspection import input_partitions
from tripmill.plans.lineage import materialize
from tripmill.sources import schemas, storage
from tripmill.sources.event_capture import captured_events
from tripmill.sources.event_logs import TASK_END, read_event_log_folder, read_events
from tripmill.sources.listing import get_file_size_stats
from tripmill.sources.tables import create_local_dataframe

_TIMINGS_SCHEMA = """app_id string, run_ts_utc timestamp_ntz, experiment string, variant string,
    elapsed_sec double, notes string, input_partitions bigint,
    output_files bigint, output_bytes bigint, min_file_bytes bigint, max_file_bytes bigint"""
_SUMMED_METRICS = (
    "input_bytes",
    "shuffle_write_bytes",
    "shuffle_records",
    "disk_spill_bytes",
)


def measure_runs(
    trips: DataFrame, jobs: Iterable[Callable[[], TimedRun]]
) -> tuple[list[TimedRun], DataFrame]:
    """Run jobs sequentially over the `trips` scan and return the runs and their metrics records.

    Each record contains the run's UTC timestamp, experiment, variant, elapsed seconds and notes;
    input partitions and bytes; task, shuffle and spill metrics; executed joins and exchanges; and
    output file count and sizes. Metrics cover all session activity during a run, including the
    job's own size checks, so keep the session otherwise idle.
    """
    spark = trips.sparkSession
    log_dir = storage.create_temp_folder(spark, "events")
    runs = []
    timings = []
    for index, job in enumerate(jobs):
        with captured_events(spark, log_dir, f"run-{index}"):
            run = job()
        run_key = datetime.now(UTC).replace(tzinfo=None), run.experiment, run.variant
        num_partitions = run.facts.get("input_partitions", input_partitions(trips))
        file_stats = (
            get_file_size_stats(spark, run.output).values()
            if run.output
            else (0, 0, None, None)
        )
        timings.append(
            (
                f"run-{index}",
                *run_key,
                run.elapsed_sec,
                run.notes,
                num_partitions,
                *file_stats,
            )
        )
        runs.append(run)

    log_lines = materialize(read_event_log_folder(spark, log_dir))
    records = (
        create_local_dataframe(spark, timings, _TIMINGS_SCHEMA)
        .join(_aggregate_task_metrics(log_lines), "app_id", "left")
        .join(_summarize_executed_plans(log_lines), "app_id", "left")
        .fillna(0, ["tasks", "shuffle_read_bytes", *_SUMMED_METRICS, "exchanges"])
        .drop("app_id")
    )
    return runs, materialize(records)


def append_records(
    records: DataFrame, input_files: DataFrame, base_path: str
) -> DataFrame:
    """Append to the `runs` and `inputs` tables under `base_path` and read back the new records.

    `input_files` holds the `file_path` and `size_bytes` of the files that every run read. The
    `inputs` table is written first, so a run is never stored without its input files.
    """
    run_keys = explode(records.agg(collect_list(struct(*schemas.RUN_KEY))).scalar())
    run_inputs = input_files.withColumn("run", run_keys).select(
        "run.*", "file_path", "size_bytes"
    )
    run_inputs.write.mode("append").parquet(f"{base_path}/inputs")
    records.write.mode("append").parquet(f"{base_path}/runs")
    stored_df, _ = read_records(records.sparkSession, base_path)
    return stored_df.join(records.select(*schemas.RUN_KEY), schemas.RUN_KEY).select(
        *records.columns
    )


def read_records(spark: SparkSession, base_path: str) -> tuple[DataFrame, DataFrame]:
    """Read the `runs` and `inputs` tables under `base_path`. `runs` can be used as a run log."""
    reader = spark.read.option("mergeSchema", True)
    root = storage.literal(base_path)
    return reader.parquet(f"{root}/runs"), reader.parquet(f"{root}/inputs")


def _aggregate_task_metrics(log_lines: DataFrame) -> DataFrame:
    tasks = read_events(
        log_lines, [TASK_END], [*TIME_FIELDS, *SHUFFLE_READ_FIELDS, *_SUMMED_METRICS]
    )
    return tasks.groupBy("app_id").agg(
        count("*").alias("tasks"),
        F.max(duration_ms()).alias("max_task_ms"),
        F.sum(shuffle_read_bytes()).alias("shuffle_read_bytes"),
        *(sum_or_zero(metric).alias(metric) for metric in _SUMMED_METRICS),
    )


def _summarize_executed_plans(log_lines: DataFrame) -> DataFrame:
    """Return the executed join types and the number of shuffle and broadcast exchanges per log.

    Broadcast joins are omitted when a shuffle join is present, as they only flag its hot keys.
    """
    node_name = col("node_name")

    def collect_join_types(pattern: str) -> Column:
        join_types = sort_array(collect_set(when(node_name.rlike(pattern), node_name)))
        return nullif(concat_ws(", ", join_types), lit(""))

    return (
        join_changes(log_lines)
        .filter(col("final_count") > 0)
        .groupBy("app_id")
        .agg(
            coalesce(
                collect_join_types("^(?!Broadcast).*Join$"), collect_join_types("Join$")
            ).alias("join_type"),
            F.sum(when(node_name.endswith("Exchange"), col("final_count"))).alias(
                "exchanges"
            ),
        )
    )
