"""Resource allocation and scheduler overhead of runs, derived from Spark event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tripmill.functions.numbers import sum_or_zero
from tripmill.functions.tasks import TIME_FIELDS, duration_ms, when_event_type
from tripmill.operators.application_reports import parse_variant_names
from tripmill.operators.run_statistics import VARIANT_KEY
from tripmill.plans.joins import join_group_aggregates
from tripmill.plans.lineage import materialize
from tripmill.plans.ordering import with_exclusive_running_sum
from tripmill.sources.event_logs import (
    APPLICATION_END,
    APPLICATION_START,
    ENVIRONMENT_UPDATE,
    EXECUTOR_ADDED,
    LOG_START,
    TASK_END,
    read_events,
)

RESOURCE_COLUMNS = ("spark_version", "executor_memory", "executors", "cores")


def get_run_resources(lines: DataFrame) -> DataFrame:
    """Return `RESOURCE_COLUMNS` and `start_ms` for each application named "experiment-variant"."""
    event_types = [LOG_START, APPLICATION_START, ENVIRONMENT_UPDATE, EXECUTOR_ADDED]
    fields = [
        "app_name",
        "timestamp_ms",
        *RESOURCE_COLUMNS[:2],
        "added_executor_id",
        "total_cores",
    ]
    agg_specs = {
        "start": (
            F.min,
            when_event_type(APPLICATION_START, struct("line_no", *fields[:2])),
        ),
        "log": (F.min, when_event_type(LOG_START, struct("line_no", "spark_version"))),
        "settings": (
            F.max,
            when_event_type(ENVIRONMENT_UPDATE, struct("line_no", "executor_memory")),
        ),
    }
    applications = (
        read_events(lines, event_types, fields)
        .groupBy(
            "app_id",
            when_event_type(EXECUTOR_ADDED, "added_executor_id").alias("executor"),
        )
        .agg(
            F.max("total_cores").alias("cores"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in agg_specs.items()
            ),
        )
        .groupBy("app_id")
        .agg(
            count("executor").alias("executors"),
            sum_or_zero(when(isnotnull("executor"), col("cores"))).alias("cores"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()),
        )
        .select("*", "start.app_name", "log.spark_version", "settings.executor_memory")
        .withColumn("start_ms", col("start.timestamp_ms"))
    )
    started_apps = parse_variant_names(applications.filter(isnotnull("start_ms")))
    return started_apps.select("app_id", *VARIANT_KEY, *RESOURCE_COLUMNS, "start_ms")


def audit_resources(lines: DataFrame) -> DataFrame:
    """Compare each run's version, executors, cores and memory with its experiment's first run."""
    runs = materialize(get_run_resources(lines))
    resources = struct(*RESOURCE_COLUMNS).alias("resources")
    reference_runs = runs.groupBy("experiment").agg(
        F.min(struct("start_ms", "app_id", resources)).alias("first"),
        count("*").alias("runs"),
    )
    return join_group_aggregates(runs, reference_runs, ["experiment"], "runs").select(
        "app_id",
        *VARIANT_KEY,
        *RESOURCE_COLUMNS,
        col("first.app_id").alias("reference_app"),
        resources.eqNullSafe(col("first.resources")).alias("same_resources"),
    )


def scheduler_overhead(lines: DataFrame) -> DataFrame:
    """Compute task overhead and idle time (no tasks running) for each finished application.

    `overhead_ms` is task duration in excess of executor run time. Overhead and idle time both grow
    with the number of `scan_tasks`, which is why small files slow a run down.
    """
    fields = ["timestamp_ms", *TIME_FIELDS, "input_bytes", "executor_run_ms"]
    events = materialize(
        read_events(lines, [TASK_END, APPLICATION_START, APPLICATION_END], fields)
    )
    is_task = (col("event") == TASK_END) & (col("finish_ms") > col("launch_ms"))
    overhead_ms = greatest(duration_ms() - col("executor_run_ms"), lit(0))
    app_metrics = events.groupBy("app_id").agg(
        min_by("timestamp_ms", when_event_type(APPLICATION_START, "line_no")).alias(
            "start_ms"
        ),
        max_by("timestamp_ms", when_event_type(APPLICATION_END, "line_no")).alias(
            "end_ms"
        ),
        count_if(is_task).alias("tasks"),
        count_if(is_task & (col("input_bytes") > 0)).alias("scan_tasks"),
        sum_or_zero(when(is_task, duration_ms())).alias("task_ms"),
        sum_or_zero(when(is_task, overhead_ms)).alias("overhead_ms"),
    )
    app_metrics = materialize(app_metrics.filter(col("end_ms") >= col("start_ms")))
    app_duration_ms = col("end_ms") - col("start_ms")
    return app_metrics.join(
        _compute_busy_time(events.filter(is_task), app_metrics), "app_id", "left"
    ).select(
        "app_id",
        app_duration_ms.alias("duration_ms"),
        "tasks",
        "scan_tasks",
        "task_ms",
        "overhead_ms",
        (app_duration_ms - coalesce("busy_ms", lit(0))).alias("idle_ms"),
    )


def _compute_busy_time(tasks: DataFrame, app_metrics: DataFrame) -> DataFrame:
    """Compute the time within each application's lifetime when at least one task was running.

    This is the sum of busy interval end times minus their start times. Task concurrency is a
    running sum computed in slices, so the work for a large log is distributed.
    """
    deltas = tasks.select(
        "app_id", expr("stack(2, launch_ms, 1, finish_ms, -1) AS (at_ms, step)")
    )
    net_deltas = deltas.groupBy("app_id", "at_ms").agg(F.sum("step").alias("net"))
    concurrency = with_exclusive_running_sum(
        net_deltas, ["app_id"], ["at_ms"], "net", "before"
    )
    sign = (col("before") > 0).cast("int") - (col("before") + col("net") > 0).cast(
        "int"
    )
    offset_ms = greatest(least("at_ms", "end_ms"), "start_ms") - col("start_ms")
    app_bounds = app_metrics.select("app_id", "start_ms", "end_ms", "tasks")
    transitions = join_group_aggregates(
        concurrency.filter(sign != 0), app_bounds, ["app_id"], "tasks"
    )
    return transitions.groupBy("app_id").agg(F.sum(sign * offset_ms).alias("busy_ms"))
