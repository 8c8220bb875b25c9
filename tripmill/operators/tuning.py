"""Tuning reports from `event_lines`: core utilization, wasted task time and shuffle sizing."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from tripmill.functions.numbers import MEBIBYTE, ceil_div, sum_or_zero
from tripmill.functions.tasks import (
    SHUFFLE_READ_FIELDS,
    TIME_FIELDS,
    duration_ms,
    when_event_type,
    shuffle_read_bytes,
    succeeded,
)
from tripmill.operators.stage_reports import STAGE_KEY, stage_events, stage_tasks
from tripmill.sources.event_logs import (
    APPLICATION_START,
    STAGE_COMPLETED,
    TASK_END,
    read_events,
)

TARGET_PARTITION_BYTES = 128 * MEBIBYTE
# Adaptive query execution (AQE) also uses a factor of five to detect skewed partitions.
_SKEW_FACTOR = 5
_OVERPARTITION_FACTOR = 4


def stage_durations(lines: DataFrame) -> DataFrame:
    """Report the duration and core utilization of each completed stage attempt.

    `busy_cores` is the mean task concurrency. A `longest_task_share` near 1 in a stage with many
    tasks indicates a straggler, so more cores would not help. Both are null unless the stage
    duration is positive. If an attempt has multiple completion events, the last is used.
    """
    time_fields = ["stage_submitted_ms", "stage_completed_ms", *TIME_FIELDS]
    completion_line = when_event_type(STAGE_COMPLETED, "line_no")
    stage_ms = col("stage_completed_ms") - col("stage_submitted_ms")
    task_ms = when_event_type(TASK_END, duration_ms())
    elapsed_ms = when(col("stage_ms") > 0, col("stage_ms"))
    return (
        stage_events(lines, [STAGE_COMPLETED], time_fields)
        .groupBy(*STAGE_KEY)
        .agg(
            count(completion_line).alias("completions"),
            max_by(stage_ms, completion_line).alias("stage_ms"),
            count_if(col("event") == TASK_END).alias("tasks"),
            sum_or_zero(task_ms).alias("task_ms"),
            F.max(task_ms).alias("max_task_ms"),
        )
        .filter(col("completions") > 0)
        .drop("completions")
        .withColumn("busy_cores", col("task_ms") / elapsed_ms)
        .withColumn("longest_task_share", col("max_task_ms") / elapsed_ms)
    )


def wasted_task_time(lines: DataFrame) -> DataFrame:
    """Report wasted task time per application. Runs with wasted time are unreliable benchmarks.

    Time is wasted when a task fails, is killed, or recomputes a partition that already succeeded
    in the same stage attempt (e.g. speculation). Tasks without a positive duration are excluded.
    """
    task_ms = col("duration_ms")
    is_killed = col("end_reason").eqNullSafe("TaskKilled")
    success_ms = sum_or_zero(when(succeeded(), task_ms))
    first_success_ms = min_by(task_ms, when(succeeded(), col("line_no")))
    partitions = (
        stage_tasks(lines, ["task_index", *TIME_FIELDS])
        .withColumn("duration_ms", duration_ms())
        .filter(task_ms > 0)
        .groupBy(*STAGE_KEY, "task_index")
        .agg(
            F.sum(task_ms).alias("task_ms"),
            F.sum(when(~succeeded() & ~is_killed, task_ms)).alias("failed_ms"),
            F.sum(when(is_killed, task_ms)).alias("killed_ms"),
            when(isnotnull("task_index"), success_ms - first_success_ms).alias(
                "repeated_ms"
            ),
        )
    )
    sum_fields = ["task_ms", "failed_ms", "killed_ms", "repeated_ms"]
    wasted_ms = col("failed_ms") + col("killed_ms") + col("repeated_ms")
    return (
        partitions.groupBy("app_id")
        .agg(*(sum_or_zero(name).alias(name) for name in sum_fields))
        .withColumn("wasted_share", wasted_ms / col("task_ms"))
    )


def shuffle_partition_advice(
    lines: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES
) -> DataFrame:
    """Recommend a shuffle partition count per application name from its largest logged shuffle.

    Uses the stage attempt with the most shuffle read bytes, counting only each partition's first
    successful task. `advice` is "skewed" if a partition exceeds both `target_bytes` and five times
    the mean, which more partitions would not fix. Otherwise it is "more" if there were fewer tasks
    than `needed_partitions`, "fewer" if there were over four times as many, or "keep".
    """
    ids = ["stage_id", "stage_attempt", "task_index"]
    fields = ["app_name", *ids, "end_reason", "disk_spill_bytes", *SHUFFLE_READ_FIELDS]
    events = read_events(lines, [TASK_END, APPLICATION_START], fields)
    is_valid_task = reduce(
        and_, map(isnotnull, ids), (col("event") == TASK_END) & succeeded()
    )
    app_start = when_event_type(APPLICATION_START, struct("line_no", "app_name"))
    task_stats = when(
        is_valid_task, struct("line_no", shuffle_read_bytes(), "disk_spill_bytes")
    )
    shuffle_stats = struct(
        F.sum("first.shuffle_read_bytes").alias("shuffle_bytes"),
        count("first").alias("tasks"),
        F.max("first.shuffle_read_bytes").alias("max_task_bytes"),
        sum_or_zero("first.disk_spill_bytes").alias("disk_spill_bytes"),
    )
    largest_shuffles = (
        events.groupBy("app_id", *ids)
        .agg(F.min(app_start).alias("start"), F.min(task_stats).alias("first"))
        .groupBy(*STAGE_KEY)
        .agg(F.min("start").alias("start"), shuffle_stats.alias("shuffle"))
        .groupBy("app_id")
        .agg(
            F.min("start")["app_name"].alias("app_name"),
            F.max("shuffle").alias("shuffle"),
        )
        .groupBy("app_name")
        .agg(count("*").alias("apps"), F.max("shuffle").alias("shuffle"))
        .select("app_name", "apps", "shuffle.*")
        .filter(isnotnull("app_name") & (col("shuffle_bytes") > 0))
    )
    total_bytes = col("shuffle_bytes")
    tasks = col("tasks")
    max_bytes = col("max_task_bytes")
    needed_partitions = ceil_div(total_bytes, target_bytes)
    advice = (
        when(
            (max_bytes > target_bytes)
            & (max_bytes > _SKEW_FACTOR * total_bytes / tasks),
            "skewed",
        )
        .when(tasks < needed_partitions, "more")
        .when(tasks > _OVERPARTITION_FACTOR * needed_partitions, "fewer")
        .otherwise("keep")
    )
    return largest_shuffles.withColumns(
        {"needed_partitions": needed_partitions, "advice": advice}
    )
