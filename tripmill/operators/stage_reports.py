"""Stage and task figures from `event_lines`: what a history server shows one page at a time.

Each report parses only the events and fields that it needs, and parses them once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tripmill.functions.numbers import add_or_zero, int_div, sum_or_zero
from tripmill.functions.tasks import (
    SHUFFLE_READ_FIELDS,
    TIME_FIELDS,
    duration_ms,
    shuffle_read_bytes,
    succeeded,
)
from tripmill.plans.joins import join_group_aggregates
from tripmill.plans.lineage import store
from tripmill.plans.ordering import exclusive_running_sum
from tripmill.plans.quantiles import aggregate_with_medians
from tripmill.sources.event_logs import (
    STAGE_COMPLETED,
    STAGE_SUBMITTED,
    TASK_END,
    Transform,
    once_per_line,
    read_events,
)

STAGE_KEY = ["app_id", "stage_id", "stage_attempt"]

_MINUTE_MS = 60_000


def stage_tasks(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Task ends that name their stage attempt, with `end_reason` and the given fields."""
    tasks = read_events(
        lines, [TASK_END], ["stage_id", "stage_attempt", "end_reason", *fields]
    )
    return tasks.filter(isnotnull("stage_id") & isnotnull("stage_attempt"))


def stage_events(
    lines: DataFrame,
    stage_kinds: Sequence[str],
    fields: Sequence[str],
    once: Transform = once_per_line,
) -> DataFrame:
    """Task ends and stage events of these kinds, each under the `STAGE_KEY` that it names."""
    ids = ["stage_id", "stage_attempt"]
    in_stage_info = [f"info_{name}" for name in ids]
    events = read_events(
        lines, [TASK_END, *stage_kinds], [*ids, *in_stage_info, *fields], once
    )
    is_task = col("event") == TASK_END
    named = {
        name: when(is_task, col(name)).otherwise(col(f"info_{name}")) for name in ids
    }
    return events.withColumns(named).dropna(subset=ids)


def stage_metrics(lines: DataFrame) -> DataFrame:
    """Tasks, longest and median task, shuffle and spill per stage attempt. Failures count too."""
    written = ["shuffle_write_bytes", "memory_spill_bytes", "disk_spill_bytes"]
    summed = ["shuffle_read_bytes", *written]
    tasks = stage_tasks(lines, [*TIME_FIELDS, *SHUFFLE_READ_FIELDS, *written]).select(
        *STAGE_KEY, succeeded(), duration_ms(), shuffle_read_bytes(), *written
    )
    stages = aggregate_with_medians(
        store(tasks),
        STAGE_KEY,
        [
            count("*").alias("tasks"),
            count_if(~col("succeeded")).alias("failed_tasks"),
            F.max("duration_ms").alias("max_task_ms"),
            *(sum_or_zero(name).alias(name) for name in summed),
        ],
        {"median_task_ms": "duration_ms"},
    )
    return stages.select(
        *STAGE_KEY, "tasks", "failed_tasks", "max_task_ms", "median_task_ms", *summed
    )


def straggler_tasks(lines: DataFrame, factor: float = 3.0) -> DataFrame:
    """Successful tasks slower than `factor` times their stage's median, with what they read."""
    reads = ["input_bytes", *SHUFFLE_READ_FIELDS]
    shown = ["app_id", "line_no", "stage_id", "stage_attempt", "task_id", "executor_id"]
    tasks = store(
        stage_tasks(lines, ["task_id", "executor_id", *TIME_FIELDS, *reads])
        .filter(succeeded() & duration_ms().isNotNull())
        .select(*shown, duration_ms(), add_or_zero(*reads).alias("read_bytes"))
    )
    limit_ms = factor * col("median_ms")
    slow_stages = aggregate_with_medians(
        tasks,
        STAGE_KEY,
        [count("*").alias("tasks"), F.max("duration_ms").alias("max_ms")],
        {"median_ms": "duration_ms", "median_read_bytes": "read_bytes"},
    ).filter(col("max_ms") > limit_ms)
    return (
        join_group_aggregates(tasks.rows, slow_stages, STAGE_KEY, "tasks")
        .filter(col("duration_ms") > limit_ms)
        .select(*shown, "duration_ms", "median_ms", "read_bytes", "median_read_bytes")
    )


def shuffle_partition_skew(lines: DataFrame) -> DataFrame:
    """How shuffle input fell on each stage's partitions, by each partition's first success."""
    partitions = store(
        stage_tasks(lines, ["task_index", *SHUFFLE_READ_FIELDS])
        .filter(succeeded() & isnotnull("task_index"))
        .groupBy(*STAGE_KEY, "task_index")
        .agg(min_by(shuffle_read_bytes(), "line_no").alias("bytes"))
    )
    largest_first = struct(-col("bytes"), "task_index")
    stages = aggregate_with_medians(
        partitions,
        STAGE_KEY,
        [
            count("*").alias("partitions"),
            count_if(col("bytes") == 0).alias("empty_partitions"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("max_bytes"),
            min_by("task_index", largest_first).alias("largest_partition"),
        ],
        {"median_bytes": "bytes"},
    )
    mean = col("total_bytes") / col("partitions")
    return stages.filter(col("total_bytes") > 0).select(
        *STAGE_KEY,
        "partitions",
        "empty_partitions",
        "total_bytes",
        "max_bytes",
        "median_bytes",
        (col("max_bytes") / mean).alias("max_to_avg_ratio"),
        "largest_partition",
    )


def executor_load(lines: DataFrame) -> DataFrame:
    """Each executor's tasks, its share of the application's task time, and its peak concurrency.

    The peak is the highest running sum of +1 at launches and -1 at finishes. Changes are netted
    per millisecond and summed within each minute, then across minutes, so no window sees tasks.
    """
    executor = ["app_id", "executor_id"]
    tasks = read_events(lines, [TASK_END], ["executor_id", *TIME_FIELDS])
    launch = struct(col("launch_ms").alias("at_ms"), lit(1).alias("step"))
    finish = struct(col("finish_ms").alias("at_ms"), lit(-1).alias("step"))
    launched = col("step") == 1
    instants = (
        tasks.filter(isnotnull("executor_id") & (col("finish_ms") > col("launch_ms")))
        .select(*executor, duration_ms(), inline(array(launch, finish)))
        .groupBy(*executor, "at_ms")
        .agg(
            count_if(launched).alias("tasks"),
            F.sum(when(launched, col("duration_ms"))).alias("busy_ms"),
            F.sum("step").alias("net"),
        )
        .withColumns(
            {"minute": int_div(col("at_ms"), _MINUTE_MS), "peak_tasks": col("net")}
        )
    )
    minutes = _merge_spans(instants, [*executor, "minute"], "at_ms")
    share = col("busy_ms") / F.sum("busy_ms").over(Window.partitionBy("app_id"))
    return _merge_spans(minutes, executor, "minute").select(
        *executor, "tasks", "busy_ms", share.alias("busy_share"), "peak_tasks"
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge consecutive time spans, each with its `net` change and its peak above its start."""
    return (
        spans.withColumn(
            "peak_tasks",
            exclusive_running_sum("net", keys, [order]) + col("peak_tasks"),
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("tasks", "busy_ms", "net")),
            F.max("peak_tasks").alias("peak_tasks"),
        )
    )


def stage_progress(lines: DataFrame, once: Transform = once_per_line) -> DataFrame:
    """The state and task counts of every stage attempt, in any line order.

    A stream passes its own way to drop repeated lines as `once`.
    """
    fields = ["end_reason", *TIME_FIELDS, "planned_tasks", "failure_reason"]
    is_task = col("event") == TASK_END
    is_completion = col("event") == STAGE_COMPLETED
    state = (
        when(bool_or(is_completion & isnotnull("failure_reason")), "failed")
        .when(bool_or(is_completion), "completed")
        .otherwise("running")
    )
    return (
        stage_events(lines, [STAGE_SUBMITTED, STAGE_COMPLETED], fields, once)
        .groupBy(*STAGE_KEY)
        .agg(
            state.alias("state"),
            F.max(when(~is_task, col("planned_tasks"))).alias("planned_tasks"),
            count_if(is_task).alias("ended_tasks"),
            count_if(is_task & succeeded()).alias("succeeded_tasks"),
            F.max(when(is_task, duration_ms())).alias("max_task_ms"),
        )
    )
