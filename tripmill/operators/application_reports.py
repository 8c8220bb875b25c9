"""Compute application and job metrics from `event_lines` and match them to benchmark runs."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
    translate,
    trim,
)

from tripmill.functions.json_fields import variant_as
from tripmill.functions.numbers import sum_or_zero
from tripmill.functions.tasks import (
    SHUFFLE_READ_FIELDS,
    TIME_FIELDS,
    duration_ms,
    when_event_type,
    shuffle_read_bytes,
)
from tripmill.functions.times import epoch_millis
from tripmill.operators.run_statistics import VARIANT_KEY, pair_variants
from tripmill.plans.intervals import join_best_interval
from tripmill.plans.lineage import materialize, store
from tripmill.plans.quantiles import aggregate_with_medians
from tripmill.session import ADAPTIVE_SETTINGS, DEFAULT_SETTINGS, NOT_SET
from tripmill.sources.event_logs import (
    APPLICATION_END,
    APPLICATION_START,
    ENVIRONMENT_UPDATE,
    JOB_END,
    JOB_START,
    STAGE_COMPLETED,
    TASK_END,
    filter_lines_by_event_type,
    once_per_line,
    parse_lines,
    read_events,
)

_APPLICATION_FIELDS = ("app_name", "timestamp_ms", *TIME_FIELDS)
_SHUFFLE_SPILL_FIELDS = ("shuffle_write_bytes", "disk_spill_bytes")


def _aggregate_applications(events: DataFrame, byte_fields: Sequence[str]) -> DataFrame:
    """Return each application's first start, last end, and totals over all task-end events."""
    start_line = when_event_type(APPLICATION_START, "line_no")
    end_line = when_event_type(APPLICATION_END, "line_no")
    return events.groupBy("app_id").agg(
        min_by("app_name", start_line).alias("app_name"),
        min_by("timestamp_ms", start_line).alias("start_ms"),
        max_by("timestamp_ms", end_line).alias("end_ms"),
        (count(end_line) > 0).alias("finished"),
        count_if(col("event") == JOB_START).alias("jobs"),
        count_if(col("event") == STAGE_COMPLETED).alias("stages"),
        count_if(col("event") == TASK_END).alias("tasks"),
        F.max(when_event_type(TASK_END, duration_ms())).alias("max_task_ms"),
        *(
            sum_or_zero(when_event_type(TASK_END, name)).alias(name)
            for name in byte_fields
        ),
    )


def _get_finished_applications(lines: DataFrame) -> DataFrame:
    event_types = [TASK_END, APPLICATION_START, APPLICATION_END]
    events = read_events(
        lines, event_types, [*_APPLICATION_FIELDS, *_SHUFFLE_SPILL_FIELDS]
    )
    return (
        _aggregate_applications(events, _SHUFFLE_SPILL_FIELDS)
        .filter("finished")
        .drop("finished")
    )


def application_metrics(lines: DataFrame) -> DataFrame:
    """Return duration, job, stage, task, shuffle and spill metrics for each application.

    Unfinished applications are included.
    """
    byte_fields = ["input_bytes", *SHUFFLE_READ_FIELDS, *_SHUFFLE_SPILL_FIELDS]
    parsed_df = parse_lines(lines, [*_APPLICATION_FIELDS, *byte_fields])
    events = once_per_line(parsed_df.filter("is_object").drop("line", "is_object"))
    return _aggregate_applications(events, byte_fields).select(
        "app_id",
        "app_name",
        "finished",
        (col("end_ms") - col("start_ms")).alias("duration_ms"),
        "jobs",
        "stages",
        "tasks",
        "max_task_ms",
        "input_bytes",
        shuffle_read_bytes(),
        *_SHUFFLE_SPILL_FIELDS,
    )


def job_metrics(lines: DataFrame) -> DataFrame:
    """Return duration, stage and task metrics for each job.

    A stage listed by multiple jobs is attributed to the lowest job ID.
    """
    fields = ["job_id", "job_submitted_ms", "job_completed_ms", "stage_ids", "stage_id"]
    events = materialize(
        read_events(lines, [TASK_END, JOB_START, JOB_END], [*fields, *TIME_FIELDS])
    )
    job_key = ["app_id", "job_id"]
    stage_key = ["app_id", "stage_id"]
    start_line = when_event_type(JOB_START, "line_no")
    end_line = when_event_type(JOB_END, "line_no")
    duration = min_by("job_completed_ms", end_line) - min_by(
        "job_submitted_ms", start_line
    )
    jobs = (
        events.filter(col("event").isin(JOB_START, JOB_END) & isnotnull("job_id"))
        .groupBy(*job_key)
        .agg(
            count(start_line).alias("starts"),
            duration.alias("duration_ms"),
            min_by("stage_ids", start_line).alias("stage_ids"),
        )
        .filter(col("starts") > 0)
    )
    stage_to_job = (
        jobs.select(*job_key, explode("stage_ids").alias("stage_id"))
        .groupBy(*stage_key)
        .agg(F.min("job_id").alias("job_id"))
    )
    task_totals = (
        events.filter(col("event") == TASK_END)
        .groupBy(*stage_key)
        .agg(count("*").alias("tasks"), F.sum(duration_ms()).alias("task_ms"))
        .join(stage_to_job, stage_key)
        .groupBy(*job_key)
        .agg(
            count("*").alias("run_stages"),
            F.sum("tasks").alias("tasks"),
            F.sum("task_ms").alias("task_ms"),
        )
    )
    metric_cols = ["listed_stages", "run_stages", "tasks", "task_ms"]
    return (
        jobs.withColumn("listed_stages", array_size("stage_ids").cast("bigint"))
        .join(task_totals, job_key, "left")
        .select(*job_key, "duration_ms", *metric_cols)
        .fillna(0, metric_cols)
    )


def settings_audit(lines: DataFrame) -> DataFrame:
    """Report each application's final value for each `DEFAULT_SETTINGS` key and flag deviations."""

    def normalize_value(value: Column) -> Column:
        return translate(trim(value), ascii_uppercase, ascii_lowercase)

    def audit_setting(setting: str) -> Column:
        logged = variant_as(col("settings")[setting], "STRING")
        effective = coalesce(
            logged, lit("true" if setting in ADAPTIVE_SETTINGS else NOT_SET)
        )
        return struct(
            lit(setting).alias("setting"),
            coalesce(logged, lit(NOT_SET)).alias("value"),
            (normalize_value(effective) != DEFAULT_SETTINGS[setting]).alias("deviates"),
        )

    return (
        parse_lines(
            filter_lines_by_event_type(lines, [ENVIRONMENT_UPDATE]), ["settings"]
        )
        .filter(col("event") == ENVIRONMENT_UPDATE)
        .groupBy("app_id")
        .agg(max_by("settings", "line_no").alias("settings"))
        .select("app_id", inline(array(*map(audit_setting, DEFAULT_SETTINGS))))
    )


def join_runs_to_applications(run_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each distinct run to the metrics of the "experiment-variant" application that logged it.

    If several matching applications were running at that time, use the most recently started one.
    """
    runs = run_log.withColumns(
        {
            "app_name": concat_ws("-", *VARIANT_KEY),
            "logged_ms": epoch_millis(col("run_ts_utc")),
        }
    )
    joined_df = join_best_interval(
        runs,
        _get_finished_applications(lines),
        keys=["app_name"],
        at="logged_ms",
        start="start_ms",
        end="end_ms",
        preference=[-col("start_ms"), col("app_id")],
    )
    run_cols = ["run_ts_utc", *VARIANT_KEY, "elapsed_sec", "output_files"]
    return joined_df.select(
        *run_cols, "app_id", "tasks", "max_task_ms", *_SHUFFLE_SPILL_FIELDS
    )


def parse_variant_names(applications: DataFrame) -> DataFrame:
    """Split `app_name` on its last hyphen into `VARIANT_KEY` columns, dropping rows without one."""
    app_name = col("app_name")
    variant = substring_index(app_name, "-", -1)
    experiment = left(app_name, length(app_name) - length(variant) - 1)
    variant_apps = applications.filter(app_name.contains("-"))
    return variant_apps.withColumns({"experiment": experiment, "variant": variant})


def check_optimization_claims(lines: DataFrame, material_pct: int = 10) -> DataFrame:
    """Compare median task count, shuffle and spill for each pair of variants in an experiment.

    Applications are named "experiment-variant". A difference is `material` if it exceeds
    `material_pct` percent of the larger median.
    """
    runs = parse_variant_names(_get_finished_applications(lines))
    metrics_df = runs.unpivot(
        VARIANT_KEY, ["tasks", *_SHUFFLE_SPILL_FIELDS], "metric", "value"
    )
    summaries = aggregate_with_medians(
        store(metrics_df),
        [*VARIANT_KEY, "metric"],
        [count("*").alias("apps")],
        {"median": "value"},
    )
    median_a = col("median_a")
    median_b = col("median_b")
    is_material = 100 * F.abs(median_a - median_b) > material_pct * greatest(
        median_a, median_b
    )
    return pair_variants(summaries, ["experiment", "metric"]).select(
        "experiment",
        "variant_a",
        "variant_b",
        "metric",
        "apps_a",
        "apps_b",
        median_a,
        median_b,
        is_material.alias("material"),
    )
