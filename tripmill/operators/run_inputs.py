"""Input analysis for timed runs: file consistency across runs and runtime scaling by input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    least,
    struct,
    try_divide,
    when,
)

from tripmill.operators.run_statistics import (
    MIN_REPORTABLE_RUNS,
    VARIANT_KEY,
    summarize_groups,
    get_timed_runs,
)
from tripmill.plans.joins import join_group_aggregates
from tripmill.plans.lineage import materialize
from tripmill.plans.ordering import with_exclusive_running_max
from tripmill.sources.schemas import RUN_KEY

GIBIBYTE = 1 << 30


def deduplicate_run_files(run_inputs: DataFrame) -> DataFrame:
    """Return one row per run and file path, keeping the largest recorded size."""
    return run_inputs.groupBy(*RUN_KEY, "file_path").agg(
        F.max("size_bytes").alias("size_bytes")
    )


def audit_inputs(run_log: DataFrame, run_inputs: DataFrame) -> DataFrame:
    """Compare each run's files with those of its experiment's first run with recorded inputs.

    `status` is "same", "different" or, for a run without files, "unrecorded". Only the run's own
    files are looked up; the missing count is derived from the reference run's file count.
    """
    runs = run_log.select(*RUN_KEY).distinct()
    files = materialize(
        deduplicate_run_files(run_inputs).join(runs, RUN_KEY, "left_semi")
    )
    earliest_run = F.min(
        struct("run_ts_utc", "variant", col("count").alias("expected_files"))
    )
    reference_runs = (
        files.groupBy(*RUN_KEY)
        .count()
        .groupBy("experiment")
        .agg(earliest_run.alias("first"))
    )
    reference_runs = materialize(reference_runs.select("experiment", "first.*"))
    expected_files = files.join(reference_runs, RUN_KEY, "left_semi").select(
        "experiment", "file_path", col("size_bytes").alias("expected_bytes")
    )
    comparison = (
        join_group_aggregates(
            files, expected_files, ["experiment", "file_path"], how="left"
        )
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("input_files"),
            F.sum("size_bytes").alias("input_bytes"),
            count("expected_bytes").alias("shared_files"),
            count_if(col("size_bytes") != col("expected_bytes")).alias("resized_files"),
        )
    )
    expected_counts = reference_runs.select("experiment", "expected_files")
    added_count = col("input_files") - col("shared_files")
    missing_count = col("expected_files") - col("shared_files")
    status = (
        when(isnull("input_files"), "unrecorded")
        .when(added_count + missing_count + col("resized_files") == 0, "same")
        .otherwise("different")
    )
    return (
        join_group_aggregates(runs, expected_counts, ["experiment"], how="left")
        .join(comparison, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            "input_files",
            "input_bytes",
            added_count.alias("added_files"),
            missing_count.alias("missing_files"),
            "resized_files",
            status.alias("status"),
        )
        .fillna(0, ["input_files", "input_bytes"])
    )


def input_scaling(run_log: DataFrame, run_inputs: DataFrame) -> DataFrame:
    """Compare each variant's median warm runtime at each input size with the next smaller size.

    `growth` is the ratio of their seconds per GiB; above 1, runtime scaled superlinearly. Each
    size has its own cold run. Runs with no recorded bytes are skipped.
    """
    total_bytes = F.sum("size_bytes").alias("input_bytes")
    input_sizes = deduplicate_run_files(run_inputs).groupBy(*RUN_KEY).agg(total_bytes)
    runs_with_size = get_timed_runs(run_log).join(
        input_sizes.filter(col("input_bytes") > 0), RUN_KEY
    )
    sec_per_gib = col("median_sec") / (col("input_bytes") / GIBIBYTE)
    size_stats = summarize_groups(runs_with_size, [*VARIANT_KEY, "input_bytes"]).select(
        *VARIANT_KEY,
        "input_bytes",
        "runs",
        "median_sec",
        sec_per_gib.alias("sec_per_gib"),
    )
    valid_measurement = when(
        col("median_sec") > 0, struct("input_bytes", "runs", "sec_per_gib")
    )
    with_previous = with_exclusive_running_max(
        size_stats, VARIANT_KEY, ["input_bytes"], valid_measurement, "previous"
    )
    growth = try_divide("sec_per_gib", "previous.sec_per_gib")
    is_reportable = growth.isNotNull() & (
        least("runs", "previous.runs") >= MIN_REPORTABLE_RUNS
    )
    return with_previous.select(
        *size_stats.columns,
        col("previous.input_bytes").alias("previous_bytes"),
        growth.alias("growth"),
        is_reportable.alias("quotable"),
    )
