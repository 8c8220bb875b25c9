"""Final benchmark step: report which variant comparisons are valid, and why the others are not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bit_xor,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    isnotnull,
    isnull,
    least,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripmill.operators.application_reports import (
    check_optimization_claims,
    settings_audit,
)
from tripmill.operators.query_plans import get_final_join_types
from tripmill.operators.resources import RESOURCE_COLUMNS, get_run_resources
from tripmill.operators.run_inputs import deduplicate_run_files
from tripmill.operators.run_statistics import (
    MIN_REPORTABLE_RUNS,
    VARIANT_KEY,
    summarize_runs,
    get_timed_runs,
    pair_variants,
)
from tripmill.sources.schemas import RUN_KEY
from tripmill.sources.tables import overwrite_table

# Variants that represent default Spark behaviour. Others may override settings intentionally.
BASELINE_VARIANTS = ("baseline", "auto")

_PAIR_KEYS = ["experiment", "variant_a", "variant_b"]


def publish_conclusions(
    run_log: DataFrame, run_inputs: DataFrame, event_lines: DataFrame, output_path: str
) -> DataFrame:
    """Validate every variant pair of each experiment in the run log and overwrite `output_path`.

    A comparison is `quotable` and has a `time_pct` (b's warm median as a percentage of a's) only
    if it passes every rule. Missing evidence is also a violation. `broken_rules` lists them all:

    - `too_few_runs`: a variant has fewer than three timed runs.
    - `input_unrecorded`, `input_differs`: a timed run has no input file list, or the lists differ
      in paths or sizes.
    - `no_event_log`: no run of a variant still has an event log. Later rules use available logs.
    - `resources_differ`: runs differ in engine version, executors, cores or memory.
    - `baseline_settings_changed`: the baseline, or either variant if neither is a baseline, ran
      with non-default settings.
    - `no_material_change`: the same joins ran, and median tasks, shuffle and spill are within 10%.
    """
    variants_df = (
        summarize_runs(run_log)
        .join(_summarize_inputs(run_log, run_inputs), VARIANT_KEY)
        .join(_summarize_event_logs(event_lines), VARIANT_KEY, "left")
    )
    changed_metrics = sort_array(collect_list(when(col("material"), col("metric"))))
    claims_df = (
        check_optimization_claims(event_lines)
        .groupBy(*_PAIR_KEYS)
        .agg(changed_metrics.alias("metrics"))
    )
    join_change = when(col("joins_a") != col("joins_b"), "joins")
    violations = concat_ws(
        ",",
        *(
            when(is_violated, rule)
            for rule, is_violated in _build_violation_conditions().items()
        ),
    )
    time_pct = try_divide(100 * col("median_sec_b"), col("median_sec_a"))
    comparisons_df = (
        pair_variants(variants_df, ["experiment"])
        .join(claims_df, _PAIR_KEYS, "left")
        .withColumn("changes", concat_ws(",", join_change, "metrics"))
        .withColumn("broken_rules", violations)
        .withColumn("quotable", col("broken_rules") == "")
        .withColumn("time_pct", when(col("quotable"), time_pct))
    )
    metric_columns = [
        "runs_a",
        "runs_b",
        "median_sec_a",
        "median_sec_b",
        "time_pct",
        "changes",
    ]
    return overwrite_table(
        comparisons_df.select(*_PAIR_KEYS, *metric_columns, "quotable", "broken_rules"),
        output_path,
    )


def _build_violation_conditions() -> dict[str, Column]:
    def differs_across_runs(name: str) -> Column:
        bounds = concat(f"{name}_a", f"{name}_b")
        return array_min(bounds) != array_max(bounds)

    a_is_baseline, b_is_baseline = (
        col(name).isin(*BASELINE_VARIANTS) for name in _PAIR_KEYS[1:]
    )
    both_logged = isnotnull("resources_a") & isnotnull("resources_b")
    return {
        "too_few_runs": least("runs_a", "runs_b") < MIN_REPORTABLE_RUNS,
        "input_unrecorded": col("unrecorded_a") | col("unrecorded_b"),
        "input_differs": differs_across_runs("inputs"),
        "no_event_log": ~both_logged,
        "resources_differ": differs_across_runs("resources"),
        "baseline_settings_changed": (
            col("deviates_a") & (a_is_baseline | ~b_is_baseline)
        )
        | (col("deviates_b") & (b_is_baseline | ~a_is_baseline)),
        "no_material_change": both_logged & (col("changes") == ""),
    }


def _min_max(value: Column) -> Column:
    """Aggregate to `[min, max]`, which is enough to check whether all runs have the same value."""
    return array(F.min(value), F.max(value))


def _summarize_inputs(run_log: DataFrame, run_inputs: DataFrame) -> DataFrame:
    """Return each variant's min and max input digest, and whether any run has no recorded input."""
    digest = bit_xor(xxhash64("file_path", "size_bytes")).alias("digest")
    digests_df = deduplicate_run_files(run_inputs).groupBy(*RUN_KEY).agg(digest)
    runs_df = get_timed_runs(run_log).join(digests_df, RUN_KEY, "left")
    return runs_df.groupBy(*VARIANT_KEY).agg(
        _min_max(col("digest")).alias("inputs"),
        bool_or(isnull("digest")).alias("unrecorded"),
    )


def _summarize_event_logs(event_lines: DataFrame) -> DataFrame:
    """Summarize each variant's resources, settings and join types from the event logs."""
    settings_df = (
        settings_audit(event_lines)
        .groupBy("app_id")
        .agg(bool_or("deviates").alias("deviates"))
    )
    join_types = sort_array(array_distinct(flatten(collect_set("joins")))).alias(
        "joins"
    )
    return (
        get_run_resources(event_lines)
        .join(settings_df, "app_id", "left")
        .join(
            get_final_join_types(event_lines).groupBy("app_id").agg(join_types),
            "app_id",
            "left",
        )
        .groupBy(*VARIANT_KEY)
        .agg(
            _min_max(struct(*RESOURCE_COLUMNS)).alias("resources"),
            bool_or("deviates").alias("deviates"),
            join_types,
        )
    )
