"""Benchmark statistics computed from the run log.

The first run of each variant is treated as a cold run and reported separately. A result is
reportable only after `MIN_REPORTABLE_RUNS` runs. Identical log rows are deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    ceil,
    col,
    count,
    element_at,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tripmill.functions.numbers import is_finite
from tripmill.plans.joins import join_group_aggregates, join_lookup
from tripmill.plans.lineage import materialize, store
from tripmill.plans.ordering import with_preceding_values
from tripmill.plans.quantiles import aggregate_with_ranks, lower_middle, upper_middle

MIN_REPORTABLE_RUNS = 3
VARIANT_KEY = ["experiment", "variant"]

# Two-sided 95% critical values of Student's t for 1 to 6 degrees of freedom. Higher degrees of
# freedom use the Cornish-Fisher series, with coefficients in powers of 1 / dof.
T_CRITICAL_VALUES = (12.7062, 4.3027, 3.1824, 2.7764, 2.5706, 2.4469)
T_SERIES_COEFFICIENTS = (1.959964, 2.372271, 2.822499, 2.555850, 1.589534)


def get_timed_runs(run_log: DataFrame) -> DataFrame:
    """Return the distinct runs with a finite, non-negative elapsed time."""
    valid_runs = run_log.filter(is_finite("elapsed_sec") & (col("elapsed_sec") >= 0))
    return valid_runs.distinct().select(*VARIANT_KEY, "run_ts_utc", "elapsed_sec")


def _run_order() -> list[Column]:
    """Return sort keys that order runs by timestamp, with the slowest first on ties."""
    return [col("run_ts_utc"), -col("elapsed_sec")]


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Return the cold run time and the median, min and max warm run times per variant."""
    return summarize_groups(get_timed_runs(run_log), VARIANT_KEY)


def summarize_groups(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `summarize_runs` statistics for `get_timed_runs` output grouped by `keys`.

    Filtering out the cold run first would cost another shuffle, so all times are ranked together.
    The warm time at rank k is the time at k if that is below the cold time, else the time at k + 1.
    """

    def get_candidate_ranks(run_count: Column) -> list[Column]:
        ranks = [
            lit(1),
            lower_middle(run_count - 1),
            upper_middle(run_count - 1),
            run_count - 1,
        ]
        return [rank + offset for rank in ranks for offset in (0, 1)]

    def get_warm_time(index: int) -> Column:
        current_sec = get("times", 2 * index)
        next_sec = get("times", 2 * index + 1)
        warm_sec = when(current_sec < col("cold_sec"), current_sec).otherwise(next_sec)
        return when(col("runs") > 1, warm_sec)

    cold_sec = min_by("elapsed_sec", struct(*_run_order()))
    summary = aggregate_with_ranks(
        store(runs),
        keys,
        [count("*").alias("runs"), cold_sec.alias("cold_sec")],
        {"times": "elapsed_sec"},
        get_candidate_ranks,
    )
    min_sec, median_low, median_high, max_sec = map(get_warm_time, range(4))
    return summary.select(
        *keys,
        "runs",
        "cold_sec",
        (median_low / 2 + median_high / 2).alias("median_sec"),
        min_sec.alias("min_sec"),
        max_sec.alias("max_sec"),
        (col("runs") >= MIN_REPORTABLE_RUNS).alias("quotable"),
    )


def run_stability(run_log: DataFrame, precision: float = 0.05) -> DataFrame:
    """Report variability and required sample size for variants with at least two warm runs.

    `needed_runs` is the number of warm runs required to estimate the mean within `precision` at
    95% confidence, using Student's t. Smaller improvements are indistinguishable from noise.
    """
    runs = materialize(
        get_timed_runs(run_log).withColumn("run_id", monotonically_increasing_id())
    )
    cold_runs = runs.groupBy(*VARIANT_KEY).agg(
        count("*").alias("runs"),
        min_by("run_id", struct(*_run_order())).alias("cold_id"),
    )
    warm_stats = (
        join_group_aggregates(runs, cold_runs, VARIANT_KEY, "runs")
        .filter(col("run_id") != col("cold_id"))
        .groupBy(*VARIANT_KEY)
        .agg(
            count("*").alias("warm_runs"),
            avg("elapsed_sec").alias("mean_sec"),
            stddev_samp("elapsed_sec").alias("stddev_sec"),
        )
        .filter((col("warm_runs") > 1) & (col("mean_sec") > 0))
    )
    scaled_cv = col("stddev_sec") / col("mean_sec") / precision
    # A known variance would require `min_runs` runs. Estimating it adds at most three more.
    min_runs = greatest(
        ceil((T_SERIES_COEFFICIENTS[0] * scaled_cv) ** 2), lit(MIN_REPORTABLE_RUNS - 1)
    )
    sample_sizes = sequence(min_runs, min_runs + 3)
    sufficient = F.filter(
        sample_sizes, lambda n: (_t_critical_value(n - 1) * scaled_cv) ** 2 <= n
    )
    estimates = warm_stats.withColumn("needed_runs", array_min(sufficient))
    return estimates.withColumn("enough_runs", col("warm_runs") >= col("needed_runs"))


def _t_critical_value(dof: Column) -> Column:
    approximation = sum(
        coeff / dof**power for power, coeff in enumerate(T_SERIES_COEFFICIENTS)
    )
    table_value = element_at(lit(list(T_CRITICAL_VALUES)), dof.cast("int"))
    return when(dof <= len(T_CRITICAL_VALUES), table_value).otherwise(approximation)


def pair_variants(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Self-join one-row variant summaries into pairs, with columns suffixed `_a` and `_b`.

    Repartitioning distributes the pairs of an experiment with many variants across tasks.
    """
    summaries = materialize(summaries)

    def with_suffix(suffix: str) -> DataFrame:
        value_columns = [name for name in summaries.columns if name not in keys]
        return summaries.withColumnsRenamed(
            {name: name + suffix for name in value_columns}
        )

    num_partitions = summaries.sparkSession.sparkContext.defaultParallelism
    left = with_suffix("_a").repartition(num_partitions, *keys, "variant_a")
    return join_lookup(left, with_suffix("_b"), keys).filter(
        col("variant_a") < col("variant_b")
    )


def compare_variants(run_log: DataFrame) -> DataFrame:
    """Compare warm medians per variant pair, with b as a percentage of a if both are reportable."""
    summaries = summarize_runs(run_log).select(
        *VARIANT_KEY, "runs", "median_sec", "quotable"
    )
    median_a = col("median_sec_a")
    median_b = col("median_sec_b")
    both_reportable = col("quotable_a") & col("quotable_b")
    return pair_variants(summaries, ["experiment"]).select(
        "experiment",
        "variant_a",
        "variant_b",
        "runs_a",
        "runs_b",
        median_a.alias("median_a_sec"),
        median_b.alias("median_b_sec"),
        when(both_reportable, try_divide(100 * median_b, median_a)).alias("time_pct"),
    )


def run_regressions(
    run_log: DataFrame, history: int = 5, min_history: int = 3, factor: float = 1.5
) -> DataFrame:
    """Find warm runs slower than `factor` times the median of the previous `history` warm runs."""
    runs = with_preceding_values(
        get_timed_runs(run_log),
        VARIANT_KEY,
        _run_order(),
        "elapsed_sec",
        history + 1,
        "earlier",
    )
    # Skip the oldest preceding run: it is either the cold run or outside the history window.
    warm_times = sort_array(F.slice("earlier", 2, history))
    size = F.size(warm_times)
    low, high = (
        get(warm_times, rank_fn(size) - 1) for rank_fn in (lower_middle, upper_middle)
    )
    with_baseline = runs.withColumns(
        {"history_runs": size, "usual_sec": (low + high) / 2}
    )
    return with_baseline.filter(
        (col("history_runs") >= min_history)
        & (col("elapsed_sec") > factor * col("usual_sec"))
    ).drop("earlier")
