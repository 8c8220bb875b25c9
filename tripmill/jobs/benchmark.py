"""Benchmark job variants over repeated runs and collect their metrics from event logs."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, when

from tripmill.functions.numbers import sum_or_zero
from tripmill.jobs import daily, experiments, layouts
from tripmill.jobs.measurement import append_records, measure_runs
from tripmill.jobs.timing import TimedRun
from tripmill.operators.run_statistics import MIN_REPORTABLE_RUNS, VARIANT_KEY
from tripmill.operators.skew import RESIZE_METHODS
from tripmill.operators.zones import JOIN_STRATEGIES
from tripmill.plans.lineage import materialize
from tripmill.sources import storage
from tripmill.sources.listing import files_at
from tripmill.sources.trip_files import read_trips
from tripmill.sources.zone_files import read_zones

STANDARD_SUITES = (
    "main_pipeline",
    "shuffle",
    "join",
    "skew",
    "file_layout",
    "partition_count",
)
# Opt-in, because one variant sends all rows for a hot pickup id to a single task.
OPTIONAL_SUITES = ("skew_join",)


def run_benchmark(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    records_path: str,
    num_runs: int = MIN_REPORTABLE_RUNS,
    run_log: str | None = None,
    suites: Sequence[str] = STANDARD_SUITES,
) -> DataFrame:
    """Run each variant of the selected `suites` `num_runs` times on the same input.

    Variants are interleaved so that cache warm-up and cluster load do not bias the results. The
    full `measure_runs` record of every run is appended under `records_path` and returned. Each
    variant's first run is marked `cold`.
    """
    if num_runs < MIN_REPORTABLE_RUNS:
        raise ValueError(
            f"a benchmark needs at least {MIN_REPORTABLE_RUNS} runs of each variant"
        )
    if unknown := set(suites) - {*STANDARD_SUITES, *OPTIONAL_SUITES}:
        raise ValueError(f"unknown suites: {sorted(unknown)}")
    jobs_by_suite = _build_jobs_by_suite(spark, trips_path, zones_path)
    jobs = [
        partial(_run_and_log, job, run_log)
        for suite in suites
        for job in jobs_by_suite[suite]
    ]
    _, metrics_df = measure_runs(read_trips(spark, trips_path), jobs * num_runs)
    run_no = row_number().over(Window.partitionBy(*VARIANT_KEY).orderBy("run_ts_utc"))
    numbered_df = metrics_df.withColumns({"run_no": run_no, "cold": run_no == 1})
    return append_records(
        numbered_df, _list_input_files(spark, trips_path, zones_path), records_path
    )


def record_daily_runs(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_path: str,
    records_path: str,
) -> DataFrame:
    """Publish both daily table variants under `output_path` and append each run to `records_path`.

    Each record has the `measure_runs` metrics plus counts of trips read and rows and trips written.
    """
    storage.require_disjoint_paths(spark, output_path, records_path)
    trips_df = read_trips(spark, trips_path)
    publish = partial(daily.publish_daily, spark, trips_path, zones_path)
    jobs = [
        partial(publish, f"{output_path}/{variant}", variant)
        for variant in daily.VARIANTS
    ]
    runs, metrics_df = measure_runs(trips_df, jobs)
    counts_df = _aggregate_by_variant(
        runs,
        lit(trips_df.count()).cast("bigint").alias("input_rows"),
        count("*").alias("output_rows"),
        sum_or_zero("trip_count").alias("output_trips"),
    )
    input_files_df = _list_input_files(spark, trips_path, zones_path)
    return append_records(
        metrics_df.join(counts_df, "variant"), input_files_df, records_path
    )


def measure_joins(spark: SparkSession, trips_path: str, zones_path: str) -> DataFrame:
    """Run each join variant once and return its metrics, executed join strategy and totals."""
    inputs = read_trips(spark, trips_path), read_zones(spark, zones_path)
    jobs = [
        partial(experiments.join_experiment, *inputs, variant)
        for variant in JOIN_STRATEGIES
    ]
    runs, metrics_df = measure_runs(inputs[0], jobs)
    totals_df = _aggregate_by_variant(
        runs,
        sum_or_zero("trip_count").alias("joined_rows"),
        count("*").alias("boroughs"),
        F.sum("total_revenue").alias("revenue"),
    )
    is_broadcast = col("join_type").startswith("Broadcast")
    executed_join = when(is_broadcast, "broadcast").when(~is_broadcast, "shuffle")
    return metrics_df.withColumn("executed_join", executed_join).join(
        totals_df, "variant"
    )


def _run_and_log(job: Callable[[], TimedRun], run_log: str | None) -> TimedRun:
    return job().append_to(run_log)


def _aggregate_by_variant(runs: Sequence[TimedRun], *aggs: Column) -> DataFrame:
    variant_dfs = [
        run.result.agg(lit(run.variant).alias("variant"), *aggs) for run in runs
    ]
    return materialize(reduce(DataFrame.union, variant_dfs))


def _list_input_files(
    spark: SparkSession, trips_path: str, zones_path: str
) -> DataFrame:
    return files_at(spark, [trips_path], pathGlobFilter="*.parquet").union(
        files_at(spark, [zones_path])
    )


def _build_jobs_by_suite(
    spark: SparkSession, trips_path: str, zones_path: str
) -> dict[str, list[Callable[[], TimedRun]]]:
    output_root = storage.create_temp_folder(spark, "benchmark")
    trips_df = read_trips(spark, trips_path)
    zones_df = read_zones(spark, zones_path)
    join = partial(experiments.join_experiment, trips_df, zones_df)
    skew_join = partial(experiments.skew_join_experiment, trips_df, zones_df)
    resize = partial(experiments.resize_experiment, trips_df)
    publish = partial(daily.publish_daily, spark, trips_path, zones_path)
    write = partial(layouts.write_layout, trips_df)
    scan = partial(layouts.scan_layout, spark)
    return {
        "main_pipeline": [
            partial(publish, f"{output_root}/{name}", name) for name in daily.VARIANTS
        ],
        "shuffle": [partial(experiments.shuffle_experiment, trips_df)],
        "join": [partial(join, strategy) for strategy in JOIN_STRATEGIES],
        "skew": [partial(experiments.skew_experiment, trips_df)],
        "skew_join": [
            partial(skew_join, strategy) for strategy in experiments.SKEW_STRATEGIES
        ],
        "file_layout": [
            partial(step, f"{output_root}/{layout}", layout)
            for layout in layouts.LAYOUTS
            for step in (write, scan)
        ],
        "partition_count": [partial(resize, method) for method in RESIZE_METHODS],
    }
