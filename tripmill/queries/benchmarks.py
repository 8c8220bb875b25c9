"""Queries that run benchmarks and validate logged runs against the measurement rules."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.jobs import benchmark
from tripmill.jobs.conclusions import publish_conclusions
from tripmill.operators import application_reports, run_inputs, run_statistics
from tripmill.operators.run_statistics import T_CRITICAL_VALUES, T_SERIES_COEFFICIENTS
from tripmill.queries.sql_parts import EVENTS_CTE, RUN_FILES_CTE, RUNS_CTE
from tripmill.sources.event_logs import read_event_lines
from tripmill.sources.storage import create_temp_folder
from tripmill.sources.tables import read_input_table, table_path


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "trips"), table_path(data_dir, "zones")


def timed_variant_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each variant three times, recording runtime, files, shuffle, spill and join strategy."""
    return benchmark.run_benchmark(
        spark, *_get_input_paths(data_dir), create_temp_folder(spark, "records")
    )


def full_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both variants of the main job, then store and return the metrics for each run."""
    output_dirs = create_temp_folder(spark, "daily"), create_temp_folder(
        spark, "records"
    )
    return benchmark.record_daily_runs(
        spark, *_get_input_paths(data_dir), *output_dirs
    ).select(
        "variant",
        "input_rows",
        "output_rows",
        "output_trips",
        "elapsed_sec",
        "join_type",
        "shuffle_read_bytes",
        "shuffle_write_bytes",
        "disk_spill_bytes",
        "tasks",
        "max_task_ms",
        "input_partitions",
        "output_files",
        "output_bytes",
        "min_file_bytes",
        "max_file_bytes",
    )


def trip_join_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the executed join strategy and shuffle metrics for each join experiment variant."""
    return benchmark.measure_joins(spark, *_get_input_paths(data_dir)).select(
        "variant",
        "joined_rows",
        "boroughs",
        "revenue",
        "executed_join",
        "shuffle_records",
        "shuffle_write_bytes",
        "shuffle_read_bytes",
        "elapsed_sec",
    )


def benchmark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cold and warm runtimes per variant. A result needs three runs to be quotable."""
    return run_statistics.summarize_runs(read_input_table(spark, data_dir, "run_log"))


BENCHMARK_SUMMARY_SQL = f"""
WITH {RUNS_CTE}
SELECT experiment, variant, count(*) AS runs, max(elapsed_sec) FILTER (run_no = 1) AS cold_sec,
       median(elapsed_sec) FILTER (run_no > 1) AS median_sec,
       min(elapsed_sec) FILTER (run_no > 1) AS min_sec,
       max(elapsed_sec) FILTER (run_no > 1) AS max_sec, count(*) >= 3 AS quotable
FROM runs GROUP BY experiment, variant
"""


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare variants by median warm runtime, reporting a percentage only with enough runs."""
    return run_statistics.compare_variants(read_input_table(spark, data_dir, "run_log"))


VARIANT_COMPARISON_SQL = f"""
WITH summary AS ({BENCHMARK_SUMMARY_SQL})
SELECT experiment, a.variant AS variant_a, b.variant AS variant_b, a.runs AS runs_a,
       b.runs AS runs_b, a.median_sec AS median_a_sec, b.median_sec AS median_b_sec,
       CASE WHEN a.runs >= 3 AND b.runs >= 3 AND a.median_sec > 0
            THEN 100 * b.median_sec / a.median_sec END AS time_pct
FROM summary a JOIN summary b USING (experiment) WHERE a.variant < b.variant
"""


def benchmark_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each variant's warm-run variability and the runs needed to estimate its mean ±5%."""
    return run_statistics.run_stability(read_input_table(spark, data_dir, "run_log"))


BENCHMARK_STABILITY_SQL = f"""
WITH {RUNS_CTE},
scatter AS (
    SELECT experiment, variant, count(*) AS warm_runs, avg(elapsed_sec) AS mean_sec,
           stddev_samp(elapsed_sec) AS stddev_sec
    FROM runs WHERE run_no > 1 GROUP BY experiment, variant HAVING warm_runs > 1 AND mean_sec > 0),
tried AS (
    SELECT *, unnest(range(2, 9 + (1600 * (stddev_sec / mean_sec) ** 2)::BIGINT)) AS n FROM scatter)
SELECT experiment, variant, warm_runs, mean_sec, stddev_sec, min(n) AS needed_runs,
       warm_runs >= min(n) AS enough_runs
FROM tried
WHERE stddev_sec / sqrt(n) * coalesce({list(T_CRITICAL_VALUES)}[n - 1], list_sum(
    list_transform({list(T_SERIES_COEFFICIENTS)}, lambda term, i: term / (n - 1) ** (i - 1)))) <= 0.05 * mean_sec
GROUP BY experiment, variant, warm_runs, mean_sec, stddev_sec
"""


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warm runs that took over 1.5 times the median of their variant's recent runs."""
    return run_statistics.run_regressions(read_input_table(spark, data_dir, "run_log"))


RUN_REGRESSIONS_SQL = f"""
WITH {RUNS_CTE}
SELECT experiment, variant, run_ts_utc, elapsed_sec, (count(*) OVER history)::INT AS history_runs,
       list_sort(list(elapsed_sec) OVER history)[(history_runs + 1) // 2] / 2
         + list_sort(list(elapsed_sec) OVER history)[history_runs // 2 + 1] / 2 AS usual_sec
FROM runs WHERE run_no > 1
WINDOW history AS (
    PARTITION BY experiment, variant ORDER BY run_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY history_runs >= 3 AND elapsed_sec > 1.5 * usual_sec
"""


def benchmark_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each timed run to the task, shuffle and spill metrics of its Spark application."""
    return application_reports.join_runs_to_applications(
        read_input_table(spark, data_dir, "run_log"), read_event_lines(spark, data_dir)
    )


BENCHMARK_EVIDENCE_SQL = f"""
WITH {EVENTS_CTE}
SELECT run_ts_utc, experiment, variant, elapsed_sec, output_files,
       app_id, tasks, max_task_ms, shuffle_write_bytes, disk_spill_bytes
FROM (SELECT *, row_number() OVER () AS row_no FROM (SELECT DISTINCT * FROM run_log))
LEFT JOIN applications ON app_name = experiment || '-' || variant
 AND epoch_us(run_ts_utc) BETWEEN start_ms::HUGEINT * 1000 AND end_ms::HUGEINT * 1000 + 999
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY start_ms DESC, app_id) = 1
"""


def optimization_claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether variants differ in task count, shuffle or spill, rather than runtime alone."""
    event_lines_df = read_event_lines(spark, data_dir)
    return application_reports.check_optimization_claims(event_lines_df)


OPTIMIZATION_CLAIM_CHECK_SQL = f"""
WITH {EVENTS_CTE},
measured AS (
    SELECT regexp_replace(app_name, '-[^-]*$', '') AS experiment,
           regexp_extract(app_name, '[^-]*$') AS variant,
           unnest(['tasks', 'shuffle_write_bytes', 'disk_spill_bytes']) AS metric,
           unnest([tasks, shuffle_write_bytes, disk_spill_bytes]) AS value
    FROM applications WHERE ended AND contains(app_name, '-')),
summary AS (
    SELECT experiment, variant, metric, count(*) AS apps, median(value) AS middle
    FROM measured GROUP BY ALL)
SELECT experiment, a.variant AS variant_a, b.variant AS variant_b, metric, a.apps AS apps_a,
       b.apps AS apps_b, a.middle AS median_a, b.middle AS median_b,
       abs(a.middle - b.middle) > greatest(a.middle, b.middle) / 10 AS material
FROM summary a JOIN summary b USING (experiment, metric) WHERE a.variant < b.variant
"""


def run_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every timed run read the same files as the first run of its experiment."""
    tables = (
        read_input_table(spark, data_dir, name) for name in ("run_log", "run_inputs")
    )
    return run_inputs.audit_inputs(*tables)


RUN_INPUT_AUDIT_SQL = f"""
WITH {RUN_FILES_CTE},
listed AS (
    SELECT run_ts_utc, experiment, variant, count(file_path) AS input_files,
           coalesce(sum(size_bytes), 0)::BIGINT AS input_bytes,
           list(file_path) FILTER (file_path IS NOT NULL) AS paths,
           list(size_bytes || ' ' || file_path) FILTER (file_path IS NOT NULL) AS sized
    FROM (SELECT DISTINCT run_ts_utc, experiment, variant FROM run_log)
    LEFT JOIN run_files USING (run_ts_utc, experiment, variant) GROUP BY ALL),
firsts AS (
    SELECT DISTINCT ON (experiment) experiment, paths AS first_paths, sized AS first_sized
    FROM listed WHERE input_files > 0 ORDER BY run_ts_utc, variant),
compared AS (
    SELECT *, if(input_files > 0, len(list_intersect(paths, first_paths)), NULL) AS shared
    FROM listed LEFT JOIN firsts USING (experiment))
SELECT run_ts_utc, experiment, variant, input_files, input_bytes,
       len(paths) - shared AS added_files, len(first_paths) - shared AS missing_files,
       shared - len(list_intersect(sized, first_sized)) AS resized_files,
       CASE WHEN input_files = 0 THEN 'unrecorded'
            WHEN list_sort(sized) = list_sort(first_sized) THEN 'same'
            ELSE 'different' END AS status
FROM compared
"""


def input_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each variant's runtime grows with input size, to show which stops scaling."""
    runs_df = read_input_table(spark, data_dir, "run_log").union(
        read_input_table(spark, data_dir, "sweep_log")
    )
    return run_inputs.input_scaling(
        runs_df, read_input_table(spark, data_dir, "run_inputs")
    )


INPUT_SCALING_REPORT_SQL = f"""
WITH {RUN_FILES_CTE},
sizes AS (
    SELECT run_ts_utc, experiment, variant, sum(size_bytes)::BIGINT AS input_bytes
    FROM run_files GROUP BY ALL HAVING input_bytes > 0),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY experiment, variant, input_bytes
        ORDER BY run_ts_utc, elapsed_sec DESC) AS run_no
    FROM (FROM run_log UNION FROM sweep_log) JOIN sizes USING (run_ts_utc, experiment, variant)
    WHERE isfinite(elapsed_sec) AND elapsed_sec >= 0),
points AS (
    SELECT experiment, variant, input_bytes, count(*) AS runs,
           median(elapsed_sec) FILTER (run_no > 1) AS median_sec,
           median_sec * 1073741824 / input_bytes AS sec_per_gib
    FROM runs GROUP BY experiment, variant, input_bytes)
SELECT p.*, q.input_bytes AS previous_bytes, p.sec_per_gib / q.sec_per_gib AS growth,
       growth IS NOT NULL AND p.runs >= 3 AND q.runs >= 3 AS quotable
FROM points p ASOF LEFT JOIN (FROM points WHERE median_sec > 0) q
  ON p.experiment = q.experiment AND p.variant = q.variant AND p.input_bytes > q.input_bytes
"""


def benchmark_conclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish which variant comparisons are quotable, listing rule violations for the rest."""
    tables = (
        read_input_table(spark, data_dir, name) for name in ("run_log", "run_inputs")
    )
    event_lines_df = read_event_lines(spark, data_dir)
    return publish_conclusions(
        *tables, event_lines_df, create_temp_folder(spark, "conclusions")
    )
