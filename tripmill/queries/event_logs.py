"""Metrics queries over Spark event logs."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.jobs.event_ingest import ingest_events
from tripmill.operators import (
    application_reports,
    critical_path,
    query_plans,
    resources,
    stage_reports,
    tuning,
)
from tripmill.queries.sql_parts import EVENTS_CTE
from tripmill.sources.event_logs import read_event_lines
from tripmill.sources.storage import create_temp_folder


def ingest_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log lines into typed tables and report line, duplicate and reject counts."""
    lines = read_event_lines(spark, data_dir)
    return ingest_events(lines, create_temp_folder(spark, "events"))


INGEST_EVENT_LOGS_SQL = f"""
WITH {EVENTS_CTE}
SELECT app_id, event, count(DISTINCT line_no) AS lines, count(*) - lines AS repeats_dropped,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM event_lines LEFT JOIN events USING (app_id, line_no) GROUP BY app_id, event
"""


def application_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration, job/stage/task counts, max task time, shuffle and spill per application."""
    return application_reports.application_metrics(read_event_lines(spark, data_dir))


APPLICATION_METRICS_SQL = f"""
WITH {EVENTS_CTE}
SELECT app_id, app_name, ended IS NOT NULL AS finished, end_ms - start_ms AS duration_ms, jobs,
       stages, tasks, max_task_ms, input_bytes, shuffle_read_bytes, shuffle_write_bytes,
       disk_spill_bytes
FROM applications
"""


def job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute stages and tasks to the jobs that ran them, counting reused stages once."""
    return application_reports.job_metrics(read_event_lines(spark, data_dir))


JOB_METRICS_SQL = f"""
WITH {EVENTS_CTE},
starts AS (FROM job_events WHERE event = 'SparkListenerJobStart' AND job_id IS NOT NULL),
ends AS (FROM job_events WHERE event = 'SparkListenerJobEnd'),
owners AS (
    SELECT app_id, stage_id, min(job_id) AS job_id
    FROM (SELECT app_id, job_id, unnest(stage_ids) AS stage_id FROM starts) GROUP BY ALL),
owned AS (FROM owners JOIN task_ends USING (app_id, stage_id))
SELECT app_id, job_id, ends.completed - starts.submitted AS duration_ms,
       coalesce(len(starts.stage_ids), 0) AS listed_stages, count(DISTINCT stage_id) AS run_stages,
       count(stage_id) AS tasks, coalesce(sum(ms), 0)::BIGINT AS task_ms
FROM starts LEFT JOIN ends USING (app_id, job_id) LEFT JOIN owned USING (app_id, job_id)
GROUP BY ALL
"""


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task counts, task durations, shuffle and spill for each stage attempt."""
    return stage_reports.stage_metrics(read_event_lines(spark, data_dir))


STAGE_METRICS_SQL = f"""
WITH {EVENTS_CTE}
SELECT app_id, stage_id, stage_attempt, count(*) AS tasks,
       count(*) FILTER (NOT success) AS failed_tasks, max(ms) AS max_task_ms,
       median(ms) AS median_task_ms, sum(shuffle_read)::BIGINT AS shuffle_read_bytes,
       sum(shuffle_write)::BIGINT AS shuffle_write_bytes,
       sum(memory_spill)::BIGINT AS memory_spill_bytes, sum(disk_spill)::BIGINT AS disk_spill_bytes
FROM stage_tasks GROUP BY ALL
"""


def straggler_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks taking over 3x their stage's median duration and compare their bytes read."""
    return stage_reports.straggler_tasks(read_event_lines(spark, data_dir))


STRAGGLER_TASKS_SQL = f"""
WITH {EVENTS_CTE}
SELECT app_id, line_no, stage_id, stage_attempt, task_id, executor_id, ms AS duration_ms,
       median(ms) OVER stage AS median_ms, input + shuffle_read AS read_bytes,
       median(input + shuffle_read) OVER stage AS median_read_bytes
FROM stage_tasks WHERE success AND ms IS NOT NULL
WINDOW stage AS (PARTITION BY app_id, stage_id, stage_attempt) QUALIFY ms > 3 * median_ms
"""


def shuffle_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew in shuffle read bytes across the partitions of each stage."""
    return stage_reports.shuffle_partition_skew(read_event_lines(spark, data_dir))


SHUFFLE_PARTITION_SKEW_SQL = f"""
WITH {EVENTS_CTE}
SELECT app_id, stage_id, stage_attempt, count(*) AS partitions,
       count(*) FILTER (shuffle_read = 0) AS empty_partitions,
       sum(shuffle_read)::BIGINT AS total_bytes, max(shuffle_read) AS max_bytes,
       median(shuffle_read) AS median_bytes,
       max(shuffle_read) / avg(shuffle_read) AS max_to_avg_ratio,
       first(task_index ORDER BY shuffle_read DESC, task_index) AS largest_partition
FROM (FROM stage_tasks WHERE success AND task_index IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY app_id, stage_id, stage_attempt, task_index ORDER BY line_no) = 1)
GROUP BY ALL HAVING sum(shuffle_read) > 0
"""


def executor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each executor's share of application task time and its peak task concurrency."""
    return stage_reports.executor_load(read_event_lines(spark, data_dir))


EXECUTOR_LOAD_SQL = f"""
WITH {EVENTS_CTE},
timed AS (FROM task_ends WHERE executor_id IS NOT NULL AND finish > launch),
overlapping AS (
    SELECT app_id, executor_id, t.line_no, t.ms, count(*) AS running
    FROM timed t JOIN timed other USING (app_id, executor_id)
    WHERE other.launch <= t.launch AND t.launch < other.finish GROUP BY ALL)
SELECT app_id, executor_id, count(*) AS tasks, sum(ms)::BIGINT AS busy_ms,
       sum(ms) / sum(sum(ms)) OVER (PARTITION BY app_id) AS busy_share, max(running) AS peak_tasks
FROM overlapping GROUP BY app_id, executor_id
"""


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical path (longest chain of dependent stages) ending at each stage."""
    return critical_path.critical_paths(read_event_lines(spark, data_dir))


def logged_join_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the join and exchange nodes in each logged query's initial and final plans."""
    return query_plans.join_changes(read_event_lines(spark, data_dir))


LOGGED_JOIN_CHANGES_SQL = f"""
WITH RECURSIVE {EVENTS_CTE},
nodes AS (
    SELECT app_id, execution_id, line_no = min(line_no) OVER execution AS is_first,
           line_no = max(line_no) OVER execution AS is_final, plan AS node
    FROM plan_events WHERE execution_id IS NOT NULL
    WINDOW execution AS (PARTITION BY app_id, execution_id)
    UNION ALL
    SELECT app_id, execution_id, is_first, is_final, unnest(json_extract(node, '$.children[*]'))
    FROM nodes)
SELECT app_id, execution_id, node ->> 'nodeName' AS node_name,
       count(*) FILTER (is_first) AS first_count, count(*) FILTER (is_final) AS final_count
FROM nodes
WHERE (is_first OR is_final) AND (node_name LIKE '%Join' OR node_name LIKE '%Exchange')
GROUP BY ALL
"""


def settings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each application's AQE, shuffle and broadcast settings against the baseline."""
    return application_reports.settings_audit(read_event_lines(spark, data_dir))


SETTINGS_AUDIT_SQL = f"""
WITH {EVENTS_CTE},
latest AS (
    FROM events WHERE event = 'SparkListenerEnvironmentUpdate'
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_no DESC) = 1),
audited AS (
    SELECT app_id, j,
           unnest(['spark.sql.adaptive.enabled', 'spark.sql.adaptive.coalescePartitions.enabled',
                   'spark.sql.adaptive.skewJoin.enabled', 'spark.sql.shuffle.partitions',
                   'spark.sql.autoBroadcastJoinThreshold']) AS setting,
           unnest(['true', 'true', 'true', '32', '<not set>']) AS normal
    FROM latest),
found AS (
    SELECT *, CASE WHEN json_type(j, '/Spark Properties/' || setting) = 'VARCHAR'
                   THEN j ->> ('/Spark Properties/' || setting) END AS logged
    FROM audited)
SELECT app_id, setting, coalesce(logged, '<not set>') AS value,
       coalesce(lower(trim(logged, ' ')) <> normal, normal = '32') AS deviates
FROM found
"""


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's duration, average busy cores and longest task's share of the duration."""
    return tuning.stage_durations(read_event_lines(spark, data_dir))


STAGE_DURATIONS_SQL = f"""
WITH {EVENTS_CTE},
completions AS (
    SELECT app_id, stage_id, stage_attempt, ms AS stage_ms FROM stage_events
    WHERE completed AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY app_id, stage_id, stage_attempt))
SELECT app_id, stage_id, stage_attempt, stage_ms, count(line_no) AS tasks,
       coalesce(sum(ms), 0)::BIGINT AS task_ms, max(ms) AS max_task_ms,
       CASE WHEN stage_ms > 0 THEN task_ms / stage_ms END AS busy_cores,
       CASE WHEN stage_ms > 0 THEN max_task_ms / stage_ms END AS longest_task_share
FROM completions LEFT JOIN stage_tasks USING (app_id, stage_id, stage_attempt)
GROUP BY app_id, stage_id, stage_attempt, stage_ms
"""


def wasted_task_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum failed, killed and duplicate task time per application, since it distorts timings."""
    return tuning.wasted_task_time(read_event_lines(spark, data_dir))


WASTED_TASK_TIME_SQL = f"""
WITH {EVENTS_CTE},
judged AS (
    SELECT app_id, ms,
           CASE WHEN reason = 'TaskKilled' THEN 'killed' WHEN NOT success THEN 'failed'
                WHEN task_index IS NOT NULL AND line_no > min(line_no) OVER alike THEN 'repeated'
           END AS waste
    FROM stage_tasks WHERE ms > 0
    WINDOW alike AS (PARTITION BY app_id, stage_id, stage_attempt, task_index, success))
SELECT app_id, sum(ms)::BIGINT AS task_ms,
       coalesce(sum(ms) FILTER (waste = 'failed'), 0)::BIGINT AS failed_ms,
       coalesce(sum(ms) FILTER (waste = 'killed'), 0)::BIGINT AS killed_ms,
       coalesce(sum(ms) FILTER (waste = 'repeated'), 0)::BIGINT AS repeated_ms,
       coalesce(sum(ms) FILTER (waste IS NOT NULL), 0) / sum(ms) AS wasted_share
FROM judged GROUP BY app_id
"""


def shuffle_partition_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a shuffle partition count for each workload based on its largest logged shuffle."""
    return tuning.shuffle_partition_advice(read_event_lines(spark, data_dir))


SHUFFLE_PARTITION_ADVICE_SQL = f"""
WITH {EVENTS_CTE},
first_successes AS (
    SELECT DISTINCT ON (app_id, stage_id, stage_attempt, task_index) * FROM stage_tasks
    WHERE success AND task_index IS NOT NULL ORDER BY line_no),
shuffles AS (
    SELECT app_name, app_id, stage_id, stage_attempt, sum(shuffle_read)::BIGINT AS shuffle_bytes,
           count(*) AS tasks, max(shuffle_read) AS max_task_bytes,
           sum(disk_spill)::BIGINT AS disk_spill_bytes
    FROM first_successes JOIN first_starts USING (app_id) GROUP BY ALL)
SELECT app_name, apps, shuffle_bytes, tasks, max_task_bytes, disk_spill_bytes,
       ceil(shuffle_bytes / 134217728)::BIGINT AS needed_partitions,
       CASE WHEN max_task_bytes > greatest(134217728, 5 * shuffle_bytes / tasks) THEN 'skewed'
            WHEN tasks < needed_partitions THEN 'more'
            WHEN tasks > 4 * needed_partitions THEN 'fewer' ELSE 'keep' END AS advice
FROM shuffles JOIN (SELECT app_name, count(*) AS apps FROM first_starts GROUP BY 1) USING (app_name)
WHERE shuffle_bytes > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY app_name ORDER BY (shuffle_bytes, tasks, max_task_bytes, disk_spill_bytes) DESC)
"""


def join_strategy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged query's final join strategies with its task count, shuffle and spill."""
    return query_plans.join_strategy_cost(read_event_lines(spark, data_dir))


JOIN_STRATEGY_COST_SQL = f"""
WITH {EVENTS_CTE},
joins AS (
    SELECT app_id, execution_id, string_agg(node_name, ',' ORDER BY node_name) AS join_types
    FROM ({LOGGED_JOIN_CHANGES_SQL}) WHERE final_count > 0 AND node_name LIKE '%Join' GROUP BY ALL),
owners AS (
    SELECT DISTINCT ON (app_id, stage_id) * FROM (
        SELECT app_id, line_no, execution, unnest(stage_ids) AS stage_id FROM job_starts)
    ORDER BY line_no),
executions AS (
    SELECT DISTINCT app_id, execution_id, execution_id::VARCHAR AS execution
    FROM plan_events WHERE execution_id IS NOT NULL),
job_counts AS (SELECT app_id, execution, count(*) AS n FROM job_starts GROUP BY ALL)
SELECT app_id, execution_id, coalesce(join_types, '') AS join_types, coalesce(n, 0) AS jobs,
       count(success) AS tasks, coalesce(sum(shuffle_read), 0)::BIGINT AS shuffle_read_bytes,
       coalesce(sum(shuffle_write), 0)::BIGINT AS shuffle_write_bytes,
       coalesce(sum(disk_spill), 0)::BIGINT AS disk_spill_bytes
FROM executions LEFT JOIN joins USING (app_id, execution_id)
LEFT JOIN job_counts USING (app_id, execution) LEFT JOIN owners USING (app_id, execution)
LEFT JOIN task_ends USING (app_id, stage_id) GROUP BY ALL
"""


def run_resource_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that an experiment's runs used the same Spark version, executors, cores and memory."""
    return resources.audit_resources(read_event_lines(spark, data_dir))


RUN_RESOURCE_AUDIT_SQL = f"""
WITH {EVENTS_CTE},
versions AS (
    SELECT DISTINCT ON (app_id) app_id, spark_version FROM setup_events
    WHERE event = 'SparkListenerLogStart' ORDER BY line_no),
memories AS (
    SELECT DISTINCT ON (app_id) app_id, executor_memory FROM setup_events
    WHERE event = 'SparkListenerEnvironmentUpdate' ORDER BY line_no DESC),
added AS (
    SELECT app_id, executor, max(cores) AS cores FROM setup_events
    WHERE event = 'SparkListenerExecutorAdded' AND executor IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT app_id, regexp_replace(app_name, '-[^-]*$', '') AS experiment,
           regexp_extract(app_name, '[^-]*$') AS variant, spark_version, executor_memory,
           count(executor) AS executors, coalesce(sum(cores), 0)::BIGINT AS cores, start_ms
    FROM first_starts LEFT JOIN versions USING (app_id) LEFT JOIN memories USING (app_id)
    LEFT JOIN added USING (app_id)
    WHERE start_ms IS NOT NULL AND contains(app_name, '-') GROUP BY ALL),
described AS (
    SELECT *, to_json((spark_version, executor_memory, executors, cores)) AS had FROM runs)
SELECT * EXCLUDE (start_ms, had), first(app_id) OVER by_start AS reference_app,
       had = first(had) OVER by_start AS same_resources
FROM described WINDOW by_start AS (PARTITION BY experiment ORDER BY start_ms, app_id)
"""


def scheduler_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan task count, task overhead and idle time for each application."""
    return resources.scheduler_overhead(read_event_lines(spark, data_dir))


SCHEDULER_OVERHEAD_SQL = f"""
WITH {EVENTS_CTE},
timed AS (
    SELECT *, max(finish) OVER (PARTITION BY app_id ORDER BY launch, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM task_ends WHERE ms > 0)
SELECT app_id, end_ms - start_ms AS duration_ms, count(ms) AS tasks,
       count(*) FILTER (input > 0) AS scan_tasks, coalesce(sum(ms), 0)::BIGINT AS task_ms,
       sum(greatest(ms - run_ms, 0))::BIGINT AS overhead_ms,
       duration_ms - coalesce(
           sum(greatest(least(finish, end_ms) - greatest(launch, covered_until, start_ms), 0))
           FILTER (ms > 0), 0)::BIGINT AS idle_ms
FROM first_starts JOIN last_ends USING (app_id) LEFT JOIN timed USING (app_id)
WHERE end_ms >= start_ms GROUP BY app_id, start_ms, end_ms
"""
