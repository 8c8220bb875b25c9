"""Common table expressions and SQL fragments shared by the DuckDB versions of the queries."""

IS_CLEAN = """coalesce(tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
    AND trip_distance > 0 AND total_amount >= 0, false)"""
TRIP_DATE = "CAST(tpep_pickup_datetime AS DATE)"
TRIP_MONTH = "strftime(tpep_pickup_datetime, '%Y-%m')"

CLEAN_TRIPS_CTE = f"""clean AS (
    SELECT *, {TRIP_DATE} AS trip_date, {TRIP_MONTH} AS trip_month FROM trips WHERE {IS_CLEAN})"""
ENRICHED_TRIPS_CTE = f"""{CLEAN_TRIPS_CTE},
named AS (SELECT * FROM clean LEFT JOIN zones ON pulocationid = locationid)"""

UPDATED_TRIPS_SUBQUERY = """(
    SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM trip_updates)
    UNION ALL BY NAME SELECT * FROM trip_updates)"""
DAILY_SQL_TEMPLATE = f"""
SELECT {TRIP_DATE} AS trip_date, borough, zone, count(*) AS trip_count,
       sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare,
       avg(tip_amount) AS avg_tip, avg(trip_distance) AS avg_trip_distance
FROM {{trips}} LEFT JOIN {{zones}} ON pulocationid = locationid
WHERE {IS_CLEAN}
GROUP BY ALL
"""

RUNS_CTE = """runs AS (
    SELECT *, row_number() OVER (
        PARTITION BY experiment, variant ORDER BY run_ts_utc, elapsed_sec DESC) AS run_no
    FROM (SELECT DISTINCT * FROM run_log WHERE isfinite(elapsed_sec) AND elapsed_sec >= 0))"""
RUN_FILES_CTE = """run_files AS (
    SELECT run_ts_utc, experiment, variant, file_path, max(size_bytes) AS size_bytes
    FROM run_inputs GROUP BY ALL)"""


def _json_integer_sql(pointer: str) -> str:
    is_integer = f"json_type(j, '{pointer}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(j ->> '{pointer}' AS BIGINT) END"


def _json_string_sql(pointer: str) -> str:
    return f"CASE WHEN json_type(j, '{pointer}') = 'VARCHAR' THEN j ->> '{pointer}' END"


def _json_integer_array_sql(pointer: str) -> str:
    return f"""list_distinct([
        TRY_CAST(element AS BIGINT) FOR element IN json_extract(j -> '{pointer}', '$[*]')
        IF json_type(element) IN ('BIGINT', 'UBIGINT')])"""


EVENTS_CTE = f"""objects AS (
    SELECT app_id, line_no, CASE WHEN json_valid(line) THEN line END AS j
    FROM (SELECT DISTINCT * FROM event_lines)),
events AS (
    SELECT *, {_json_string_sql("/Event")} AS event FROM objects WHERE json_type(j) = 'OBJECT'),
task_ends AS (
    SELECT app_id, line_no,
        {_json_integer_sql("/Stage ID")} AS stage_id,
        {_json_integer_sql("/Stage Attempt ID")} AS stage_attempt,
        {_json_string_sql("/Task End Reason/Reason")} AS reason,
        coalesce(reason = 'Success', false) AS success,
        {_json_integer_sql("/Task Info/Task ID")} AS task_id,
        {_json_integer_sql("/Task Info/Index")} AS task_index,
        {_json_string_sql("/Task Info/Executor ID")} AS executor_id,
        {_json_integer_sql("/Task Info/Launch Time")} AS launch,
        {_json_integer_sql("/Task Info/Finish Time")} AS finish,
        finish - launch AS ms,
        {_json_integer_sql("/Task Metrics/Executor Run Time")} AS run_ms,
        coalesce({_json_integer_sql("/Task Metrics/Input Metrics/Bytes Read")}, 0) AS input,
        coalesce({_json_integer_sql("/Task Metrics/Shuffle Read Metrics/Remote Bytes Read")}, 0)
          + coalesce({_json_integer_sql("/Task Metrics/Shuffle Read Metrics/Local Bytes Read")}, 0)
          AS shuffle_read,
        coalesce({_json_integer_sql("/Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written")}, 0)
          AS shuffle_write,
        coalesce({_json_integer_sql("/Task Metrics/Memory Bytes Spilled")}, 0) AS memory_spill,
        coalesce({_json_integer_sql("/Task Metrics/Disk Bytes Spilled")}, 0) AS disk_spill
    FROM events WHERE event = 'SparkListenerTaskEnd'),
stage_tasks AS (SELECT * FROM task_ends WHERE stage_id IS NOT NULL AND stage_attempt IS NOT NULL),
stage_events AS (
    SELECT app_id, line_no, event = 'SparkListenerStageCompleted' AS completed,
        {_json_integer_sql("/Stage Info/Stage ID")} AS stage_id,
        {_json_integer_sql("/Stage Info/Stage Attempt ID")} AS stage_attempt,
        {_json_integer_sql("/Stage Info/Number of Tasks")} AS planned,
        {_json_integer_array_sql("/Stage Info/Parent IDs")} AS parent_ids,
        {_json_integer_sql("/Stage Info/Completion Time")} - {_json_integer_sql("/Stage Info/Submission Time")} AS ms,
        {_json_string_sql("/Stage Info/Failure Reason")} AS failure
    FROM events WHERE event IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted')),
job_events AS (
    SELECT app_id, event, {_json_integer_sql("/Job ID")} AS job_id,
        {_json_integer_sql("/Submission Time")} AS submitted,
        {_json_integer_sql("/Completion Time")} AS completed,
        {_json_integer_array_sql("/Stage IDs")} AS stage_ids
    FROM events WHERE event IN ('SparkListenerJobStart', 'SparkListenerJobEnd')
    QUALIFY row_number() OVER (PARTITION BY app_id, event, job_id ORDER BY line_no) = 1),
plan_events AS (
    SELECT app_id, line_no, {_json_integer_sql("/executionId")} AS execution_id,
        j -> '/sparkPlanInfo' AS plan
    FROM events
    WHERE (event LIKE '%SparkListenerSQLExecutionStart'
           OR event LIKE '%SparkListenerSQLAdaptiveExecutionUpdate')
      AND json_type(j, '/sparkPlanInfo') = 'OBJECT'),
job_starts AS (
    SELECT app_id, line_no, {_json_string_sql("/Properties/spark.sql.execution.id")} AS execution,
        {_json_integer_array_sql("/Stage IDs")} AS stage_ids
    FROM events WHERE event = 'SparkListenerJobStart'),
setup_events AS (
    SELECT app_id, line_no, event, {_json_string_sql("/Spark Version")} AS spark_version,
        {_json_string_sql("/Spark Properties/spark.executor.memory")} AS executor_memory,
        {_json_string_sql("/Executor ID")} AS executor, {_json_integer_sql("/Executor Info/Total Cores")} AS cores
    FROM events),
first_starts AS (
    SELECT app_id, {_json_string_sql("/App Name")} AS app_name, {_json_integer_sql("/Timestamp")} AS start_ms
    FROM events WHERE event = 'SparkListenerApplicationStart'
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_no) = 1),
last_ends AS (
    SELECT app_id, true AS ended, {_json_integer_sql("/Timestamp")} AS end_ms
    FROM events WHERE event = 'SparkListenerApplicationEnd'
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_no DESC) = 1),
applications AS (
    SELECT * FROM (
        SELECT app_id,
            count(*) FILTER (event = 'SparkListenerJobStart') AS jobs,
            count(*) FILTER (event = 'SparkListenerStageCompleted') AS stages,
            count(success) AS tasks, max(ms) AS max_task_ms,
            coalesce(sum(input), 0)::BIGINT AS input_bytes,
            coalesce(sum(shuffle_read), 0)::BIGINT AS shuffle_read_bytes,
            coalesce(sum(shuffle_write), 0)::BIGINT AS shuffle_write_bytes,
            coalesce(sum(disk_spill), 0)::BIGINT AS disk_spill_bytes
        FROM events LEFT JOIN task_ends USING (app_id, line_no) GROUP BY app_id)
    LEFT JOIN first_starts USING (app_id) LEFT JOIN last_ends USING (app_id))"""
