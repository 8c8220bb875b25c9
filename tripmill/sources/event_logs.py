"""Read Spark event logs and parse them into typed columns."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from tripmill.functions.json_fields import (
    JsonField,
    integer_field,
    integer_set_field,
    keyword_field,
    members,
    parse_line,
    text,
    extract_valid_object,
)
from tripmill.functions.paths import scanned_file_name
from tripmill.session import DEFAULT_SETTINGS
from tripmill.sources.file_tasks import zstd_lines
from tripmill.sources.listing import files_at
from tripmill.sources.storage import list_input_files
from tripmill.sources.tables import read_input_table
from tripmill.sources.text_lines import add_line_numbers

Transform = Callable[[DataFrame], DataFrame]

LINE_KEY = ["app_id", "line_no"]

# Event types and field names as they appear in Spark event logs.
LOG_START = "SparkListenerLogStart"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
ENVIRONMENT_UPDATE = "SparkListenerEnvironmentUpdate"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"
SQL_PLAN_EVENT_SUFFIXES = (
    "SparkListenerSQLExecutionStart",
    "SparkListenerSQLAdaptiveExecutionUpdate",
)

FIELDS = {
    "event": text("Event"),
    "app_name": text("App Name"),
    "timestamp_ms": integer_field("Timestamp"),
    "spark_version": text("Spark Version"),
    "executor_memory": text("Spark Properties", "spark.executor.memory"),
    "added_executor_id": text("Executor ID"),
    "total_cores": integer_field("Executor Info", "Total Cores"),
    "job_id": integer_field("Job ID"),
    "job_execution": text("Properties", "spark.sql.execution.id"),
    "job_submitted_ms": integer_field("Submission Time"),
    "job_completed_ms": integer_field("Completion Time"),
    "stage_ids": integer_set_field("Stage IDs"),
    "info_stage_id": integer_field("Stage Info", "Stage ID"),
    "info_stage_attempt": integer_field("Stage Info", "Stage Attempt ID"),
    "planned_tasks": integer_field("Stage Info", "Number of Tasks"),
    "parent_ids": integer_set_field("Stage Info", "Parent IDs"),
    "stage_submitted_ms": integer_field("Stage Info", "Submission Time"),
    "stage_completed_ms": integer_field("Stage Info", "Completion Time"),
    "failure_reason": text("Stage Info", "Failure Reason"),
    "stage_id": integer_field("Stage ID"),
    "stage_attempt": integer_field("Stage Attempt ID"),
    "end_reason": text("Task End Reason", "Reason"),
    "task_id": integer_field("Task Info", "Task ID"),
    "task_index": integer_field("Task Info", "Index"),
    "launch_ms": integer_field("Task Info", "Launch Time"),
    "finish_ms": integer_field("Task Info", "Finish Time"),
    "executor_id": text("Task Info", "Executor ID"),
    "executor_run_ms": integer_field("Task Metrics", "Executor Run Time"),
    "memory_spill_bytes": integer_field("Task Metrics", "Memory Bytes Spilled"),
    "disk_spill_bytes": integer_field("Task Metrics", "Disk Bytes Spilled"),
    "input_bytes": integer_field("Task Metrics", "Input Metrics", "Bytes Read"),
    "remote_read_bytes": integer_field(
        "Task Metrics", "Shuffle Read Metrics", "Remote Bytes Read"
    ),
    "local_read_bytes": integer_field(
        "Task Metrics", "Shuffle Read Metrics", "Local Bytes Read"
    ),
    "shuffle_write_bytes": integer_field(
        "Task Metrics", "Shuffle Write Metrics", "Shuffle Bytes Written"
    ),
    "shuffle_records": integer_field(
        "Task Metrics", "Shuffle Write Metrics", "Shuffle Records Written"
    ),
    "execution_id": integer_field("executionId"),
    "plan": members("sparkPlanInfo", names=["nodeName"]),
    "settings": members("Spark Properties", names=DEFAULT_SETTINGS),
}
# Reports never display these two fields; they only compare them against known keywords.
_REPORT_FIELDS = FIELDS | {
    name: keyword_field(*FIELDS[name].path) for name in ("event", "end_reason")
}

_ROLLING_LOG_PREFIX_PATTERN = r"^events_([0-9]+)_"
_FILE_SUFFIX_PATTERN = r"(\.(inprogress|compact|zstd|zst|gz|json))+$"
_IN_PROGRESS_ZSTD_SUFFIX = ".zstd.inprogress"
_OTHER_CODEC_GLOB = "*.{lz4,lzf,snappy}{,.inprogress,.compact}"


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `event_lines` table from a data folder."""
    return read_input_table(spark, data_dir, "event_lines")


def read_event_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logs under a folder as an `event_lines` table, deriving `app_id` from file names.

    Supports single-file and rolling logs, complete or in progress, either uncompressed or
    compressed with zstd or gzip. Other codecs raise `ValueError`. Line numbers continue across the
    parts of a rolling log.
    """
    list_files = partial(files_at, spark, [folder], recursiveFileLookup=True)
    for unsupported_path in list_input_files(
        list_files(pathGlobFilter=_OTHER_CODEC_GLOB), 1
    ):
        raise ValueError(
            f"cannot read {unsupported_path}: set spark.eventLog.compression.codec to zstd"
        )

    text_df = spark.read.text(folder, recursiveFileLookup=True)
    file_name = scanned_file_name()
    part_index = (
        regexp_extract(file_name, _ROLLING_LOG_PREFIX_PATTERN, 1)
        .try_cast("bigint")
        .alias("part")
    )
    readable_df = text_df.filter(~file_name.endswith(_IN_PROGRESS_ZSTD_SUFFIX))
    lines_df = add_line_numbers(
        readable_df, _extract_app_id(file_name), [part_index]
    ).withColumnRenamed("document", "app_id")
    in_progress_df = list_files(pathGlobFilter=f"*{_IN_PROGRESS_ZSTD_SUFFIX}")
    return (
        lines_df.unionByName(_read_zstd_logs(in_progress_df))
        if list_input_files(in_progress_df, 1)
        else lines_df
    )


def _read_zstd_logs(files_df: DataFrame) -> DataFrame:
    """Decompress in-progress zstd logs into numbered lines.

    Spark infers the codec from the last file extension, so it would read these as plain text.
    """
    paths_df = files_df.select(col("file_path").alias("path"))
    lines_df = paths_df.mapInArrow(
        zstd_lines, "path string, line_no bigint, line string"
    )
    return lines_df.select(
        _extract_app_id(substring_index("path", "/", -1)), "line_no", "line"
    )


def _extract_app_id(file_name: Column) -> Column:
    return regexp_replace(
        file_name, f"{_ROLLING_LOG_PREFIX_PATTERN}|{_FILE_SUFFIX_PATTERN}", ""
    ).alias("app_id")


def parse_lines(
    lines_df: DataFrame,
    fields: Sequence[str],
    field_specs: Mapping[str, JsonField] = _REPORT_FIELDS,
) -> DataFrame:
    """Add `is_object`, `event` and the requested `FIELDS` to each line; malformed lines get nulls.

    Pass `FIELDS` as `field_specs` if `event` or `end_reason` will be stored or displayed.
    """
    selected_fields = {name: field_specs[name] for name in ("event", *fields)}
    # Exploding a one-element array keeps the optimizer from inlining the parse into every filter.
    parsed = explode(array(parse_line(col("line"), selected_fields.values())))
    record = col("_record")
    return (
        lines_df.withColumn("_parsed", parsed)
        .withColumn("_record", extract_valid_object(col("_parsed"), col("line")))
        .select(
            *lines_df.columns,
            record.isNotNull().alias("is_object"),
            *(field.of(record).alias(name) for name, field in selected_fields.items()),
        )
    )


def filter_lines_by_event_type(
    lines_df: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Drop lines that cannot match any of the event types, using a substring check before parsing."""
    unicode_escape = "\\u"
    return lines_df.filter(
        reduce(or_, map(col("line").contains, [*event_types, unicode_escape]))
    )


def once_per_line(events: DataFrame) -> DataFrame:
    """Deduplicate lines ingested more than once. Duplicates are identical, so any can be kept."""
    return events.distinct()


def read_events(
    lines_df: DataFrame,
    event_types: Sequence[str],
    fields: Sequence[str],
    deduplicate: Transform = once_per_line,
) -> DataFrame:
    """Return `app_id`, `line_no`, `event` and `fields` for deduplicated events of the given types.

    Lines are parsed before `deduplicate` runs, so only the extracted fields are shuffled rather
    than the raw text.
    """
    candidates_df = filter_lines_by_event_type(
        lines_df.filter(col("app_id").isNotNull()), event_types
    )
    events_df = parse_lines(candidates_df, fields).filter(
        col("event").isin(*event_types)
    )
    return deduplicate(events_df.select(*LINE_KEY, "event", *fields))
