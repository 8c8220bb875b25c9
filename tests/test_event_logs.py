"""Tests for event log reading and ingestion, and for reports without a reference SQL query."""

import gzip
import json
from collections import defaultdict
from datetime import UTC, datetime
from random import Random

import pyarrow as pa
import pytest

from tests.builders import (
    make_event_lines_df,
    make_plan_node,
    make_sql_plan_event,
    make_stage_completed_event,
    make_task_end_event,
)
from tests.comparison import assert_rows_equal, query_duckdb
from tripmill.jobs.event_ingest import EVENT_TABLES, QUARANTINE, ingest_events
from tripmill.operators import stage_reports
from tripmill.operators.application_reports import join_runs_to_applications
from tripmill.operators.critical_path import critical_paths
from tripmill.operators.query_plans import join_changes
from tripmill.queries.benchmarks import timed_variant_benchmark
from tripmill.queries.event_logs import stage_critical_path
from tripmill.queries.sql_parts import EVENTS_CTE
from tripmill.sources import schemas
from tripmill.sources.event_logs import parse_lines, read_event_log_folder
from tripmill.sources.tables import create_local_dataframe, read_input_table


def test_truncated_lines_are_not_partially_parsed(spark):
    line = json.dumps(make_task_end_event())
    parsed_df = parse_lines(
        make_event_lines_df(spark, app=[line[:end] for end in range(len(line) + 1)]), []
    )
    assert_rows_equal(
        parsed_df.filter("is_object OR event IS NOT NULL").select("line"), [(line,)]
    )


def test_rejects_lines_with_unbalanced_brackets_or_trailing_content(spark):
    # Synthetic malformed lines that start with a valid JSON object.
    suffixes = ['],"y":[', '],"whole":true}', ",{}]}", '],"irregular":[{}', ",", ',"']
    lines_df = make_event_lines_df(
        spark, app=['{"Event":"X"}' + suffix for suffix in suffixes]
    )
    assert parse_lines(lines_df, []).filter("is_object OR event IS NOT NULL").isEmpty()


def test_type_mismatch_nulls_only_the_affected_field(spark):
    event = make_task_end_event(stage="3", launch=1.5, finish=9, executor=4) | {
        "Stage IDs": [1, "2", None, 1]
    }
    fields = [
        "stage_id",
        "launch_ms",
        "finish_ms",
        "executor_id",
        "stage_ids",
        "end_reason",
    ]
    parsed_df = parse_lines(make_event_lines_df(spark, app=[event]), fields)
    assert_rows_equal(
        parsed_df.select(*fields), [(None, None, 9, None, [1], "Success")]
    )


def test_line_numbers_are_consecutive_across_splits_and_rolling_logs(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.files.openCostInBytes", 0)
    lines = [
        json.dumps(make_task_end_event(index=index, finish=index))
        for index in range(30)
    ]

    def encode_lines(chunk: list[str]) -> bytes:
        return "".join(f"{line}\n" for line in chunk).encode()

    rolling_dir = tmp_path / "eventlog_v2_app-2"
    rolling_dir.mkdir()
    (rolling_dir / "appstatus_app-2").touch()
    (rolling_dir / "events_2_app-2.zstd").write_bytes(
        pa.compress(encode_lines(lines[:20]), "zstd", True)
    )
    (rolling_dir / "events_10_app-2.zstd").write_bytes(
        pa.compress(encode_lines(lines[20:]), "zstd", True)
    )
    (tmp_path / "app-1.inprogress").write_bytes(encode_lines(lines))
    (tmp_path / "app-3.gz").write_bytes(gzip.compress(encode_lines(lines)))

    lines_df = read_event_log_folder(spark, str(tmp_path))
    apps = ("app-1", "app-2", "app-3")
    assert_rows_equal(
        lines_df,
        [
            (app, *numbered_line)
            for app in apps
            for numbered_line in enumerate(lines, 1)
        ],
    )
    stages_df = stage_reports.stage_metrics(lines_df).select(
        "app_id", "tasks", "median_task_ms"
    )
    assert_rows_equal(stages_df, [(app, 30, 14.5) for app in apps])


def test_killed_application_log_is_read_up_to_truncated_frame(spark, tmp_path):
    lines = [json.dumps(make_task_end_event(index=index)) for index in range(4)]
    frames = [pa.compress(f"{line}\n".encode(), "zstd", True) for line in lines]
    # Truncate the last compressed frame of each synthetic log at a different offset from the end.
    offsets = range(1, len(frames[-1]))
    for offset in offsets:
        (tmp_path / f"events_1_app-{offset}.zstd").write_bytes(
            b"".join(frames)[:-offset]
        )
    (tmp_path / "app-0.zstd.inprogress").write_bytes(b"".join(frames)[:-9])

    stages_df = stage_reports.stage_metrics(read_event_log_folder(spark, str(tmp_path)))
    assert_rows_equal(
        stages_df.select("app_id", "tasks"),
        [(f"app-{offset}", 3) for offset in (0, *offsets)],
    )


def test_corrupt_gzip_log_raises_error_with_file_name(spark, tmp_path):
    # Simulate a truncated gzip archive.
    (tmp_path / "app-1.gz").write_bytes(
        gzip.compress(json.dumps(make_task_end_event()).encode())[:-50]
    )
    with pytest.raises(Exception, match="app-1.gz"):
        read_event_log_folder(spark, str(tmp_path))


def test_unsupported_compression_codec_raises_error(spark, tmp_path):
    (tmp_path / "app-1.lzf").write_bytes(b"ZV")
    with pytest.raises(ValueError, match="app-1.lzf"):
        read_event_log_folder(spark, str(tmp_path))


def test_ingestion_is_idempotent(spark, tmp_path):
    # The second line is deliberately truncated.
    events = [
        make_task_end_event(stage=3),
        '{"Event":"SparkListenerTaskEnd"',
        make_stage_completed_event(3, 5, [1]),
    ]
    ingest_events(make_event_lines_df(spark, app=events[:2]), str(tmp_path))
    lines_df = make_event_lines_df(spark, app=events)
    ingest_events(lines_df.union(lines_df), str(tmp_path))

    table_names = [*EVENT_TABLES, QUARANTINE]
    tables = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in table_names}
    assert_rows_equal(
        tables["tasks"].select("line_no", "stage_id", "finish_ms"), [(1, 3, 10)]
    )
    assert_rows_equal(
        tables["stages"].select("line_no", "stage_id", "parent_ids"), [(3, 3, [1])]
    )
    assert_rows_equal(tables[QUARANTINE], [("app", 2, events[1])])
    assert tables["applications"].isEmpty() and tables["jobs"].isEmpty()


def test_back_to_back_tasks_are_not_counted_as_concurrent(spark):
    intervals = [
        (0, 200_000),
        (10, 60_000),
        (60_000, 130_000),
        (129_999, 130_001),
        (5, 5),
    ]
    lines_df = make_event_lines_df(
        spark, app=[make_task_end_event(0, *interval) for interval in intervals]
    )
    assert_rows_equal(
        stage_reports.executor_load(lines_df), [("app", "0", 4, 329_992, 1.0, 3)]
    )


def test_stage_state_does_not_depend_on_line_order(spark):
    submitted_event = make_stage_completed_event(3, 0) | {
        "Event": "SparkListenerStageSubmitted"
    }
    events = [
        make_stage_completed_event(1, 5, **{"Failure Reason": ""}),
        make_stage_completed_event(1, 5),
        make_stage_completed_event(2, 5),
        make_task_end_event(2, reason="TaskKilled", finish=70),
        make_task_end_event(2),
        submitted_event,
        make_task_end_event(4, finish=None),
    ]
    progress_df = stage_reports.stage_progress(
        make_event_lines_df(spark, a=events, b=events[::-1])
    )
    expected_stages = [
        (1, 0, "failed", 4, 0, 0, None),
        (2, 0, "completed", 4, 2, 1, 70),
        (3, 0, "running", 4, 0, 0, None),
        (4, 0, "running", None, 1, 1, None),
    ]
    assert_rows_equal(
        progress_df, [(app, *stage) for app in "ab" for stage in expected_stages]
    )


def test_run_logged_in_session_timezone_dst_gap_joins_to_correct_application(spark):
    run_ts = datetime(2025, 3, 9, 2, 30)

    def make_app_events(offset_hours: int) -> list[dict]:
        epoch_ms = (
            int(run_ts.replace(tzinfo=UTC).timestamp() + 3600 * offset_hours) * 1000
        )
        return [
            {
                "Event": "SparkListenerApplicationStart",
                "App Name": "job-a",
                "Timestamp": epoch_ms - 5,
            },
            {"Event": "SparkListenerApplicationEnd", "Timestamp": epoch_ms + 5},
        ]

    runs_df = create_local_dataframe(
        spark, [(run_ts, "job", "a", 1.0, 1, "")], schemas.RUN_LOG
    )
    lines_df = make_event_lines_df(
        spark, own=make_app_events(0), later=make_app_events(1)
    )
    assert_rows_equal(
        join_runs_to_applications(runs_df, lines_df).select("app_id"), [("own",)]
    )


def test_traverses_deeply_nested_plans(spark):
    depth = 1200
    nested_plan = (
        '{"nodeName":"Exchange","children":[' * depth
        + '{"nodeName":"AJoin"}'
        + "]}" * depth
    )
    initial_event = json.dumps(make_sql_plan_event(0, "TREE")).replace(
        '"TREE"', nested_plan
    )
    final_event = make_sql_plan_event(
        0,
        make_plan_node("BJoin", make_plan_node("Exchange")),
        "AdaptiveExecutionUpdate",
    )
    changes_df = join_changes(
        make_event_lines_df(spark, app=[initial_event, final_event])
    ).drop("app_id", "execution_id")
    assert_rows_equal(
        changes_df, [("Exchange", depth, 1), ("AJoin", 1, 0), ("BJoin", 0, 1)]
    )


def test_decodes_unicode_escapes_in_plans(spark):
    line = json.dumps(
        make_sql_plan_event(
            0, make_plan_node("Project", make_plan_node("SortMergeJoin"))
        )
    )
    for letter in "JNhI":
        line = line.replace(letter, f"\\u{ord(letter):04X}")
    changes_df = join_changes(make_event_lines_df(spark, app=[line])).drop(
        "app_id", "execution_id"
    )
    assert_rows_equal(changes_df, [("SortMergeJoin", 1, 1)])


def reference_critical_paths(completions: list[tuple]) -> list[tuple]:
    """Compute critical paths in plain Python from (app, stage, duration_ms, parent_ids) rows."""
    stage_ms = defaultdict(int)
    parents = defaultdict(set)
    paths = {}
    for app, stage, duration_ms, parent_ids in completions:
        stage_ms[app, stage] += max(duration_ms or 0, 0)
        parents[app, stage].update(parent_ids or [])
    for app, stage in sorted(stage_ms):
        visited_parents = sorted(
            parent for parent in parents[app, stage] if (app, parent) in paths
        )
        critical_parent = max(
            visited_parents, key=lambda parent: paths[app, parent][0], default=None
        )
        path_ms, _, path_length = paths.get((app, critical_parent), (0, None, 0))
        paths[app, stage] = (
            path_ms + stage_ms[app, stage],
            critical_parent,
            path_length + 1,
        )
    return [(*key, stage_ms[key], *path) for key, path in paths.items()]


def reference_critical_paths_from_logs(data_dir: str) -> list[tuple]:
    completions_sql = f"""WITH {EVENTS_CTE} SELECT app_id, stage_id, ms, parent_ids FROM stage_events
                      WHERE completed AND stage_id IS NOT NULL"""
    return reference_critical_paths(query_duckdb(data_dir, completions_sql))


def test_critical_paths_match_reference_implementation(spark, any_dir):
    assert_rows_equal(
        stage_critical_path(spark, any_dir), reference_critical_paths_from_logs(any_dir)
    )


def test_critical_paths_do_not_depend_on_block_size(spark, awkward_dir):
    lines_df = read_input_table(spark, awkward_dir, "event_lines")
    assert_rows_equal(
        critical_paths(lines_df, block_stages=3),
        reference_critical_paths_from_logs(awkward_dir),
    )


def test_critical_paths_span_multiple_blocks(spark):
    rng = Random(3)
    stages = [
        (stage, rng.randrange(3), [stage - 1, stage - rng.randrange(900), stage + 1])
        for stage in range(2000)
    ]
    lines_df = make_event_lines_df(
        spark, app=[make_stage_completed_event(*stage) for stage in stages]
    )
    expected = reference_critical_paths([("app", *stage) for stage in stages])
    assert_rows_equal(critical_paths(lines_df, block_stages=500), expected)


def test_critical_paths_handle_sparse_stage_ids(spark):
    stages = [(index * 10**9, 1, [(index - 1) * 10**9]) for index in range(-200, 200)]
    lines_df = make_event_lines_df(
        spark, app=[make_stage_completed_event(*stage) for stage in stages]
    )
    expected = reference_critical_paths([("app", *stage) for stage in stages])
    assert_rows_equal(critical_paths(lines_df, block_stages=300), expected)


def test_benchmark_measures_every_variant_three_times(spark, tiny_dir):
    runs_by_variant = defaultdict(list)
    for run in timed_variant_benchmark(spark, tiny_dir).orderBy("run_no").collect():
        runs_by_variant[run.experiment, run.variant].append(run)

    assert len(runs_by_variant) == 13
    for runs in runs_by_variant.values():
        assert [run.cold for run in runs] == [True, False, False]
        assert all(run.elapsed_sec > 0 and run.tasks > 0 for run in runs)
    last_runs = {key: runs[-1] for key, runs in runs_by_variant.items()}
    assert last_runs["join", "shuffle"].join_type == "SortMergeJoin"
    assert last_runs["main_pipeline", "optimized"].join_type == "BroadcastHashJoin"
    assert last_runs["shuffle", "date_location"].join_type is None
    assert last_runs["shuffle", "date_location"].exchanges == 1
    small_run = last_runs["small_files", "small"]
    compact_run = last_runs["small_files", "compact"]
    assert (
        small_run.output_files == 200
        and small_run.max_file_bytes < compact_run.min_file_bytes
    )
    assert (
        last_runs["read_files", "small"].input_partitions
        > last_runs["join", "auto"].input_partitions
    )
    shuffle_bytes = {key: run.shuffle_write_bytes for key, run in last_runs.items()}
    assert (
        shuffle_bytes["partition_count", "repartition"]
        > 10 * shuffle_bytes["partition_count", "coalesce"]
    )
