"""Tests for benchmark run recording and measurement rules, using hand-computed expectations."""

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.functions import col

from tests.builders import (
    ZONES,
    make_event_lines_df,
    make_plan_node,
    make_sql_plan_event,
    make_task_end_event,
    trip,
    make_trips_df,
    write_tables,
)
from tests.comparison import assert_rows_equal
from tripmill.jobs.benchmark import record_daily_runs
from tripmill.jobs.conclusions import publish_conclusions
from tripmill.jobs.measurement import read_records
from tripmill.operators.query_plans import join_strategy_cost
from tripmill.operators.resources import audit_resources, scheduler_overhead
from tripmill.operators.run_inputs import GIBIBYTE, audit_inputs, input_scaling
from tripmill.queries.benchmarks import full_run_record, trip_join_measurement
from tripmill.sources import schemas
from tripmill.sources.tables import create_local_dataframe


def make_run_log_and_inputs(spark, runs):
    """Build run log and input DataFrames from (experiment, variant, seconds, files), a minute apart."""
    log_rows, input_rows = [], []
    for minute, (*experiment_variant, seconds, files) in enumerate(runs):
        run_key = datetime(2025, 1, 1) + timedelta(minutes=minute), *experiment_variant
        log_rows.append((*run_key, seconds, 1, ""))
        input_rows += [(*run_key, *file) for file in files]
    tables = (log_rows, schemas.RUN_LOG), (input_rows, schemas.RUN_INPUTS)
    return [create_local_dataframe(spark, *table) for table in tables]


def make_app_start_events(
    name: str, at: int = 0, cores: int = 2, **settings: str
) -> list[dict]:
    properties = {
        "spark.executor.memory": "1g",
        "spark.sql.shuffle.partitions": "32",
        **settings,
    }
    executor = {"Executor ID": "0", "Executor Info": {"Total Cores": cores}}
    return [
        {"Event": "SparkListenerLogStart", "Spark Version": "4.1.2"},
        {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": properties},
        {"Event": "SparkListenerApplicationStart", "App Name": name, "Timestamp": at},
        *[{"Event": "SparkListenerExecutorAdded", **executor}] * 2,
    ]


def make_app_end_event(at: int = 100) -> dict:
    return {"Event": "SparkListenerApplicationEnd", "Timestamp": at}


def test_run_records_are_appended_with_input_files(spark, tmp_path):
    rows = [trip(), trip(), trip("2025-02-01", 2), trip(None)]
    data_dir = write_tables(tmp_path, trips=rows, zones=ZONES)
    paths = [
        f"{data_dir}/{name}"
        for name in ("trips.parquet", "zones.parquet", "out", "records")
    ]
    record_daily_runs(spark, *paths)
    latest_runs = record_daily_runs(spark, *paths).collect()

    assert len(latest_runs) == 2
    for run in latest_runs:
        sizes = [
            file.stat().st_size
            for file in Path(paths[2], run.variant).rglob("*.parquet")
        ]
        output_stats = (
            run.output_files,
            run.output_bytes,
            run.min_file_bytes,
            run.max_file_bytes,
        )
        assert output_stats == (len(sizes), sum(sizes), min(sizes), max(sizes))
        assert (run.input_rows, run.output_rows, run.output_trips) == (4, 2, 3)
        assert (
            run.join_type == "BroadcastHashJoin"
            and run.tasks > run.input_partitions == 1
        )
    runs_df, inputs_df = read_records(spark, paths[3])
    input_files = [(f"file:{path}", Path(path).stat().st_size) for path in paths[:2]]
    assert_rows_equal(
        inputs_df.join(runs_df, schemas.RUN_KEY).select("file_path", "size_bytes"),
        input_files * 4,
    )


def test_shuffle_join_shuffles_100x_more_than_broadcast_join(spark, tmp_path):
    data_dir = write_tables(tmp_path, zones=ZONES)
    row_count = 60_000
    numbered_df = make_trips_df(spark, [trip()]).selectExpr(
        "*", f"explode(sequence(1, {row_count})) AS n"
    )
    overrides = {
        "pulocationid": col("n") % 7 % 5,
        "total_amount": col("n").cast("double"),
    }
    numbered_df.withColumns(overrides).drop("n").write.parquet(
        f"{data_dir}/trips.parquet"
    )

    auto, broadcast, shuffle = runs = sorted(
        trip_join_measurement(spark, data_dir).collect()
    )
    assert {run[1:4] for run in runs} == {
        (row_count, 4, row_count * (row_count + 1) / 2)
    }
    assert [run.executed_join for run in runs] == ["broadcast", "broadcast", "shuffle"]
    assert shuffle.shuffle_records > row_count > 1000 * auto.shuffle_records
    assert shuffle.shuffle_write_bytes > 100 * broadcast.shuffle_write_bytes


def test_measures_runs_with_empty_input(spark, empty_dir):
    joins_df = trip_join_measurement(spark, empty_dir).select(
        "joined_rows", "boroughs", "revenue"
    )
    assert_rows_equal(joins_df, [(0, 0, None)] * 3)
    records_df = full_run_record(spark, empty_dir).select(
        "input_rows", "output_rows", "output_trips"
    )
    assert_rows_equal(records_df, [(0, 0, 0)] * 2)


def test_input_audit_detects_different_files_with_equal_total_size(spark):
    run_files = [
        [],
        [("a", 1), ("b", 2), ("b", 1)],
        [("b", 2), ("a", 1)],
        [("a", 2), ("b", 1)],
        [("a", 1), ("B", 2), ("empty", 0)],
    ]
    audit_df = audit_inputs(
        *make_run_log_and_inputs(
            spark, [("job", "v", None, files) for files in run_files]
        )
    )
    assert [row[3:] for row in sorted(audit_df.collect())] == [
        (0, 0, None, None, None, "unrecorded"),
        (2, 3, 0, 0, 0, "same"),
        (2, 3, 0, 0, 0, "same"),
        (2, 3, 0, 0, 2, "different"),
        (3, 3, 2, 1, 0, "different"),
    ]


def test_input_scaling_skips_size_with_only_a_cold_run(spark):
    durations = {
        1: [99.0, 10.0, 10.0],
        2: [7.0],
        4: [99.0, 50.0, 70.0],
        8: [99.0, 60.0],
    }
    runs = [
        ("job", "v", sec, [("a", gib * GIBIBYTE)])
        for gib in durations
        for sec in durations[gib]
    ]
    assert_rows_equal(
        input_scaling(*make_run_log_and_inputs(spark, runs)).drop(
            "experiment", "variant"
        ),
        [
            (GIBIBYTE, 3, 10.0, 10.0, None, None, False),
            (2 * GIBIBYTE, 1, None, None, GIBIBYTE, None, False),
            (4 * GIBIBYTE, 3, 60.0, 15.0, GIBIBYTE, 1.5, True),
            (8 * GIBIBYTE, 2, 60.0, 7.5, 4 * GIBIBYTE, 0.5, False),
        ],
    )


def test_resource_audit_compares_with_earliest_run_of_experiment(spark):
    lines_df = make_event_lines_df(
        spark,
        a=make_app_start_events("x-y-b", 9),
        b=make_app_start_events("x-y-a", 5),
        c=make_app_start_events("x-y-a", 7, cores=4),
    )
    assert_rows_equal(
        audit_resources(lines_df),
        [
            ("a", "x-y", "b", "4.1.2", "1g", 1, 2, "b", True),
            ("b", "x-y", "a", "4.1.2", "1g", 1, 2, "b", True),
            ("c", "x-y", "a", "4.1.2", "1g", 1, 4, "b", False),
        ],
    )


def test_idle_time_is_app_runtime_without_active_tasks(spark):
    tasks = [
        make_task_end_event(0, *interval)
        for interval in [(-10, 5), (20, 50), (30, 60), (70, 70), (95, 200)]
    ]
    tasks[1]["Task Metrics"] |= {
        "Executor Run Time": 22,
        "Input Metrics": {"Bytes Read": 1},
    }
    tasks[2]["Task Metrics"] |= {"Executor Run Time": 31}
    start = make_app_start_events("job-a")
    lines_df = make_event_lines_df(
        spark,
        busy=[*start, *tasks, make_app_end_event()],
        idle=[*start, make_app_end_event()],
        open=start,
    )
    expected = [("busy", 100, 4, 1, 180, 8, 50), ("idle", 100, 0, 0, 0, 0, 100)]
    assert_rows_equal(scheduler_overhead(lines_df), expected)


def test_reused_stage_is_attributed_to_query_that_ran_it(spark):
    def make_job_start(execution_id: str, *stage_ids: int) -> dict:
        properties = {"spark.sql.execution.id": execution_id}
        return {
            "Event": "SparkListenerJobStart",
            "Stage IDs": stage_ids,
            "Properties": properties,
        }

    final_plan = make_plan_node(
        "BJoin", make_plan_node("BJoin"), make_plan_node("AJoin")
    )
    events = [
        make_sql_plan_event(0, make_plan_node("SortMergeJoin")),
        make_sql_plan_event(0, final_plan, "AdaptiveExecutionUpdate"),
        make_sql_plan_event(1, make_plan_node("Exchange")),
        *(
            make_job_start("0", 0),
            make_job_start("0", 0, 1),
            make_job_start("1", 1),
            make_job_start("01", 2),
        ),
        *(
            make_task_end_event(0, written=7),
            make_task_end_event(1, local=3, remote=4, spilled=2),
            make_task_end_event(2),
        ),
    ]
    expected = [("app", 0, "AJoin,BJoin", 2, 2, 7, 7, 2), ("app", 1, "", 1, 0, 0, 0, 0)]
    assert_rows_equal(
        join_strategy_cost(make_event_lines_df(spark, app=events)), expected
    )


def test_conclusions_report_all_rule_violations(spark, tmp_path):
    runs = []
    event_logs = {}
    aqe_disabled = {"spark.sql.adaptive.enabled": "false"}

    def add_runs(
        name,
        count=3,
        files=(("a", 1),),
        written=100,
        join="AJoin",
        logged=True,
        **app_config,
    ):
        seconds = 10.0 if name.endswith("baseline") else 4.0
        runs.extend([(*name.split("-"), seconds, files)] * count)
        events = [
            make_sql_plan_event(0, make_plan_node(join)),
            make_task_end_event(written=written),
            make_app_end_event(),
        ]
        event_logs[name] = (
            [*make_app_start_events(name, **app_config), *events] if logged else []
        )

    tuned_overrides = {
        "sound": {"written": 10, **aqe_disabled},
        "replanned": {"join": "BJoin"},
        "noise": {"written": 95},
        "unfair": {"written": 10, "count": 2, "files": [("a", 2)], "cores": 4},
        "unknown": {"files": [], "logged": False},
        "hobbled": {"written": 10},
    }
    for experiment, overrides in tuned_overrides.items():
        add_runs(
            f"{experiment}-baseline",
            **(aqe_disabled if experiment == "hobbled" else {}),
        )
        add_runs(f"{experiment}-tuned", **overrides)
    input_dfs = *make_run_log_and_inputs(spark, runs), make_event_lines_df(
        spark, **event_logs
    )
    conclusions_df = publish_conclusions(*input_dfs, str(tmp_path))
    assert_rows_equal(
        conclusions_df.select(
            "experiment", "time_pct", "changes", "quotable", "broken_rules"
        ),
        [
            ("sound", 40.0, "shuffle_write_bytes", True, ""),
            ("replanned", 40.0, "joins", True, ""),
            ("noise", None, "", False, "no_material_change"),
            (
                *("unfair", None, "shuffle_write_bytes", False),
                "too_few_runs,input_differs,resources_differ",
            ),
            ("unknown", None, "", False, "input_unrecorded,no_event_log"),
            (
                "hobbled",
                None,
                "shuffle_write_bytes",
                False,
                "baseline_settings_changed",
            ),
        ],
    )
