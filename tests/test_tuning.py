"""Test the tuning reports against hand-calculated results."""

from datetime import datetime, timedelta

from tests.builders import (
    make_event_lines_df,
    make_stage_completed_event,
    make_task_end_event,
    trip,
    make_trips_df,
)
from tests.comparison import assert_rows_equal
from tripmill.jobs.layouts import write_by_month
from tripmill.operators import tuning
from tripmill.operators.pruning import month_scan_cost
from tripmill.operators.run_statistics import run_stability
from tripmill.operators.storage_reports import unfinished_outputs
from tripmill.sources import schemas
from tripmill.sources.tables import create_local_dataframe

NOON = datetime(2025, 1, 1, 12)


def test_straggler_task_reduces_stage_parallelism(spark):
    balanced = [make_task_end_event(1, 0, 100) for _ in range(4)] + [
        make_stage_completed_event(1, 200)
    ]
    skewed = [
        make_task_end_event(2, 0, 10),
        make_task_end_event(2, 0, 100),
        make_stage_completed_event(2, 100),
    ]
    zero_duration = make_stage_completed_event(3, 0)
    running = make_task_end_event(4)
    result_df = tuning.stage_durations(
        make_event_lines_df(spark, app=[*balanced, *skewed, zero_duration, running])
    )
    assert_rows_equal(
        result_df.drop("app_id", "stage_attempt"),
        [
            (1, 200, 4, 400, 100, 2.0, 0.5),
            (2, 100, 2, 110, 100, 1.1, 1.0),
            (3, 0, 0, 0, None, None, None),
        ],
    )


def test_wasted_time_excludes_first_success_per_partition(spark):
    tasks = [
        make_task_end_event(finish=1, reason="FetchFailed"),
        make_task_end_event(finish=2, reason="TaskKilled"),
        make_task_end_event(finish=4),
        make_task_end_event(finish=8),
        make_task_end_event(finish=16, attempt=1),
        make_task_end_event(finish=32, index=None),
        make_task_end_event(finish=37, index=None),
    ]
    assert_rows_equal(
        tuning.wasted_task_time(make_event_lines_df(spark, a=tasks)),
        [("a", 100, 1, 2, 8, 0.11)],
    )


def test_partition_advice_uses_largest_shuffle_across_runs(spark):
    def make_run_events(app_name: str, *task_bytes: int) -> list[dict]:
        start_event = {"Event": "SparkListenerApplicationStart", "App Name": app_name}
        failed_task = make_task_end_event(local=10**9, reason="ExceptionFailure")
        tasks = [
            make_task_end_event(index=index, local=size)
            for index, size in enumerate(task_bytes)
        ]
        duplicate_success = make_task_end_event(index=0, local=5000)
        return [
            start_event,
            failed_task,
            make_task_end_event(7, local=1),
            *tasks,
            duplicate_success,
        ]

    lines_df = make_event_lines_df(
        spark,
        a=make_run_events("large", 50, 50),
        b=make_run_events("large", 250, 251),
        c=make_run_events("hot", 900, *[10] * 9),
        d=make_run_events("tiny", *[1] * 5),
        e=make_run_events("right", 90, 100),
    )
    result_df = tuning.shuffle_partition_advice(lines_df, target_bytes=100)
    assert_rows_equal(
        result_df.select("app_name", "apps", "needed_partitions", "advice"),
        [
            ("large", 2, 6, "more"),
            ("hot", 1, 10, "skewed"),
            ("tiny", 1, 1, "fewer"),
            ("right", 1, 2, "keep"),
        ],
    )


def test_stability_ignores_cold_run_and_requires_more_runs_for_noisy_variants(spark):
    durations_by_variant = {
        "steady": [60.0, 10.0, 10.0],
        "noisy": [9.0, 9.0, 10.0, 11.0],
        "new": [5.0, 4.0],
    }
    durations_by_variant |= {"close": [10.0, 10.0, 10.4]}
    runs = [
        (NOON + timedelta(minutes=run_index), "job", variant, seconds, 1, "")
        for variant, durations in durations_by_variant.items()
        for run_index, seconds in enumerate(durations)
    ]
    assert_rows_equal(
        run_stability(create_local_dataframe(spark, runs, schemas.RUN_LOG)).drop(
            "experiment"
        ),
        [
            ("steady", 2, 10.0, 0.0, 2, True),
            ("noisy", 3, 10.0, 1.0, 18, False),
            ("close", 2, 10.2, 0.08**0.5, 4, False),
        ],
    )


def test_outlier_pickup_prevents_file_pruning_until_partitioned_by_month(
    spark, tmp_path
):
    january = [trip("2025-01-10", source_file="jan")] * 2
    march = [trip(day, source_file="mar") for day in ("2025-03-10", "2024-12-31", None)]
    trips_df = make_trips_df(spark, january + march)
    assert_rows_equal(
        month_scan_cost(trips_df),
        [
            ("2024-12", 1, 1, 1, 3, 3.0),
            ("2025-01", 2, 1, 2, 5, 2.5),
            ("2025-03", 1, 1, 1, 3, 3.0),
        ],
    )

    write_by_month(trips_df, str(tmp_path))
    partitioned_cost_df = month_scan_cost(
        spark.read.parquet(str(tmp_path)), "_metadata.file_path"
    )
    assert_rows_equal(partitioned_cost_df.select("read_factor"), [(1.0,)] * 3)


def test_unfinished_outputs_lists_only_incomplete_tables(spark):
    file_sizes = {
        "/whole/m=1/part-0.parquet": 5,
        "/whole/_SUCCESS": 0,
        "/streamed/m=1/part-0.parquet": 5,
        "/streamed/_spark_metadata/0": 9,
        "/delivered/trips.parquet": 5,
        "/unmarked/part-0.parquet": 5,
        "/truncated/m=1/part-0.parquet": 0,
        "/truncated/_SUCCESS": 0,
        "/stopped/_temporary/0/attempt/m=1/part-0.parquet": 7,
    }
    listing_df = create_local_dataframe(
        spark, [(*file, NOON) for file in file_sizes.items()], schemas.FILE_LISTING
    )
    assert_rows_equal(
        unfinished_outputs(listing_df).drop("last_modified"),
        [
            ("/unmarked", 1, 0, 0, 0, False),
            ("/truncated", 1, 1, 0, 0, True),
            ("/stopped", 0, 0, 1, 7, False),
        ],
    )
