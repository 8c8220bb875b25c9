"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import json
import os
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.builders import (
    make_arrow_table,
    make_event_log_rows,
    make_task_end_event,
    trip,
    write_parquet_file,
    make_zones_df,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.interruptions import crash_after_moves, stop_while_overwriting
from tripmill.jobs.compaction import compact_months
from tripmill.operators import cleaning, skew, stage_reports
from tripmill.operators.storage_reports import unfinished_outputs
from tripmill.queries.publishing import DAILY_ZONE_PERFORMANCE_MONTHLY_SQL
from tripmill.sources.listing import list_folder
from tripmill.sources.tables import INPUT_TABLES, read_input_table
from tripmill.streaming import stages, trips
from tripmill.streaming.files import (
    stream_event_lines,
    stream_file_paths,
    run_available_now,
)


def write_landing_batch(landing_dir: Path, table_name: str, batch_index: int) -> None:
    """Write a third of an edge-case table, with an mtime one year before the previous batch."""
    path = landing_dir / f"{batch_index}.parquet"
    write_parquet_file(
        path,
        awkward.generate_tables()[table_name][batch_index::3],
        INPUT_TABLES[table_name],
    )
    mtime = path.stat().st_mtime - batch_index * 365 * 86_400
    os.utime(path, (mtime, mtime))
    (landing_dir / "notes.txt").write_text("not Parquet")


def run_with_restarts(
    landing_dir: Path, table_name: str, make_writer, failure: AbstractContextManager
) -> None:
    """Process one batch, inject a failure in the first of two more, then restart and finish."""
    write_landing_batch(landing_dir, table_name, 0)
    run_available_now(make_writer())
    write_landing_batch(landing_dir, table_name, 1)
    write_landing_batch(landing_dir, table_name, 2)
    with failure, pytest.raises(StreamingQueryException):
        run_available_now(make_writer())
    run_available_now(make_writer())


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def progress(tmp_path) -> str:
    return str(tmp_path / "progress")


def test_daily_table_recovers_from_failure_during_upsert(
    spark, awkward_dir, landing, table, progress
):
    def make_writer():
        zones_df = read_input_table(spark, awkward_dir, "zones")
        file_stream = stream_file_paths(spark, str(landing), 1)
        return trips.daily_table_writer(file_stream, zones_df, table, progress)

    run_with_restarts(
        landing,
        "trips",
        make_writer,
        stop_while_overwriting("tripmill.streaming.trips"),
    )
    assert_matches_sql(
        spark.read.parquet(table), awkward_dir, DAILY_ZONE_PERFORMANCE_MONTHLY_SQL
    )
    assert_rows_equal(unfinished_outputs(list_folder(spark, table)), [])


def test_trips_are_stored_or_quarantined_exactly_once(
    spark, awkward_dir, landing, table, progress
):
    store_path = f"{table}/store"
    quarantine_path = f"{table}/quarantine"

    def make_writer():
        file_stream = stream_file_paths(spark, str(landing), 1)
        return trips.trip_store_writer(
            file_stream, store_path, quarantine_path, progress
        )

    run_with_restarts(landing, "trips", make_writer, crash_after_moves(3))
    trips_df = read_input_table(spark, awkward_dir, "trips")
    assert_rows_equal(unfinished_outputs(list_folder(spark, table)), [])
    file_counts_df = (
        compact_months(spark, store_path)
        .select("files_before", "files_after")
        .distinct()
    )
    assert_rows_equal(file_counts_df, [(3, 1)])
    assert_rows_equal(spark.read.parquet(store_path), cleaning.clean_trips(trips_df))
    assert_rows_equal(
        spark.read.parquet(quarantine_path), cleaning.get_rejected_trips(trips_df)
    )
    totals = trips.summarize_ingestion(spark, store_path, quarantine_path).collect()
    assert sum(total.rows for total in totals) == trips_df.count()


def test_normalizes_files_with_legacy_schema(spark, landing, table, progress):
    write_parquet_file(landing / "new.parquet", [trip(passenger_count=1)])
    legacy_table = make_arrow_table([trip()]).drop_columns(
        ["cbd_congestion_fee", "passenger_count"]
    )
    pq.write_table(
        legacy_table.append_column("Passenger_count", pa.array([2.0])),
        landing / "o [%].parquet",
    )
    file_stream = stream_file_paths(spark, str(landing))
    run_available_now(
        trips.trip_store_writer(file_stream, table, f"{table}-quarantine", progress)
    )
    assert_rows_equal(spark.read.parquet(table).select("passenger_count"), [(1,), (2,)])


def test_stream_fails_on_missing_required_column(spark, landing, table, progress):
    write_parquet_file(landing / "a.parquet", [trip()])
    pq.write_table(
        make_arrow_table([trip()]).drop_columns("total_amount"), landing / "b.parquet"
    )
    file_stream = stream_file_paths(spark, str(landing))
    with pytest.raises(
        StreamingQueryException, match=r"total_amount is missing.*b\.parquet"
    ):
        run_available_now(
            trips.daily_table_writer(file_stream, make_zones_df(spark), table, progress)
        )


def test_skew_report_covers_all_batches(spark, awkward_dir, landing, table, progress):
    def make_writer():
        return trips.key_skew_writer(
            stream_file_paths(spark, str(landing), 1), table, progress
        )

    failure = stop_while_overwriting("tripmill.streaming.merged_table")
    run_with_restarts(landing, "trips", make_writer, failure)
    counts_df = skew.monthly_key_counts(read_input_table(spark, awkward_dir, "trips"))
    assert_rows_equal(
        trips.read_key_skew(spark, table), skew.monthly_key_skew(counts_df)
    )


def test_deduplicates_event_lines_across_batches(
    spark, awkward_dir, landing, table, progress
):
    def make_writer():
        stream = stream_event_lines(spark, str(landing), 1)
        return stages.stage_table_writer(stream, table, progress, buckets=3)

    failure = stop_while_overwriting("tripmill.streaming.merged_table")
    run_with_restarts(landing, "event_lines", make_writer, failure)
    expected_df = stage_reports.stage_progress(
        read_input_table(spark, awkward_dir, "event_lines")
    )
    assert_rows_equal(stages.read_stage_table(spark, table), expected_df)


def test_stage_stream_does_not_store_state_row_per_line(
    spark, landing, table, progress
):
    lines = make_event_log_rows({"app": [make_task_end_event(2**62 + 1)] * 3000})
    write_parquet_file(
        landing / "0.parquet", lines + lines[:9], INPUT_TABLES["event_lines"]
    )
    stream = stream_event_lines(spark, str(landing))
    query = run_available_now(stages.stage_table_writer(stream, table, progress))
    assert 0 < sum(op.numRowsTotal for op in query.lastProgress.stateOperators) < 10
    result_df = stages.read_stage_table(spark, table).select("stage_id", "ended_tasks")
    assert_rows_equal(result_df, [(2**62 + 1, 3000)])


def test_short_logs_share_state_rows_but_deduplicate_independently(
    spark, landing, table, progress
):
    app_ids = [f"app-{index}" for index in range(600)]
    for num_lines in (2, 3):
        lines = make_event_log_rows(
            dict.fromkeys(app_ids, [make_task_end_event()] * num_lines)
        )
        write_parquet_file(
            landing / f"{num_lines}.parquet",
            lines + lines[::5],
            INPUT_TABLES["event_lines"],
        )
    stream = stream_event_lines(spark, str(landing), 1)
    query = run_available_now(
        stages.stage_table_writer(stream, table, progress, buckets=1)
    )
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_row_counts["applyInPandasWithState"] < len(app_ids) / 4
    result_df = stages.read_stage_table(spark, table).select("app_id", "ended_tasks")
    assert_rows_equal(result_df, [(app_id, 3) for app_id in app_ids])


def test_edge_case_keys_in_same_state_slot_do_not_collide(
    spark, configure, monkeypatch, landing, table, progress
):
    monkeypatch.setattr(stages, "SLOTS_PER_BUCKET", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    # The app IDs, line numbers and malformed lines are synthetic.
    app_ids = ["", "a", "A", "a\0b", "a\0c", "é"]
    line_numbers = [-1, 0, 65_535, 65_536, 2**62, 2**62 + 1]
    line = json.dumps(make_task_end_event(launch=None))
    valid_rows = [
        (app_id, line_number, line)
        for line_number in line_numbers
        for app_id in app_ids
    ]
    invalid_rows = [(None, 1, line), ("a", 1, None), ("a", 2, ""), ("a", 3, line[:-1])]
    for batch_index, lines in enumerate(
        [valid_rows[::5] * 2 + invalid_rows, [], valid_rows[:1], valid_rows * 2]
    ):
        write_parquet_file(
            landing / f"{batch_index}.parquet", lines, INPUT_TABLES["event_lines"]
        )
        stream = stream_event_lines(spark, str(landing))
        run_available_now(stages.stage_table_writer(stream, table, progress, buckets=1))
    expected = [(app_id, 0, 0, "running", None, 6, 6, None) for app_id in app_ids]
    assert_rows_equal(stages.read_stage_table(spark, table), expected)
