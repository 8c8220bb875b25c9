"""Tests that file layouts preserve the input rows and have the expected file count and sort order."""

from datetime import datetime, timedelta
from itertools import pairwise
from math import ceil

import pyarrow.parquet as pq

from tests.builders import parquet_files, trip, make_trips_df
from tests.comparison import assert_rows_equal, query_duckdb
from tripmill.jobs import layouts
from tripmill.jobs.quarantine import split_trips
from tripmill.operators.cleaning import clean_trips
from tripmill.queries import file_layout
from tripmill.queries.sql_parts import CLEAN_TRIPS_CTE
from tripmill.sources import schemas
from tripmill.sources.run_log import read_run_log
from tripmill.sources.tables import read_input_table

CONTENT_SUMMARY_SQL = f"""
SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT {", ".join(schemas.LAYOUT_TRIPS.names)}
                                        FROM trips)),
       min(tpep_pickup_datetime), max(tpep_pickup_datetime), sum(total_amount)
FROM trips
"""


def test_small_and_compact_layouts_contain_all_trips(spark, any_dir):
    (expected,) = query_duckdb(any_dir, CONTENT_SUMMARY_SQL)
    small_summary = file_layout.write_small_files(spark, any_dir).first()
    compact_summary = file_layout.write_compact_files(spark, any_dir).first()
    assert_rows_equal([small_summary[1:], compact_summary[1:]], [expected, expected])
    assert small_summary.file_count == 200 or small_summary.rows < 2000
    assert 1 <= compact_summary.file_count <= 8


def test_small_and_compact_layouts_return_same_totals(spark, any_dir):
    ((row_count, *_, revenue),) = query_duckdb(any_dir, CONTENT_SUMMARY_SQL)
    totals_df = file_layout.layout_totals(spark, any_dir)
    expected = [(name, row_count, revenue) for name in layouts.LAYOUTS]
    assert_rows_equal(totals_df.drop("input_partitions"), expected)
    assert row_count == 0 or all(
        row.input_partitions >= 1 for row in totals_df.collect()
    )


def test_compacting_small_layout_preserves_content(spark, any_dir):
    ((row_count, distinct_count, *_, revenue),) = query_duckdb(
        any_dir, CONTENT_SUMMARY_SQL
    )
    summaries = {
        row.state: row
        for row in file_layout.compact_directory(spark, any_dir).collect()
    }
    assert_rows_equal(
        [row[2:] for row in summaries.values()],
        [(row_count, distinct_count, revenue)] * 2,
    )
    assert summaries["before"].file_count == 200 or row_count < 2000
    assert 1 <= summaries["after"].file_count <= 8


def test_write_layout_overwrites_output_and_reports_file_stats(
    spark, awkward_dir, tmp_path
):
    trips_df = read_input_table(spark, awkward_dir, "trips")
    output_dir = tmp_path / "out"
    log_path = tmp_path / "log"
    layouts.write_layout(trips_df, str(output_dir), "small", 7, str(log_path))
    run = layouts.write_layout(
        trips_df.repartition(5), str(output_dir), "compact", 2, str(log_path)
    )

    assert_rows_equal(
        spark.read.parquet(str(output_dir)),
        trips_df.select(*schemas.LAYOUT_TRIPS.names),
    )
    sizes = [(output_dir / name).stat().st_size for name in parquet_files(output_dir)]
    assert list(run.facts.values()) == [len(sizes), sum(sizes), min(sizes), max(sizes)]
    run_log_df = read_run_log(spark, str(log_path)).select(
        "experiment", "variant", "output_files"
    )
    assert_rows_equal(
        run_log_df, [("small_files", "small", 7), ("small_files", "compact", 2)]
    )


def test_time_ordered_files_have_disjoint_balanced_ranges(spark, any_dir):
    pickup_times = [
        ts for (ts,) in query_duckdb(any_dir, "SELECT tpep_pickup_datetime FROM trips")
    ]
    timestamp_counts = query_duckdb(
        any_dir, "SELECT count(*) FROM trips GROUP BY tpep_pickup_datetime"
    )
    files = sorted(file_layout.write_time_ordered_files(spark, any_dir).collect())

    assert [file.file_no for file in files] == list(range(1, len(files) + 1))
    assert len(files) <= 8
    assert sum(file.rows for file in files) == len(pickup_times)
    assert sum(file.null_rows for file in files[:1]) == pickup_times.count(None)
    assert all(
        file.rows <= len(pickup_times) / 4 + max(timestamp_counts)[0] for file in files
    )
    files_with_range = [file for file in files if file.min_pickup]
    assert all(
        first.max_pickup < second.min_pickup
        for first, second in pairwise(files_with_range)
    )
    for file in files_with_range:
        times_in_range = [
            ts for ts in pickup_times if ts and file.min_pickup <= ts <= file.max_pickup
        ]
        assert file.rows - file.null_rows == len(times_in_range)


def test_rows_are_sorted_within_time_ordered_files(spark, awkward_dir, tmp_path):
    trips_df = read_input_table(spark, awkward_dir, "trips")
    layouts.write_time_ordered(trips_df, str(tmp_path), files=3)
    assert len(parquet_files(tmp_path)) == 3
    for name in parquet_files(tmp_path):
        pickup_times = pq.read_table(tmp_path / name)[
            "tpep_pickup_datetime"
        ].to_pylist()
        assert pickup_times == sorted(pickup_times, key=lambda ts: ts or datetime.min)


def test_month_partitions_contain_clean_trips(spark, any_dir):
    monthly_sql = f"WITH {CLEAN_TRIPS_CTE} SELECT trip_month, count(*), sum(total_amount), 1, count(*) FROM clean"
    expected = query_duckdb(any_dir, f"{monthly_sql} GROUP BY trip_month")
    assert_rows_equal(file_layout.write_trips_by_month(spark, any_dir), expected)


def test_month_files_respect_row_limit_even_for_identical_rows(spark, tmp_path):
    distinct_trips = [
        trip(datetime(2025, 2, 1) + timedelta(minutes=minute)) for minute in range(430)
    ]
    trips_df = make_trips_df(
        spark, [trip()] * 1000 + distinct_trips + [trip("2009-12-31"), trip(None)]
    )
    partitions = layouts.write_by_month(
        trips_df, str(tmp_path), max_file_rows=100
    ).collect()

    assert_rows_equal(spark.read.parquet(str(tmp_path)), clean_trips(trips_df))
    assert sum(partition.file_count for partition in partitions) == len(
        parquet_files(tmp_path)
    )
    for partition in partitions:
        assert (
            ceil(partition.rows / 100)
            <= partition.file_count
            <= 2 * ceil(partition.rows / 100)
        )
        assert partition.max_file_rows <= 100


def test_each_trip_is_accepted_or_quarantined_and_rerun_overwrites_both_tables(
    spark, awkward_dir, tmp_path
):
    trips_df = read_input_table(spark, awkward_dir, "trips")
    table_paths = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    split_trips(trips_df, *table_paths)
    split_trips(trips_df, *table_paths)

    accepted_df, rejected_df = map(spark.read.parquet, table_paths)
    assert accepted_df.columns == schemas.CLEAN_TRIPS.names
    assert rejected_df.columns == schemas.REJECTED_TRIPS.names
    assert_rows_equal(
        accepted_df.select(*trips_df.columns).union(rejected_df.drop("outcome")),
        trips_df,
    )
