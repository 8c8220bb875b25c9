"""Tests that compaction never drops, adds or modifies rows, even when interrupted."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tests.builders import NAN, parquet_files, trip, make_trips_df, write_parquet_file
from tests.comparison import assert_rows_equal
from tests.interruptions import SimulatedCrash, stop_before_marker, stop_while_moving
from tripmill.jobs.compaction import CompactionError, compact_folder, compact_months
from tripmill.sources.rewrite import backup_folder
from tripmill.sources.tables import overwrite_table

FILES = [[trip(), trip()], [trip(), trip(total=NAN)], [trip(None, None, total=1e300)]]
ROWS = [row for rows in FILES for row in rows]
MONTH_FILES = {
    "2025-01": FILES * 2,
    "2025-02": FILES,
    "2025-03": FILES[:2],
    "2025-04": FILES[:1],
}
STORED_ROWS = [
    (*row, month)
    for month, files in MONTH_FILES.items()
    for rows in files
    for row in rows
]


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    for index, rows in enumerate(FILES):
        write_parquet_file(tmp_path / "small" / f"{index}.parquet", rows)
    return str(tmp_path / "small"), str(tmp_path / "compact")


@pytest.fixture
def store(tmp_path) -> str:
    for month, files in MONTH_FILES.items():
        for index, rows in enumerate(files):
            write_parquet_file(
                tmp_path / "store" / f"trip_month={month}" / f"{index}.parquet", rows
            )
    return str(tmp_path / "store")


def write_with_other_tips(rows, path):
    return overwrite_table(rows.withColumn("tip_amount", lit(2.0)), path)


def test_compact_folder_preserves_rows_and_picks_up_new_files_on_rerun(
    spark, folders, tmp_path
):
    assert_rows_equal(compact_folder(spark, *folders, files=2), ROWS)
    assert len(parquet_files(folders[1])) <= 2

    write_parquet_file(tmp_path / "small" / "later.parquet", [trip(location=5)])
    assert_rows_equal(
        compact_folder(spark, *folders, files=1), [*ROWS, trip(location=5)]
    )
    assert len(parquet_files(folders[1])) == 1
    assert not parquet_files(tmp_path / "_pending")


def test_crash_preserves_source_and_creates_no_target(spark, folders, tmp_path):
    with patch(
        "tripmill.sources.storage.move", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        compact_folder(spark, *folders)
    assert not (tmp_path / "compact").exists()
    assert_rows_equal(spark.read.parquet(folders[0]), ROWS)
    assert_rows_equal(compact_folder(spark, *folders), ROWS)


def test_output_with_modified_values_is_not_published(spark, folders, tmp_path):
    with patch("tripmill.jobs.compaction.overwrite_table", write_with_other_tips):
        with pytest.raises(CompactionError):
            compact_folder(spark, *folders)
    assert not (tmp_path / "compact").exists()


def test_only_fragmented_partitions_are_rewritten(spark, store):
    assert_rows_equal(
        compact_months(spark, store).select(
            "trip_month", "files_before", "files_after", "rows"
        ),
        [
            (month, len(files), 1, sum(map(len, files)))
            for month, files in MONTH_FILES.items()
        ],
    )
    assert_rows_equal(spark.read.parquet(store), STORED_ROWS)
    assert "trip_month=2025-04/0.parquet" in parquet_files(store)

    files_before = parquet_files(store)
    compact_months(spark, store)
    assert parquet_files(store) == files_before


def test_replaced_small_files_are_backed_up(spark, store):
    small_files = parquet_files(store) - {"trip_month=2025-04/0.parquet"}
    compact_months(spark, store)
    assert {
        path.partition("/")[2] for path in parquet_files(backup_folder(store))
    } == small_files


def test_preserves_column_present_in_only_one_file(spark, store):
    extra_column_df = make_trips_df(spark, [trip()]).withColumn("note", lit("kept"))
    extra_column_df.write.mode("append").parquet(f"{store}/trip_month=2025-03")
    compact_months(spark, store)
    compacted_df = spark.read.parquet(f"{store}/trip_month=2025-03")
    assert_rows_equal(compacted_df.groupBy("note").count(), [("kept", 1), (None, 4)])


def test_target_size_limits_file_count_per_partition(spark, store, tmp_path):
    file_bytes = (tmp_path / "store/trip_month=2025-01/0.parquet").stat().st_size
    report_df = compact_months(spark, store, target_bytes=int(1.8 * file_bytes))
    files_after = {row.trip_month: row.files_after for row in report_df.collect()}
    assert 1 < files_after["2025-01"] <= 4
    assert {"0.parquet", "1.parquet"} == parquet_files(f"{store}/trip_month=2025-03")
    assert_rows_equal(spark.read.parquet(store), STORED_ROWS)


def test_invalid_copy_never_replaces_partitions_even_on_rerun(spark, store):
    files_before = parquet_files(store)
    with patch("tripmill.jobs.compaction.overwrite_table", write_with_other_tips):
        with pytest.raises(CompactionError):
            compact_months(spark, store)
    assert parquet_files(store) == files_before
    compact_months(spark, store)
    assert_rows_equal(spark.read.parquet(store), STORED_ROWS)


CRASH_POINTS = {
    "before the copy counts": partial(stop_before_marker, "_SWAPPING"),
    "with a month gone and not marked": partial(stop_before_marker, "_WHOLLY_RETIRED"),
    "while the second month moves out": partial(stop_while_moving, 3),
    "while the second month moves in": partial(stop_while_moving, 4),
    "after months are replaced": partial(stop_before_marker, "_SETTLED"),
}


@pytest.mark.parametrize("moment", CRASH_POINTS)
def test_rerun_after_crash_preserves_existing_and_appended_rows(
    spark, store, tmp_path, moment
):
    with CRASH_POINTS[moment](), pytest.raises(SimulatedCrash):
        compact_months(spark, store)
    write_parquet_file(
        tmp_path / "store/trip_month=2025-01/appended.parquet", [trip(location=5)]
    )

    assert {row.files_after for row in compact_months(spark, store).collect()} == {1}
    assert_rows_equal(
        spark.read.parquet(store), [*STORED_ROWS, (*trip(location=5), "2025-01")]
    )


def test_rerun_completes_partial_partition_swap(spark, store, tmp_path):
    target_bytes = 3 * (tmp_path / "store/trip_month=2025-01/0.parquet").stat().st_size
    with stop_while_moving(2), pytest.raises(SimulatedCrash):
        compact_months(spark, store, target_bytes)
    assert spark.read.parquet(store).count() < len(STORED_ROWS)

    compact_months(spark, store, target_bytes)
    assert_rows_equal(spark.read.parquet(store), STORED_ROWS)


def test_rejects_streaming_sink_directory(spark, store, tmp_path):
    (tmp_path / "store" / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="stream"):
        compact_months(spark, store)
