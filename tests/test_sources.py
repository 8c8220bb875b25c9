"""Tests for reading trip files, lookup tables, run logs and folder listings."""

import os
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    NAN,
    make_arrow_table,
    trip,
    write_parquet_file,
    make_zones_df,
)
from tests.comparison import assert_rows_equal
from tripmill.jobs.lookup import apply_release, load_lookup
from tripmill.operators import run_statistics, storage_reports
from tripmill.sources import schemas
from tripmill.sources.listing import list_folder
from tripmill.sources.run_log import append_run, read_run_log
from tripmill.sources.tables import create_local_dataframe, overwrite_table
from tripmill.sources.trip_files import TripSchemaError, load_trip_files, read_trips
from tripmill.sources.zone_files import read_zone_lines, read_zones


def replace_column(
    table: pa.Table, name: str, values: pa.Array, new_name: str = ""
) -> pa.Table:
    return table.set_column(table.column_names.index(name), new_name or name, values)


@pytest.mark.parametrize("location", ["", "*.parquet", "*"])
def test_trip_files_load_unchanged_and_other_files_are_ignored(
    spark, tmp_path, location
):
    rows = [trip("2025-03-09 02:30"), trip(None, None, NAN), trip(), trip()]
    write_parquet_file(tmp_path / "a.parquet", rows[:3])
    write_parquet_file(tmp_path / "b.parquet", rows[3:])
    write_parquet_file(tmp_path / "c.parquet.part", rows)
    (tmp_path / "notes.txt").write_text("not trips")

    result = load_trip_files(spark, str(tmp_path / location))
    assert_rows_equal(result.trips, rows)
    assert (result.file_count, result.changes) == (2, [])


@pytest.mark.parametrize("parallel_from", [1, 64])
def test_schema_drift_is_resolved_per_file(spark, tmp_path, monkeypatch, parallel_from):
    monkeypatch.setattr(
        "tripmill.sources.trip_files.PARALLEL_FOOTERS_FROM", parallel_from
    )
    current_row = trip(passenger_count=1, airport_fee=1.0, cbd_congestion_fee=0.75)
    legacy_table = make_arrow_table([trip(), trip()]).drop_columns(
        ["cbd_congestion_fee", "source_file"]
    )
    legacy_table = replace_column(legacy_table, "passenger_count", pa.array([2.0, NAN]))
    legacy_table = replace_column(
        legacy_table, "airport_fee", pa.array([1.5, None]), "Airport_fee"
    )
    legacy_table = replace_column(
        legacy_table, "pulocationid", pa.array([1, 1], pa.int32()), "PULocationID"
    )
    legacy_file = "2099 [old] 5%+.parquet"
    pq.write_table(legacy_table, tmp_path / legacy_file)
    write_parquet_file(tmp_path / "2001.parquet", [current_row])

    result = load_trip_files(spark, str(tmp_path))
    assert (
        result.trips.dtypes == create_local_dataframe(spark, [], schemas.TRIPS).dtypes
    )
    expected = [trip(source_file=legacy_file, passenger_count=2, airport_fee=1.5)]
    assert_rows_equal(
        result.trips, [*expected, trip(source_file=legacy_file), current_row]
    )
    assert {
        (change.column, change.change, change.found) for change in result.changes
    } == {
        ("cbd_congestion_fee", "missing", None),
        ("airport_fee", "respelled", "Airport_fee"),
        ("pulocationid", "respelled", "PULocationID"),
        ("pulocationid", "converted", "int"),
        ("passenger_count", "converted", "double"),
    }
    assert all(change.example.endswith(legacy_file) for change in result.changes)


@pytest.fixture
def mounted(tmp_path, configure) -> str:
    """Mount tmp_path at a ViewFS URI that is only accessible through Hadoop file systems."""
    mount_table_id = uuid.uuid4().hex
    configure(f"fs.viewfs.mounttable.m{mount_table_id}.link./data", tmp_path.as_uri())
    return f"viewfs://m{mount_table_id}/data"


@pytest.mark.parametrize("parallel_from", [1, 1000])
def test_viewfs_load_job_count_is_bounded_as_file_count_grows(
    spark, tmp_path, mounted, monkeypatch, parallel_from
):
    monkeypatch.setattr(
        "tripmill.sources.trip_files.PARALLEL_FOOTERS_FROM", parallel_from
    )
    sc, job_counts = spark.sparkContext, []
    for file_count in (3, 70):
        for index in range(file_count):
            write_parquet_file(tmp_path / f"{index}.parquet", [trip()])
        sc.setJobGroup(f"{mounted}/{file_count}", "")
        result = load_trip_files(spark, mounted)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{mounted}/{file_count}"))
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert result.trips.count() == result.file_count == file_count
    assert max(job_counts) <= 2


@pytest.mark.parametrize("in_tasks", [True, False])
def test_viewfs_listing_returns_mount_paths(
    spark, tmp_path, mounted, monkeypatch, in_tasks
):
    monkeypatch.setattr("tripmill.sources.listing.can_reach", lambda _: in_tasks)
    (tmp_path / "t").mkdir()
    for name, content in (("t/_SUCCESS", ""), ("é 5%.parquet", "abc")):
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (86_400, 86_400))
    mtime = datetime(1970, 1, 2)
    expected = [("/data/t/_SUCCESS", 0, mtime), ("/data/é 5%.parquet", 3, mtime)]
    assert_rows_equal(list_folder(spark, mounted), expected)


def test_load_fails_if_any_file_is_missing_a_required_column(spark, tmp_path):
    write_parquet_file(tmp_path / "a.parquet", [trip()])
    pq.write_table(
        make_arrow_table([trip()]).drop_columns("total_amount"), tmp_path / "b.parquet"
    )
    with pytest.raises(TripSchemaError, match=r"total_amount is missing.*b\.parquet"):
        read_trips(spark, str(tmp_path))


def test_incompatible_type_fails_only_for_required_columns(spark, tmp_path):
    table = replace_column(make_arrow_table([trip()]), "fare_amount", pa.array(["ten"]))
    pq.write_table(table, tmp_path / "a.parquet")
    with pytest.raises(TripSchemaError, match=r"fare_amount is unusable \(string\)"):
        read_trips(spark, str(tmp_path))
    assert_rows_equal(
        read_trips(spark, str(tmp_path), needed=["pulocationid"]), [trip(fare=None)]
    )


def test_integer_cast_raises_instead_of_truncating(spark, tmp_path):
    table = replace_column(
        make_arrow_table([trip()]), "passenger_count", pa.array([1.5])
    )
    pq.write_table(table, tmp_path / "a.parquet")
    with pytest.raises(
        PySparkException, match="passenger_count holds the fraction 1.5"
    ):
        read_trips(spark, str(tmp_path)).collect()


def test_utc_timestamps_are_converted_to_session_time_zone(spark, tmp_path):
    utc_timestamps = pa.array([datetime(2025, 2, 1, 3, tzinfo=timezone.utc)])
    table = replace_column(
        make_arrow_table([trip()]), "tpep_pickup_datetime", utc_timestamps
    )
    pq.write_table(table, tmp_path / "a.parquet")
    assert_rows_equal(read_trips(spark, str(tmp_path)), [trip("2025-01-31 22:00")])


def test_folder_without_trip_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_trips(spark, str(tmp_path))


def test_csv_lookup_columns_are_resolved_by_name(spark, tmp_path):
    lookup_path = tmp_path / "zones.csv"
    lookup_path.write_text(
        'Zone,LOCATIONID,Borough\n"The ""Old"", Quay",7,N/A\nC:\\,8,\n'
    )
    expected = [(7, "N/A", 'The "Old", Quay', None), (8, None, "C:\\", None)]
    assert_rows_equal(read_zones(spark, str(lookup_path)), expected)

    lookup_path.write_text("LocationID,Zone\n1,Alpha\n")
    with pytest.raises(ValueError, match="borough"):
        read_zones(spark, str(lookup_path))


def test_malformed_lookup_lines_are_quarantined_with_raw_text(spark, tmp_path):
    release_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("new.csv", "zones", "bad")
    )
    # Line 4 is a synthetic malformed record.
    csv_text = 'LocationID,a,b,c\n1,North,"A, ""B""",\n\n2,"South,Beta,Ring\n'
    (tmp_path / "new.csv").write_text(csv_text)
    load_lookup(read_zone_lines(spark, release_path), table_path, quarantine_path)

    assert_rows_equal(read_zones(spark, table_path), [(1, "North", 'A, "B"', None)])
    assert_rows_equal(spark.read.parquet(quarantine_path), [(4, '2,"South,Beta,Ring')])


def test_apply_release_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "zones")
    overwrite_table(make_zones_df(spark), table_path)
    release_lines = [
        "1,North,Renamed,Core",
        "2,too few",
        "9,West,New,Ring",
        "4,East,Gamma,Outer",
    ]
    lines_df = create_local_dataframe(
        spark, enumerate(release_lines), schemas.TEXT_LINES
    )

    first_result = apply_release(lines_df, table_path).collect()
    changes = {row.locationid: row.change for row in first_result}
    assert changes == {
        1: "updated",
        2: "kept",
        3: "kept",
        4: "unchanged",
        9: "inserted",
    }
    assert_rows_equal(
        apply_release(lines_df, table_path).drop("change"),
        [row[:-1] for row in first_result],
    )


def test_run_log_round_trip_preserves_values(spark, tmp_path):
    notes = ['say "hi", twice\nand again', "D:\\runs\\", " padded "]
    for index, note in enumerate(notes):
        append_run(spark, str(tmp_path), "join", "auto ", index + 0.25, index, note)
    expected = [
        ("join", "auto ", index + 0.25, index, note) for index, note in enumerate(notes)
    ]
    assert_rows_equal(read_run_log(spark, str(tmp_path)).drop("run_ts_utc"), expected)


def test_csv_run_log_is_summarized_in_utc_order(spark, tmp_path):
    log_path = tmp_path / "runs.csv"
    log_path.write_bytes(
        b"run_ts_utc,experiment,variant,elapsed_sec,output_files,notes\r\n"
        b'2025-03-09T02:30:00.000001+00:00,job,a,2.000,1,"two\nlines, ""quoted"""\r\n'
        b"2025-03-09T02:31:00,job,a,4.000,1,\r\n"
        b"2025-03-09T03:00:00+01:00,job,a,9.000,1,earliest\r\n"
        b"2025-03-09T05:00:00Z,job,a\r\n"
        b"2025-03-09T06:0"
    )
    runs_df = read_run_log(spark, str(log_path))
    times = sorted(row.run_ts_utc.time().isoformat() for row in runs_df.collect())
    assert times == ["02:00:00", "02:30:00.000001", "02:31:00", "05:00:00"]
    assert_rows_equal(
        run_statistics.summarize_runs(runs_df),
        [("job", "a", 3, 9.0, 3.0, 2.0, 4.0, True)],
    )


def test_local_listing_includes_empty_and_hidden_files(spark, tmp_path):
    sizes = {
        "t/a.parquet": 3,
        "t/empty.parquet": 0,
        "t/_SUCCESS": 0,
        "t/.a.parquet.crc": 1,
        "t/_temporary/0/b.parquet": 5,
        "é 100%/x.parquet/c.PARQUET": 7,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
        os.utime(tmp_path / name, (86_400, 86_400))

    listing_df = list_folder(spark, str(tmp_path))
    mtime = datetime(1970, 1, 2)
    assert_rows_equal(
        listing_df,
        [(f"{tmp_path}/{name}", size, mtime) for name, size in sizes.items()],
    )
    assert_rows_equal(
        storage_reports.file_layout(listing_df),
        [
            (f"{tmp_path}/t", 2, 3, 0, 3, 1.5),
            (f"{tmp_path}/t/_temporary/0", 1, 5, 5, 5, 5.0),
        ],
    )
