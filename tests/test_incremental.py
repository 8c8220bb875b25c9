"""Tests that incremental loads always produce the same table as a full rebuild."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NAN,
    ZONES,
    make_arrow_table,
    parquet_files,
    trip,
    make_trips_df,
    make_zones_df,
)
from tests.comparison import assert_rows_equal
from tests.interruptions import (
    SimulatedCrash,
    stop_before_marker,
    stop_while_overwriting,
)
from tripmill.jobs.incremental import DailyStore
from tripmill.operators.performance import daily_zone_performance, with_month
from tripmill.operators.storage_reports import unfinished_outputs
from tripmill.sources.listing import list_folder
from tripmill.sources.trip_files import read_trips

JANUARY_TRIPS = [
    trip("2025-01-05", fare=10.0, source_file="jan"),
    trip("2025-01-05", fare=None, source_file="jan"),
    trip("2009-12-31", source_file="jan"),
]
FEBRUARY_TRIPS = [
    trip("2025-02-05", source_file="feb"),
    trip("2025-01-05", distance=NAN, fare=40.0, source_file="feb"),
    trip("2031-07-01", source_file="feb"),
]
REISSUED_FEBRUARY_TRIPS = [trip("2025-02-06", 2, source_file="feb")]


@pytest.fixture
def store(spark, tmp_path) -> DailyStore:
    return DailyStore(spark, str(tmp_path / "store"))


def load(store: DailyStore, rows: list[tuple]) -> list[str]:
    return store.load_new(make_trips_df(store.spark, rows), make_zones_df(store.spark))


def reissue(store: DailyStore, rows: list[tuple]) -> list[str]:
    return store.replace_files(
        make_trips_df(store.spark, rows), make_zones_df(store.spark)
    )


def assert_matches_full_rebuild(
    store: DailyStore, rows: list[tuple], zones: list[tuple] = ZONES
) -> None:
    rebuilt_df = daily_zone_performance(
        make_trips_df(store.spark, rows), make_zones_df(store.spark, zones)
    )
    assert_rows_equal(store.spark.read.parquet(store.table), with_month(rebuilt_df))


def test_merges_late_arriving_trips_without_rewriting_other_partitions(store):
    assert load(store, JANUARY_TRIPS) == ["2009-12", "2025-01"]
    unaffected_files = parquet_files(f"{store.table}/trip_month=2009-12")

    assert load(store, JANUARY_TRIPS + FEBRUARY_TRIPS) == [
        "2025-01",
        "2025-02",
        "2031-07",
    ]
    assert parquet_files(f"{store.table}/trip_month=2009-12") == unaffected_files
    assert_matches_full_rebuild(store, JANUARY_TRIPS + FEBRUARY_TRIPS)


def test_loaded_files_are_skipped_even_without_clean_trips(store):
    rejected_trips = [trip(total=-1.0, source_file="refunds")]
    load(store, JANUARY_TRIPS + rejected_trips)
    files_before = parquet_files(store.root)

    assert load(store, JANUARY_TRIPS + rejected_trips) == []
    assert parquet_files(store.root) == files_before
    assert_rows_equal(store.loaded_files(), [("jan",), ("refunds",)])


def test_loaded_files_are_not_rescanned(spark, store, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    pq.write_table(
        make_arrow_table(JANUARY_TRIPS).drop_columns("source_file"),
        raw_dir / "jan.parquet",
    )
    store.load_new(read_trips(spark, str(raw_dir)), make_zones_df(spark))
    pq.write_table(
        make_arrow_table(FEBRUARY_TRIPS).drop_columns("source_file"),
        raw_dir / "feb.parquet",
    )
    all_trips_df = read_trips(spark, str(raw_dir))
    # Corrupt the already loaded file so that any scan of it fails.
    (raw_dir / "jan.parquet").write_text("not Parquet")

    store.load_new(all_trips_df, make_zones_df(spark))
    assert_matches_full_rebuild(store, JANUARY_TRIPS + FEBRUARY_TRIPS)


def test_lookup_update_splits_and_merges_zones_in_all_partitions(store):
    same_zone_trips = [
        trip(location=2, source_file="old"),
        trip(location=3, source_file="old"),
    ]
    load(store, JANUARY_TRIPS + FEBRUARY_TRIPS + same_zone_trips)
    reissue(store, REISSUED_FEBRUARY_TRIPS)
    updated_zones = [
        (1, "West", "Joined", None),
        (2, "West", "Joined", None),
        (3, "South", "Beta", None),
    ]

    store.rename_zones(make_zones_df(store.spark, updated_zones))
    assert_matches_full_rebuild(
        store, JANUARY_TRIPS + REISSUED_FEBRUARY_TRIPS + same_zone_trips, updated_zones
    )


def test_reissued_file_replaces_all_rows_from_previous_version(store):
    load(store, JANUARY_TRIPS + FEBRUARY_TRIPS)
    assert reissue(store, REISSUED_FEBRUARY_TRIPS) == ["2025-01", "2025-02", "2031-07"]
    assert_matches_full_rebuild(store, JANUARY_TRIPS + REISSUED_FEBRUARY_TRIPS)
    assert not Path(store.table, "trip_month=2031-07").exists()

    assert reissue(store, REISSUED_FEBRUARY_TRIPS) == ["2025-02"]
    assert_matches_full_rebuild(store, JANUARY_TRIPS + REISSUED_FEBRUARY_TRIPS)


def test_reissued_file_without_clean_trips_replaces_previous_version(store):
    load(store, JANUARY_TRIPS + FEBRUARY_TRIPS)
    reissue(store, [trip(None, source_file="feb")])
    assert_matches_full_rebuild(store, JANUARY_TRIPS)


CRASH_POINTS = {
    "before it is recorded": partial(stop_before_marker, "_RECORDED"),
    "while it is published": partial(
        stop_while_overwriting, "tripmill.jobs.incremental"
    ),
    "before it is marked as published": partial(stop_before_marker, "_PUBLISHED"),
}


@pytest.mark.parametrize("moment", CRASH_POINTS)
def test_interrupted_load_can_be_rerun(store, moment):
    load(store, JANUARY_TRIPS)
    with CRASH_POINTS[moment](), pytest.raises(SimulatedCrash):
        load(store, JANUARY_TRIPS + FEBRUARY_TRIPS)
    load(store, JANUARY_TRIPS + FEBRUARY_TRIPS)
    assert_matches_full_rebuild(store, JANUARY_TRIPS + FEBRUARY_TRIPS)


@pytest.mark.parametrize("moment", CRASH_POINTS)
def test_reissued_file_supersedes_interrupted_load(store, moment):
    load(store, JANUARY_TRIPS)
    with CRASH_POINTS[moment](), pytest.raises(SimulatedCrash):
        reissue(store, FEBRUARY_TRIPS)
    reissue(store, REISSUED_FEBRUARY_TRIPS)
    assert_matches_full_rebuild(store, JANUARY_TRIPS + REISSUED_FEBRUARY_TRIPS)


def test_successful_load_leaves_no_unfinished_outputs(spark, store, tmp_path):
    load(store, JANUARY_TRIPS)
    assert_rows_equal(unfinished_outputs(list_folder(spark, str(tmp_path))), [])
