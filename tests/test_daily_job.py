"""Tests for the daily job and the experiments against hand-computed results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.builders import (
    NAN,
    ZONES,
    parquet_files,
    trip,
    make_trips_df,
    write_parquet_file,
    write_tables,
    make_zones_df,
)
from tests.comparison import assert_rows_equal
from tripmill.jobs import daily, experiments
from tripmill.operators import performance, profiling, quality, skew
from tripmill.operators.cleaning import clean_trips, get_rejected_trips
from tripmill.operators.columns import column_profile
from tripmill.plans.joins import BroadcastTooLarge
from tripmill.sources.run_log import read_run_log
from tripmill.sources.trip_files import read_trips

JAN_31 = date(2025, 1, 31)
FEB_1 = date(2025, 2, 1)
TRIPS = [
    trip("2025-01-31 23:59:59", 1, 2.0, 10.0, 1.0, 12.0),
    trip("2025-02-01 00:00:00", 1, 4.0, 20.0, 3.0, 24.0),
    trip("2025-01-31 08:00", 2, 1.0, 5.0, None, 6.0),
    trip("2025-01-31 09:00", 3, 3.0, 7.0, 0.0, 8.0),
    trip("2025-01-31 10:00", 99, 1.0, 9.0, 2.0, 12.0),
    trip("2025-01-31 10:30", 98, 2.0, 11.0, 0.0, 13.0),
    trip(None, 1, 1.0, 1.0, 1.0, 1.0),
    trip("2025-01-31 11:00", None, 1.0, 1.0, 1.0, 1.0),
    trip("2025-01-31 11:10", 1, 0.0, 1.0, 1.0, 1.0),
    trip("2025-01-31 11:20", 1, None, 1.0, 1.0, 1.0),
    trip("2025-01-31 11:30", 1, 1.0, 1.0, 1.0, -5.0),
    trip("2025-01-31 11:40", 1, 0.5, 0.0, 0.0, 0.0),
    trip("2025-01-31 11:50", 4, NAN, 1.0, 0.0, 1.0),
]
EXPECTED_DAILY = [
    (JAN_31, None, None, 2, 25.0, 10.0, 1.0, 1.5),
    (JAN_31, "East", "Gamma", 1, 1.0, 1.0, 0.0, NAN),
    (JAN_31, "North", "Alpha", 2, 12.0, 5.0, 0.5, 1.25),
    (JAN_31, "South", "Beta", 2, 14.0, 6.0, 0.0, 2.0),
    (FEB_1, "North", "Alpha", 1, 24.0, 20.0, 3.0, 4.0),
]
EXPECTED_BOROUGHS = [
    (None, 3, 26.0),
    ("East", 1, 1.0),
    ("North", 7, 34.0),
    ("South", 2, 14.0),
]


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    write_parquet_file(tmp_path / "raw" / "january.parquet", TRIPS[:6])
    write_parquet_file(tmp_path / "raw" / "february.parquet", TRIPS[6:])
    (tmp_path / "zones.csv").write_text(
        '"LocationID","Borough","Zone","service_zone"\n'
        '1,"North","Alpha","Core"\n2,South,Beta,Ring\n3,South,Beta,Ring\n4,East,Gamma,Outer\n'
    )
    return str(tmp_path / "raw"), str(tmp_path / "zones.csv")


def test_baseline_publishes_and_logs_its_run(spark, inputs, tmp_path):
    output_dir = tmp_path / "daily"
    log_path = str(tmp_path / "runs")
    write_parquet_file(output_dir / "stale.parquet", TRIPS)
    run = daily.publish_daily(spark, *inputs, str(output_dir), run_log=log_path)

    assert_rows_equal(spark.read.parquet(str(output_dir)), EXPECTED_DAILY)
    (log_entry,) = read_run_log(spark, log_path).collect()
    assert (log_entry.experiment, log_entry.variant) == ("main_pipeline", "baseline")
    assert log_entry.output_files == len(parquet_files(output_dir))
    assert log_entry.elapsed_sec == pytest.approx(run.elapsed_sec, abs=0.001)
    age = datetime.now(timezone.utc) - log_entry.run_ts_utc.replace(tzinfo=timezone.utc)
    assert 0 <= age.total_seconds() < 600


def test_optimized_variant_writes_one_file_per_month_and_drops_stale_partitions(
    spark, configure, inputs, tmp_path
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    output_dir = tmp_path / "daily"
    write_parquet_file(output_dir / "trip_month=1999-01" / "stale.parquet", TRIPS)
    run = daily.publish_daily(spark, *inputs, str(output_dir), "optimized")

    assert_rows_equal(run.result, [(*row, f"{row[0]:%Y-%m}") for row in EXPECTED_DAILY])
    partition_dirs = sorted(path.split("/")[0] for path in parquet_files(output_dir))
    assert partition_dirs == ["trip_month=2025-01", "trip_month=2025-02"]
    assert run.output_files == 2


def test_read_monthly_totals_prunes_partitions(spark, inputs, tmp_path):
    output_dir = tmp_path / "daily"
    daily.publish_daily(spark, *inputs, str(output_dir), "optimized")
    # Add a corrupt file so that any scan of the January partition fails.
    (output_dir / "trip_month=2025-01" / "broken.parquet").write_text("not Parquet")

    february_df = daily.read_monthly_totals(
        spark, str(output_dir), "2025-02", "2025-04"
    )
    assert_rows_equal(february_df, [("2025-02", "North", "Alpha", 1, 1, 24.0, 4.0)])


def test_diff_outputs_ignores_partitioning(spark, inputs, tmp_path):
    flat_path = str(tmp_path / "flat")
    partitioned_path = str(tmp_path / "monthly")
    daily.publish_daily(spark, *inputs, flat_path)
    daily.publish_daily(spark, *inputs, partitioned_path, "optimized")
    assert daily.diff_outputs(spark, flat_path, partitioned_path).isEmpty()

    write_parquet_file(tmp_path / "raw" / "late.parquet", [trip("2025-02-01 05:00", 4)])
    daily.publish_daily(spark, *inputs, partitioned_path, "optimized")
    added_row = (FEB_1, "East", "Gamma", "added", None, 1, None, 12.0)
    assert_rows_equal(
        daily.diff_outputs(spark, flat_path, partitioned_path), [added_row]
    )


def test_diff_applies_tolerance_and_detects_nan_changes(spark):
    def make_daily_df(*totals):
        rows = [
            trip(f"2025-01-0{day}", total=total) for day, total in enumerate(totals, 1)
        ]
        return performance.daily_zone_performance(
            make_trips_df(spark, rows), make_zones_df(spark)
        )

    old_df = make_daily_df(1.0, 1.0, NAN, NAN, 1.0)
    new_df = make_daily_df(1.004, 1.006, NAN, 1.0)
    diff_df = quality.daily_table_diff(old_df, new_df)
    changes_by_day = {row.trip_date.day: row.change for row in diff_df.collect()}
    assert changes_by_day == {2: "changed", 4: "changed", 5: "removed"}


@pytest.mark.parametrize("output", ["", "raw", "raw/daily", "zones.csv"])
def test_rejects_output_path_overlapping_input(spark, inputs, tmp_path, output):
    with pytest.raises(ValueError, match="overlaps"):
        daily.publish_daily(spark, *inputs, str(tmp_path / output))
    assert len(parquet_files(tmp_path / "raw")) == 2


def test_cleaning_splits_valid_and_rejected_trips_and_is_idempotent(spark):
    trips_df = make_trips_df(spark, TRIPS)
    clean_df = clean_trips(trips_df)
    assert clean_df.count() == 8
    assert_rows_equal(clean_trips(clean_df), clean_df)
    expected_counts = [
        ("no_pickup_time", 1),
        ("no_location", 1),
        ("bad_distance", 2),
        ("bad_total", 1),
    ]
    assert_rows_equal(
        get_rejected_trips(trips_df).groupBy("outcome").count(), expected_counts
    )


def test_keeps_nan_rows_when_parquet_statistics_show_only_rejected_values(
    spark, tmp_path
):
    write_parquet_file(tmp_path / "a.parquet", [trip(distance=0.0), trip(distance=NAN)])
    write_parquet_file(tmp_path / "b.parquet", [trip(total=-1.0), trip(total=NAN)])
    trips_df = read_trips(spark, str(tmp_path))
    assert (clean_trips(trips_df).count(), get_rejected_trips(trips_df).count()) == (
        2,
        2,
    )


def test_date_location_revenue_uses_raw_trips(spark):
    run = experiments.shuffle_experiment(make_trips_df(spark, TRIPS))
    jan_31_rows = [(None, 1, 1.0), (1, 5, 9.0), (2, 1, 6.0), (3, 1, 8.0), (4, 1, 1.0)]
    jan_31_rows += [(98, 1, 13.0), (99, 1, 12.0)]
    expected = [
        (None, 1, 1, 1.0),
        (FEB_1, 1, 1, 24.0),
        *((JAN_31, *row) for row in jan_31_rows),
    ]
    assert_rows_equal(run.result, expected)


@pytest.mark.parametrize(
    ("variant", "join_type"),
    [
        ("auto", "BroadcastHashJoin"),
        ("shuffle", "SortMergeJoin"),
        ("broadcast", "BroadcastHashJoin"),
    ],
)
def test_join_variants_return_same_rows_and_report_join_type(spark, variant, join_type):
    original_conf = dict(spark.conf.getAll)
    input_dfs = make_trips_df(spark, TRIPS), make_zones_df(spark)
    run = experiments.join_experiment(*input_dfs, variant)
    assert_rows_equal(run.result, EXPECTED_BOROUGHS)
    assert run.facts["join_type"] == join_type
    assert run.elapsed_sec > 0
    assert dict(spark.conf.getAll) == original_conf


def test_empty_lookup_keeps_all_trips_with_null_borough(spark):
    input_dfs = make_trips_df(spark, [trip(), trip()]), make_zones_df(spark, [])
    for variant in ("shuffle", "broadcast"):
        assert_rows_equal(
            experiments.join_experiment(*input_dfs, variant).result, [(None, 2, 24.0)]
        )


@pytest.mark.parametrize("treatment", experiments.SKEW_STRATEGIES)
def test_skew_strategies_preserve_revenue(spark, treatment):
    run = experiments.skew_join_experiment(
        make_trips_df(spark, TRIPS), make_zones_df(spark), treatment
    )
    assert_rows_equal(run.result.drop("zone"), EXPECTED_BOROUGHS)
    assert run.facts["join_type"].startswith("SortMergeJoin")


def test_oversized_broadcast_raises_in_experiment_and_logs_fallback_in_job(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("tripmill.plans.joins.BROADCAST_LIMIT_BYTES", 100)
    with pytest.raises(BroadcastTooLarge):
        experiments.join_experiment(
            make_trips_df(spark, TRIPS), make_zones_df(spark), "broadcast"
        )

    data_dir = write_tables(tmp_path, trips=TRIPS, zones=ZONES)
    paths = (
        f"{data_dir}/{name}" for name in ("trips.parquet", "zones.parquet", "daily")
    )
    run = daily.publish_daily(spark, *paths, "optimized")
    assert "SortMergeJoin" in run.plan and "too large to broadcast" in run.notes


def test_rejects_unknown_variants(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="nested"):
        experiments.join_experiment(
            make_trips_df(spark, TRIPS), make_zones_df(spark), "nested"
        )
    with pytest.raises(ValueError, match="fastest"):
        daily.publish_daily(spark, *inputs, str(tmp_path / "daily"), "fastest")
    with pytest.raises(ValueError, match="sampled"):
        experiments.skew_join_experiment(
            make_trips_df(spark, TRIPS), make_zones_df(spark), "sampled"
        )
    with pytest.raises(ValueError, match="shrink"):
        experiments.resize_experiment(make_trips_df(spark, TRIPS), "shrink")


def test_null_key_is_excluded_from_skew_report_but_counted_in_profile(spark):
    trips_df = make_trips_df(spark, TRIPS)
    assert_rows_equal(skew.skew_report(trips_df), [(7, 2.0, 1, 3.5)])
    assert [row.pulocationid for row in skew.top_keys(trips_df, count=3).collect()] == [
        1,
        2,
        3,
    ]
    assert_rows_equal(
        profiling.get_top_pickup_locations(trips_df, 3),
        [(1, 1, 7), (2, None, 1), (3, 2, 1)],
    )


def test_profile_counts_distinct_timestamps_at_microsecond_precision(spark):
    start_times = [
        datetime(1969, 12, 31, 23, 59),
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9, 3),
    ]
    timestamps = [
        start + timedelta(seconds=second, microseconds=microsecond)
        for start in start_times
        for second in range(130)
        for microsecond in (0, 1)
    ]
    trips_df = make_trips_df(spark, map(trip, [*timestamps, *timestamps[::7], None]))
    profile_df = column_profile(trips_df.select("tpep_pickup_datetime"))
    assert_rows_equal(
        profile_df.select("null_rows", "distinct_values"), [(1, len(timestamps))]
    )


def test_skew_ratio_rounds_half_up(spark):
    trips_df = make_trips_df(spark, [trip(location=1)] * 201 + [trip(location=2)] * 199)
    assert skew.skew_report(trips_df).first().max_to_avg_ratio == 1.01


def test_smoke_test_counts_every_generated_row(spark):
    run = experiments.run_smoke_test(spark, rows=1003)
    assert_rows_equal(
        run.result, [(bucket, 101 if bucket < 3 else 100) for bucket in range(10)]
    )
