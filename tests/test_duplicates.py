"""Tests that duplicate detection is exact and compares full rows only for candidates. All trips are synthetic."""

import json

import pytest

from tests.builders import NAN, trip, make_trips_df, write_tables
from tests.comparison import assert_rows_equal
from tripmill.operators.quality import duplicate_trips
from tripmill.sources.event_capture import captured_events
from tripmill.sources.tables import read_input_table


@pytest.fixture(autouse=True, params=["broadcast", "shuffled"])
def either_plan(request: pytest.FixtureRequest) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


def test_unique_trips_do_not_trigger_aggregation_sort_fallback(spark, tmp_path):
    rows = [trip(location=location_id) for location_id in range(5000)]
    trips_df = read_input_table(
        spark, write_tables(tmp_path, trips=rows + rows[:3]), "trips"
    )
    with captured_events(spark, str(tmp_path), "log"):
        duplicates = duplicate_trips(trips_df).collect()
    assert sorted((row.pulocationid, row.copies) for row in duplicates) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
    events = map(json.loads, (tmp_path / "log").read_text().splitlines())
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    metrics = [metric for task in tasks for metric in task["Accumulables"]]
    sort_fallbacks = [
        int(metric["Update"]) for metric in metrics if "sort fallback" in metric["Name"]
    ]
    assert metrics and sum(sort_fallbacks) == 0


def test_matches_nulls_nans_and_signed_zeros_but_not_hash_collisions(spark):
    null_fields = [None] * 5
    rows = [
        *(
            trip(*null_fields, total=None, source_file=name)
            for name in ("b", "a", "b", None)
        ),
        *(
            trip(*null_fields, total=total, source_file="")
            for total in (NAN, -NAN, 0.0, -0.0)
        ),
        *[trip(*null_fields, total=1.0, source_file=None)] * 2,
        *(trip(store_and_fwd_flag=flag) for flag in (None, "", "n", "N", "N ")),
        *(trip(location=location_id) for location_id in range(100, 112)),
        # Hashing skips nulls, so these rows collide.
        *(trip(*null_fields, total=2.0, source_file="c", extra=5.0) for _ in range(2)),
        trip(*null_fields, total=2.0, source_file="a", mta_tax=5.0),
    ]
    groups = [(None, 4, 2, "a"), (NAN, 2, 1, ""), (0.0, 2, 1, ""), (1.0, 2, 0, None)]
    expected = [
        (None, None, None, None, *group) for group in [*groups, (2.0, 2, 1, "c")]
    ]
    assert_rows_equal(duplicate_trips(make_trips_df(spark, rows)), expected)


@pytest.mark.parametrize("rows", [[], [trip(), trip(total=-12.0)]])
def test_returns_no_rows_without_duplicates(spark, rows):
    assert_rows_equal(duplicate_trips(make_trips_df(spark, rows)), [])
