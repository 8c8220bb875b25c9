"""Tests for the models, using closed-form reference solutions and holdout accuracy."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import to_date, when

from tests.builders import (
    NAN,
    make_event_lines_df,
    make_task_end_event,
    trip,
    make_trips_df,
)
from tests.comparison import assert_rows_equal, query_duckdb
from tripmill.functions.numbers import MEBIBYTE
from tripmill.models.demand import forecast_demand
from tripmill.models.fares import predict_fares
from tripmill.models.flow_rank import ConvergenceError, flow_rank
from tripmill.models.task_time import task_time_model
from tripmill.queries import predictions
from tripmill.queries.sql_parts import CLEAN_TRIPS_CTE, EVENTS_CTE
from tripmill.sources.tables import read_input_table

DECEMBER = date(2025, 12, 1)


def reference_pagerank(routes: list[tuple]) -> list[tuple]:
    """Compute PageRank from (pickup, drop-off, trip count) rows by solving the linear system."""
    ids = sorted({location for route in routes for location in route[:2]})
    flows = np.zeros((len(ids), len(ids)))
    for pickup, dropoff, trip_count in routes:
        flows[ids.index(pickup), ids.index(dropoff)] += trip_count
    weights = np.where(flows.any(axis=1, keepdims=True), flows, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T, np.full(len(ids), 0.15)
    ) / len(ids)
    trip_totals = (
        flows.sum(axis=1).astype(int).tolist(),
        flows.sum(axis=0).astype(int).tolist(),
    )
    return list(zip(ids, *trip_totals, scores.tolist()))


def test_flow_rank_matches_reference_pagerank(spark, any_dir):
    routes_sql = f"""WITH {CLEAN_TRIPS_CTE} SELECT pulocationid, dolocationid, count(*) FROM clean
                 WHERE dolocationid IS NOT NULL GROUP BY ALL"""
    expected = reference_pagerank(query_duckdb(any_dir, routes_sql))
    assert_rows_equal(predictions.location_flow_rank(spark, any_dir), expected)


def test_flow_rank_converges_or_raises_on_cycles_sinks_and_disconnected_components(
    spark,
):
    routes = [(1, 2, 1), (2, 1, 1), (3, 1, 2), (3, 4, 1), (5, 5, 1), (6, 7, 1)]
    rows = [
        trip(location=src, dolocationid=dst) for src, dst, n in routes for _ in range(n)
    ]
    assert_rows_equal(flow_rank(make_trips_df(spark, rows)), reference_pagerank(routes))
    with pytest.raises(ConvergenceError):
        flow_rank(make_trips_df(spark, rows), max_steps=2)


def test_task_time_model_matches_least_squares_fit(spark, any_dir):
    tasks = query_duckdb(
        any_dir,
        f"""WITH {EVENTS_CTE} SELECT {MEBIBYTE}, input, shuffle_read, shuffle_write, disk_spill, ms
            FROM stage_tasks WHERE success AND ms IS NOT NULL""",
    )
    samples = np.array(tasks, float).reshape(-1, 6)
    coefficients = (
        np.linalg.lstsq(samples[:, :5] / MEBIBYTE, samples[:, 5])[0].tolist()
        if tasks
        else []
    )
    terms = [
        "intercept",
        "input_mib",
        "shuffle_read_mib",
        "shuffle_write_mib",
        "spill_mib",
    ]
    expected = [
        (term, coefficient, len(tasks))
        for term, coefficient in zip(terms, coefficients)
    ]
    assert_rows_equal(predictions.task_time_model(spark, any_dir), expected)


def test_task_time_model_handles_zero_constant_and_collinear_features(spark):
    tasks = [
        make_task_end_event(
            finish=7 + 6 * size,
            read=size * MEBIBYTE,
            local=size * MEBIBYTE,
            written=12345,
        )
        for size in range(9)
    ]
    coefficients = dict(
        task_time_model(make_event_lines_df(spark, app=tasks)).drop("tasks").collect()
    )
    assert coefficients["spill_mib"] == coefficients["shuffle_write_mib"] == 0
    assert coefficients["intercept"] == pytest.approx(7)
    assert coefficients["input_mib"] + coefficients[
        "shuffle_read_mib"
    ] == pytest.approx(6)


def test_demand_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, any_dir
):
    daily_sql = f"WITH {CLEAN_TRIPS_CTE} SELECT pulocationid, trip_date, count(*) FROM clean GROUP BY ALL"
    counts = Counter(
        {
            (location, day): trips
            for location, day, trips in query_duckdb(any_dir, daily_sql)
        }
    )
    train_dates = [date(2025, 1, 1) + timedelta(offset) for offset in range(334)]
    train_locations = {location for location, day in counts if day in train_dates}
    holdout_dates = [DECEMBER + timedelta(offset) for offset in range(31)]
    forecast = predictions.location_demand_forecast(spark, any_dir).collect()

    expected = [
        (location, day, counts[location, day])
        for location in train_locations
        for day in holdout_dates
    ]
    assert_rows_equal([row[:3] for row in forecast], expected)
    model_error = baseline_error = 0
    for location, day, actual, predicted in forecast:
        weekday_counts = [
            counts[location, d] for d in train_dates if d.weekday() == day.weekday()
        ]
        assert 0 <= predicted < float("inf")
        model_error += (predicted - actual) ** 2
        baseline_error += (np.mean(weekday_counts) - actual) ** 2
    assert model_error <= 1.1 * baseline_error


def test_demand_forecast_learns_weekly_pattern_from_training_window_only(spark):
    mondays = [datetime(2025, 1, 6) + timedelta(weeks=week) for week in range(4)]
    train_rows = [trip(day, 1) for day in mondays * 5] + [
        trip(day + timedelta(3), 2) for day in mondays
    ]
    out_of_window_rows = [
        trip("2025-02-04", 1),
        trip("2025-01-05", 1),
        trip("2025-02-04", 3),
    ] * 9

    def predict(rows):
        dates = date(2025, 1, 6), date(2025, 2, 2), date(2025, 2, 9)
        forecast_df = forecast_demand(make_trips_df(spark, rows), *dates)
        return sorted(forecast_df.drop("actual_trips").collect())

    assert predict(train_rows) == predict(out_of_window_rows + train_rows)
    assert [row.predicted_trips for row in predict(train_rows)[:7]] == [
        5,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir"])
def test_fare_model_outperforms_distance_regression_on_holdout(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_trips = query_duckdb(
        data_dir,
        f"""WITH {CLEAN_TRIPS_CTE} SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance,
            fare_amount FROM clean WHERE trip_distance <= 100""",
    )

    def extract_valid_samples(rows):
        return np.array(
            [row[3:] for row in rows if row[4] is not None and 0 < row[4] <= 1000]
        ).T

    scored = predictions.expected_fare_model(spark, data_dir).collect()
    assert_rows_equal(
        [row[:5] for row in scored],
        [row for row in valid_trips if row[0].date() >= DECEMBER],
    )
    assert np.isfinite([row.predicted_fare for row in scored]).all()
    baseline_fit = np.polyfit(
        *extract_valid_samples(row for row in valid_trips if row[0].date() < DECEMBER),
        1,
    )
    distance, fare, predicted = extract_valid_samples(scored)
    assert (
        abs(predicted - fare).mean()
        < abs(np.polyval(baseline_fit, distance) - fare).mean()
    )


def test_fare_model_has_no_target_leakage(spark, tiny_dir):
    trips_df = read_input_table(spark, tiny_dir, "trips")
    is_training = to_date("tpep_pickup_datetime") < DECEMBER
    masked_df = trips_df.withColumn(
        "fare_amount", when(is_training, trips_df.fare_amount).otherwise(5.0)
    )
    assert_rows_equal(
        *(
            predict_fares(df, DECEMBER).drop("fare_amount")
            for df in (trips_df, masked_df)
        )
    )


def test_fare_model_handles_unseen_trips_constant_distances_and_empty_training_set(
    spark,
):
    train_rows = [
        trip(distance=0.1, fare=fare, dolocationid=2)
        for fare in (8.0, 12.0, NAN, 1001.0)
    ]
    holdout_rows = [
        trip("2025-12-01", 77, 100.0, None),
        trip("2031-01-01 23:00", 1, 0.01, dolocationid=2),
    ]

    def predict(rows):
        return predict_fares(make_trips_df(spark, rows), DECEMBER).select(
            "predicted_fare"
        )

    assert_rows_equal(predict(train_rows + holdout_rows), [(10.0,), (10.0,)])
    assert_rows_equal(predict(holdout_rows), [(None,), (None,)])
