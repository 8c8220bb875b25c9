"""Tests that approximate and partition-dependent reports stay within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.builders import trip, make_trips_df
from tests.comparison import assert_rows_equal, query_duckdb
from tripmill.operators.profiling import QUANTILE_MEASURES, monthly_quantiles
from tripmill.queries.data_quality import approx_trip_quantiles
from tripmill.queries.sql_parts import CLEAN_TRIPS_CTE


def test_quantiles_are_observed_values_within_rank_error_bound(spark, any_dir):
    reference_rows = query_duckdb(
        any_dir,
        f"""WITH {CLEAN_TRIPS_CTE}
            SELECT trip_month, measure, list(value ORDER BY value)
            FROM clean UNPIVOT (value FOR measure IN ({", ".join(QUANTILE_MEASURES)}))
            WHERE isfinite(value) GROUP BY ALL""",
    )
    sorted_values = {
        (month, measure): values for month, measure, values in reference_rows
    }
    quantiles = sorted(approx_trip_quantiles(spark, any_dir).collect())

    percentiles = (1, 25, 50, 75, 99)
    expected = [
        (*key, percent, len(sorted_values[key]))
        for key in sorted_values
        for percent in percentiles
    ]
    assert_rows_equal([row[:4] for row in quantiles], expected)
    for row in quantiles:
        min_rank = bisect_left(sorted_values[row[:2]], row.value) + 1
        max_rank = bisect_right(sorted_values[row[:2]], row.value)
        target_rank = row.n * row.percent / 100
        tolerance = 1 + row.n / 1000
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
    assert all(
        low.value <= high.value
        for low, high in pairwise(quantiles)
        if low[:2] == high[:2]
    )


def test_quantile_error_bound_holds_when_input_exceeds_sketch_size(spark):
    row_count = 400_000
    totals_col = explode(sequence(lit(1), lit(row_count)).cast("array<double>"))
    trips_df = (
        make_trips_df(spark, [trip()])
        .withColumn("total_amount", totals_col)
        .repartition(3)
    )
    quantiles = monthly_quantiles(trips_df, ["total_amount"]).collect()
    assert len(quantiles) == 5 and {row.n for row in quantiles} == {row_count}
    assert all(
        abs(row.value - row_count * row.percent / 100) <= row_count / 1000
        for row in quantiles
    )
