"""Compare query results with their DuckDB reference SQL, where one is defined."""

import sys

import pytest

from tests.comparison import assert_matches_sql
from tripmill.queries import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
SIZE_DEPENDENT_QUERIES = [
    "benchmark_evidence",
    "benchmark_stability",
    "benchmark_summary",
    "compaction_plan",
    "curated_output_diff",
    "daily_zone_performance_monthly",
    "duplicate_trips",
    "enrich_trips",
    "incremental_month_load",
    "input_delivery_diff",
    "input_scaling_report",
    "location_total_percentiles",
    "optimization_claim_check",
    "run_input_audit",
    "run_regressions",
    "run_resource_audit",
    "scheduler_overhead",
    "shuffle_partition_skew",
    "skew_safe_zone_revenue",
    "stage_metrics",
    "straggler_tasks",
    "trip_rank_in_location",
]
CALENDAR_DEPENDENT_QUERIES = [
    "benchmark_evidence",
    "clean_trips",
    "late_trip_report",
    "month_scan_cost",
    "revenue_subtotals",
    "trip_column_profile",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, any_dir, name):
    assert_matches_sql(QUERIES[name](spark, any_dir), any_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
@pytest.mark.usefixtures("as_if_huge")
def test_large_input_plan_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", CALENDAR_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_in_time_zone_with_skipped_day(
    spark, configure, awkward_dir, name
):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
    )
