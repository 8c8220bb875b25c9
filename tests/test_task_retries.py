"""Retrying a task that fails midway (e.g. on executor loss) must not drop or duplicate rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal
from tripmill.jobs.event_ingest import ingest_events
from tripmill.jobs.incremental import DailyStore
from tripmill.jobs.layouts import write_by_month
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.zones import attach_zones, name_pickups
from tripmill.plans.lineage import store
from tripmill.queries.event_logs import INGEST_EVENT_LOGS_SQL
from tripmill.queries.publishing import DAILY_ZONE_PERFORMANCE_MONTHLY_SQL
from tripmill.sources.tables import read_input_table


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows via tasks that fail on the first attempt and reorder rows on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("lost")
            yield batch[::-1]

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def trips(spark, awkward_dir) -> DataFrame:
    return read_input_table(spark, awkward_dir, "trips")


@pytest.fixture
def zones(spark, awkward_dir) -> DataFrame:
    return read_input_table(spark, awkward_dir, "zones")


def test_metrics_exclude_failed_attempts(spark):
    materialized = store(inject_task_failures(spark.range(100)), total=F.sum("id"))
    assert (
        materialized.rows.count(),
        materialized.count,
        materialized.measures["total"],
    ) == (100, 100, 4950)


def test_sharded_month_partitions_contain_each_trip_once(spark, trips, tmp_path):
    write_by_month(inject_task_failures(trips), str(tmp_path), max_file_rows=40)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), clean_trips(trips))


def test_salted_join_preserves_all_trips(trips, zones):
    assert_rows_equal(
        name_pickups(inject_task_failures(trips), zones, salted=True),
        attach_zones(trips, zones),
    )


def test_daily_store_counts_each_trip_once(spark, awkward_dir, trips, zones, tmp_path):
    daily_store = DailyStore(spark, str(tmp_path))
    daily_store.replace_files(inject_task_failures(trips), zones)
    assert_matches_sql(
        daily_store.read(), awkward_dir, DAILY_ZONE_PERFORMANCE_MONTHLY_SQL
    )


def test_retried_lines_are_not_treated_as_duplicates(spark, awkward_dir, tmp_path):
    lines_df = inject_task_failures(read_input_table(spark, awkward_dir, "event_lines"))
    assert_matches_sql(
        ingest_events(lines_df, str(tmp_path)), awkward_dir, INGEST_EVENT_LOGS_SQL
    )
