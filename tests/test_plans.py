"""Tests for query plan scalability: pruning, single scans and data skew handling."""

import json
import re
from itertools import accumulate
from random import Random
from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, spark_partition_id, when

from tests.comparison import assert_rows_equal
from tripmill.operators import performance
from tripmill.operators.quality import duplicate_trips
from tripmill.plans import joins, ordering
from tripmill.plans.inspection import (
    extract_current_plan_tree,
    join_types,
    get_formatted_plan,
)
from tripmill.plans.intervals import join_best_interval
from tripmill.plans.joins import join_group_aggregates, join_lookup, filter_in_list
from tripmill.plans.lineage import store
from tripmill.plans.quantiles import aggregate_with_medians, rank_values
from tripmill.plans.repeats import drop_singleton_keys
from tripmill.plans.sharding import shard
from tripmill.queries import all_queries
from tripmill.sources.event_capture import captured_events
from tripmill.sources.tables import create_local_dataframe, read_input_table


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_formatted_plan(df)


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition.

    All columns are collected so that the optimizer does not prune the steps that produce them.
    """
    partition_ids = [row[0] for row in df.select(spark_partition_id(), "*").collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.fixture
def one_hot_group(spark) -> DataFrame:
    """Return a skewed DataFrame with 90% of its rows in group 0."""
    group_key = when(col("id") % 10 == 0, col("id")).otherwise(0)
    return spark.range(0, 8000, numPartitions=32).select(group_key.alias("group"), "id")


def test_main_job_prunes_columns_and_aggregates_before_join(spark, sample_dir):
    tables = (read_input_table(spark, sample_dir, name) for name in ("trips", "zones"))
    plan = get_executed_plan(performance.daily_zone_performance(*tables))

    (read_schema,) = re.findall(r"ReadSchema: struct<(tpep.*)>", plan)
    assert len(read_schema.split(",")) == 6
    assert re.search(r"PushedFilters: .*IsNotNull\(tpep_pickup_datetime\)", plan)
    join_subtree = extract_current_plan_tree(plan).split("BroadcastHashJoin")[1]
    assert join_subtree.count("HashAggregate") == 2


@pytest.mark.parametrize(
    ("name", "table"),
    [("location_total_percentiles", "trips"), ("stage_metrics", "event_lines")],
)
def test_multi_step_reports_scan_once_without_cross_joins_or_python_udfs(
    spark, configure, sample_dir, tmp_path, name, table
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    with captured_events(spark, str(tmp_path), "log"):
        all_queries()[name](spark, sample_dir).collect()
    events = map(json.loads, (tmp_path / "log").read_text().splitlines())
    final_plans = {
        event["executionId"]: event["sparkPlanInfo"]
        for event in events
        if "sparkPlanInfo" in event
    }

    def list_executed_nodes(node: dict) -> list[str]:
        children = [] if node["nodeName"] == "ReusedExchange" else node["children"]
        return [
            node["simpleString"],
            *(text for child in children for text in list_executed_nodes(child)),
        ]

    nodes = [
        text for plan in final_plans.values() for text in list_executed_nodes(plan)
    ]
    assert sum(f"{table}.parquet" in text for text in nodes) == 1
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", "".join(nodes))


def test_each_event_line_is_parsed_once(spark, sample_dir):
    assert (
        get_formatted_plan(all_queries()["executor_load"](spark, sample_dir)).count(
            "from_json("
        )
        == 1
    )


def test_short_in_list_filter_is_pushed_down(spark, sample_dir):
    files_df = read_input_table(spark, sample_dir, "trip_updates").select("source_file")
    plan = get_formatted_plan(
        filter_in_list(read_input_table(spark, sample_dir, "trips"), files_df)
    )
    assert "PushedFilters: [In(source_file" in plan


def test_small_group_aggregates_are_broadcast_without_shuffle(one_hot_group):
    counts_df = one_hot_group.groupBy("group").count()
    joined_df = join_group_aggregates(one_hot_group, counts_df, ["group"], "count")
    plan = get_executed_plan(joined_df)
    assert join_types(plan) == ["BroadcastHashJoin"]
    assert "ShuffleQueryStage" not in plan


@pytest.mark.usefixtures("as_if_huge")
class TestNoTaskReceivesAHotGroup:
    @pytest.fixture(autouse=True)
    def many_partitions(self, configure):
        configure("spark.sql.shuffle.partitions", 32)

    def test_join_with_identical_rows(self, one_hot_group):
        df = one_hot_group.drop("id")
        joined_df = join_group_aggregates(
            df, df.groupBy("group").count(), ["group"], "count"
        )
        assert joined_df.count() == 8000
        assert get_max_partition_share(joined_df) < 0.25

    @pytest.mark.parametrize("hot_key", [0, None])
    def test_join_with_lookup_too_large_to_broadcast(
        self, spark, one_hot_group, hot_key
    ):
        df = one_hot_group.replace(0, hot_key, "group")
        lookup_df = create_local_dataframe(
            spark, [(0, "a"), (0, "b"), (10, "c")], "group bigint, name string"
        )
        joined_df = join_lookup(df, lookup_df, ["group"])
        assert_rows_equal(joined_df, df.join(lookup_df, "group", "left"))
        assert get_max_partition_share(joined_df) < 0.25

    def test_ranking(self, one_hot_group):
        assert (
            get_max_partition_share(rank_values(one_hot_group, ["group"], "id")) < 0.25
        )

    def test_ranking_tightly_clustered_values(self, one_hot_group):
        clustered_df = one_hot_group.withColumn("value", 20 + col("id") / 1e9)
        assert (
            get_max_partition_share(rank_values(clustered_df, ["group"], "value"))
            < 0.25
        )

    def test_running_sum(self, one_hot_group):
        running_sum_df = ordering.with_exclusive_running_sum(
            one_hot_group, ["group"], ["id"], "id", "before"
        )
        assert get_max_partition_share(running_sum_df) < 0.25

    def test_running_max_across_range_partitions(self, one_hot_group):
        sparse_value = when(col("id").isin(5, 4001), col("id"))
        running_max_df = ordering.with_exclusive_running_max(
            one_hot_group, ["group"], ["id"], sparse_value, "latest"
        )
        bounds_df = (
            running_max_df.filter("group = 0")
            .groupBy("latest")
            .agg(F.min("id"), F.max("id"))
        )
        assert_rows_equal(bounds_df, [(None, 0, 5), (5, 6, 4001), (4001, 4002, 7999)])
        assert get_max_partition_share(running_max_df) < 0.25

    def test_sharding_groups_into_dedicated_partitions(self, one_hot_group):
        sharded_df = shard(
            one_hot_group.withColumn("hot", col("group") == 0), ["hot"], 1000
        )
        partitions_df = sharded_df.groupBy(spark_partition_id()).agg(
            collect_set("hot").alias("groups")
        )
        assert_rows_equal(
            partitions_df.groupBy("groups").count(), [([True], 8), ([False], 1)]
        )
        assert get_max_partition_share(sharded_df) < 0.25

    def test_duplicate_trip_count_uses_partial_aggregation(self, spark, tiny_dir):
        plan = get_executed_plan(
            duplicate_trips(read_input_table(spark, tiny_dir, "trips"))
        )
        assert (
            extract_current_plan_tree(plan).count("Exchange") == 1
            and "partial_count" in plan
        )

    def test_drop_singleton_keys(self, one_hot_group):
        df = one_hot_group.union(one_hot_group.filter("group = 10"))
        duplicates_df = drop_singleton_keys(df, "group", df.groupBy("group").count())
        assert_rows_equal(duplicates_df.groupBy("group").count(), [(0, 7201), (10, 2)])
        assert get_max_partition_share(duplicates_df) < 0.25

    def test_drop_singleton_keys_scales_partitions_with_row_count(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr("tripmill.plans.repeats.ROWS_PER_TASK", 100)
        df = spark.range(4000).select((col("id") % 3000).alias("value"))
        duplicates_df = drop_singleton_keys(df, "value", df.groupBy("value").count())
        assert (duplicates_df.count(), duplicates_df.rdd.getNumPartitions()) == (
            2000,
            40,
        )


@pytest.mark.usefixtures("as_if_huge")
def test_running_sum_and_preceding_values_span_partitions_smaller_than_lookback(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    groups = {"a": [4], "b": [-3, -2, -1, 0, *range(1, 30)], "c": [1, 2, 3]}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "group string, value bigint")
    running_sum_df = ordering.with_exclusive_running_sum(
        df, ["group"], ["value"], "value", "before"
    )
    expected = [
        (key, value, prefix_sum, values[max(index - 5, 0) : index])
        for key, values in groups.items()
        for index, (value, prefix_sum) in enumerate(
            zip(values, accumulate(values, initial=0))
        )
    ]
    assert_rows_equal(
        ordering.with_preceding_values(
            running_sum_df, ["group"], ["value"], "value", 5, "last"
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_huge")
def test_medians_are_exact_for_small_and_large_groups(spark):
    rng = Random(5)
    pool = [None, 0, 0, 1, -1, 10**15, 10**15 + 2, -(10**9), *range(5000, 5010)]
    groups = {size: rng.choices(pool, k=size) for size in range(1, 40)} | {
        0: [None] * 9
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "group int, value bigint")

    def make_expected_row(key, values):
        non_null_values = [value for value in values if value is not None]
        return (
            key,
            len(values),
            float(median(non_null_values)) if non_null_values else None,
        )

    result_df = aggregate_with_medians(
        store(df), ["group"], [count("*")], {"median": "value"}
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        make_expected_row(*item) for item in groups.items()
    )


def test_interval_join_selects_best_ranked_containing_interval(spark):
    rng = Random(7)
    starts = [rng.randrange(-70, 70) for _ in range(60)]
    intervals = [
        (rng.choice("ab"), rank, start, start + rng.choice([-1, 0, 1, 2, 3, 7, 8, 33]))
        for rank, start in enumerate(starts)
    ] + [("b", 99, -(2**50), 2**50), ("a", -1, None, 5)]
    points = [(key, position) for key in "abc" for position in range(-80, 110)]

    def find_best_interval(key, position):
        candidates = [row for row in intervals if row[0] == key and row[2] is not None]
        return min(
            (row[1:] for row in candidates if row[2] <= position <= row[3]),
            default=(None,) * 3,
        )

    joined_df = join_best_interval(
        create_local_dataframe(spark, points + points[:9], "key string, at bigint"),
        create_local_dataframe(
            spark, intervals, "key string, rank int, first bigint, last bigint"
        ),
        keys=["key"],
        at="at",
        start="first",
        end="last",
        preference=[col("rank")],
    )
    assert_rows_equal(
        joined_df, [(*point, *find_best_interval(*point)) for point in points]
    )


def test_broadcast_by_row_count_requires_numeric_columns_within_size_limit(spark):
    numeric_df = create_local_dataframe(spark, [], "id bigint, total double, rank int")
    max_rows = joins.BROADCAST_LIMIT_BYTES // 32
    assert joins.fits_broadcast_by_row_count(numeric_df, max_rows)
    assert not joins.fits_broadcast_by_row_count(numeric_df, max_rows + 1)
    assert not joins.fits_broadcast_by_row_count(
        create_local_dataframe(spark, [], "name string"), 1
    )
