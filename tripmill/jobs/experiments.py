"""Experiments that each isolate one cost: shuffle, join strategy, skew or partition count.

Strategies are selected with hints, so the session configuration is unchanged.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tripmill.functions.trips import PICKUP_ID
from tripmill.jobs.timing import TimedRun, Workload, time_query
from tripmill.operators import performance, skew
from tripmill.operators.zones import attach_zones, name_pickups
from tripmill.plans.inspection import join_types

SKEW_STRATEGIES = ("untreated", "salted", "pre_aggregated")

_FORCED_STRATEGY_NOTE = "Forced strategy: a controlled experiment, not a baseline."
_FORCED_JOINS = {"shuffle": "SortMergeJoin", "broadcast": "BroadcastHashJoin"}


def run_smoke_test(
    spark: SparkSession, rows: int = 5_000_000, num_buckets: int = 10
) -> TimedRun:
    """Verify that a cluster can shuffle, aggregate and checkpoint before running on real data."""
    shuffled_df = spark.range(rows).repartition(
        2 * spark.sparkContext.defaultParallelism
    )
    counts_df = skew.bucket_counts(shuffled_df, "id", num_buckets).orderBy("bucket")
    run = time_query("smoke", "range", counts_df)
    expected = {
        bucket: len(range(bucket, rows, num_buckets))
        for bucket in range(min(rows, num_buckets))
    }
    if dict(run.result.collect()) != expected:
        raise RuntimeError("the smoke test lost or repeated rows")
    return run.with_facts(smoke_test="passed")


def shuffle_experiment(trips: DataFrame) -> TimedRun:
    """Time a wide aggregation (raw revenue per date and location) and count its output rows."""
    observation = Observation()
    revenue_df = performance.date_location_revenue(trips).observe(
        observation, count("*").alias("rows")
    )
    run = time_query("shuffle", "date_location", revenue_df)
    return run.with_facts(result_rows=observation.get["rows"])


def join_experiment(
    trips: DataFrame, zones: DataFrame, variant: str = "auto"
) -> TimedRun:
    """Time raw revenue per borough with one join strategy and report the executed join type.

    Unlike in production jobs, trips are joined without pre-aggregation. "shuffle" shuffles both
    sides, salting hot and null pickup ids across tasks. Raises an error if a forced strategy is
    not the one executed, so that a run is never labelled with the wrong join.
    """
    trips = trips.select(PICKUP_ID, "total_amount")

    def build_revenue_query() -> DataFrame:
        if variant == "shuffle":
            return _revenue(name_pickups(trips, zones, salted=True), "borough")
        return _revenue(attach_zones(trips, zones, strategy=variant), "borough")

    run = _time_join(
        "join",
        variant,
        build_revenue_query,
        "" if variant == "auto" else _FORCED_STRATEGY_NOTE,
    )
    join_type = run.facts["join_type"]
    if (
        join_type
        and join_type != _FORCED_JOINS.get(variant, join_type)
        and not zones.isEmpty()
    ):
        raise RuntimeError(f"variant {variant} ran as a {join_type}")
    return run


def skew_experiment(trips: DataFrame) -> TimedRun:
    """Time the skew report for pickup ids."""
    return time_query("skew", "pickup", skew.skew_report(trips))


def skew_join_experiment(
    trips: DataFrame, zones: DataFrame, treatment: str
) -> TimedRun:
    """Time raw revenue per zone using a shuffle join and one skew strategy for hot pickup ids.

    Each run's longest task, as reported by the benchmark, shows whether the mitigation helps.
    "untreated" sends a hot key to a single task unless adaptive query execution splits it.
    """
    if treatment not in SKEW_STRATEGIES:
        raise ValueError(
            f"treatment must be one of {SKEW_STRATEGIES}, not {treatment!r}"
        )
    trips, zone_columns = (
        trips.select(PICKUP_ID, "total_amount"),
        performance.ZONE_NAME_COLUMNS,
    )

    def build_revenue_query() -> DataFrame:
        if treatment == "pre_aggregated":
            return performance.raw_zone_revenue(trips, zones, zone_columns, "shuffle")
        if treatment == "salted":
            return _revenue(name_pickups(trips, zones, salted=True), *zone_columns)
        return _revenue(attach_zones(trips, zones, strategy="shuffle"), *zone_columns)

    return _time_join(
        "skew_join", treatment, build_revenue_query, _FORCED_STRATEGY_NOTE
    )


def resize_experiment(trips: DataFrame, method: str, partitions: int = 8) -> TimedRun:
    """Time changing the trips' partition count with `method` and measure partition balance."""
    resized_df = skew.resize(
        trips.select(PICKUP_ID, "total_amount"), method, partitions
    )
    return time_query("partition_count", method, skew.partition_totals(resized_df))


def _revenue(enriched_trips: DataFrame, *group_columns: str) -> DataFrame:
    return enriched_trips.groupBy(*group_columns).agg(
        *performance.trip_count_and_revenue_aggs()
    )


def _time_join(
    experiment: str, variant: str, workload: Workload, notes: str
) -> TimedRun:
    """Time a query and record its topmost (lookup) join. Any lower join only flags hot keys."""
    run = time_query(experiment, variant, workload, notes)
    return run.with_facts(join_type=next(iter(join_types(run.plan)), None))
