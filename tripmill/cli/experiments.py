"""Commands that run individual performance experiments and repeated benchmarks."""

from tripmill.cli.commands import (
    OPTIONAL_RUN_LOG,
    OUTPUT,
    TRIPS,
    ZONES,
    CommandRegistry,
    option,
    positive,
)
from tripmill.functions.trips import PICKUP_ID
from tripmill.jobs import benchmark, experiments
from tripmill.operators import skew
from tripmill.operators.run_statistics import MIN_REPORTABLE_RUNS
from tripmill.operators.zones import JOIN_STRATEGIES
from tripmill.session import describe_session
from tripmill.sources.trip_files import read_trips
from tripmill.sources.zone_files import read_zones

commands = CommandRegistry()

_RECORDS = option(
    "--records", "folder to which the record and input files of each run are added"
)


@commands.add("smoke")
def _run_smoke_test(spark, args):
    """Check that the cluster can shuffle, aggregate and checkpoint."""
    yield describe_session(spark)
    yield experiments.run_smoke_test(spark)


@commands.add("shuffle", TRIPS, OPTIONAL_RUN_LOG, app_name="shuffle-date_location")
def _time_shuffle(spark, args):
    """Time the aggregation by date and location."""
    yield experiments.shuffle_experiment(read_trips(spark, args.trips)).append_to(
        args.run_log
    )


@commands.add(
    "join",
    TRIPS,
    ZONES,
    option("--variant", "join strategy", choices=JOIN_STRATEGIES, default="auto"),
    OPTIONAL_RUN_LOG,
    app_name="join-{variant}",
)
def _time_join(spark, args):
    """Time the revenue-by-borough query with the selected join strategy."""
    input_dfs = read_trips(spark, args.trips), read_zones(spark, args.zones)
    yield experiments.join_experiment(*input_dfs, args.variant).append_to(args.run_log)


@commands.add("measure-joins", TRIPS, ZONES)
def _measure_joins(spark, args):
    """Run all three join strategies and report the executed join type and shuffle metrics."""
    yield benchmark.measure_joins(spark, args.trips, args.zones)


@commands.add("record", TRIPS, ZONES, OUTPUT, _RECORDS)
def _record(spark, args):
    """Publish the daily table with both job variants and save the full record of each run."""
    yield benchmark.record_daily_runs(
        spark, args.trips, args.zones, args.output, args.records
    )


@commands.add("skew", TRIPS, OPTIONAL_RUN_LOG, app_name="skew-pickup")
def _report_skew(spark, args):
    """Report pickup ID skew and list the most frequent keys."""
    trips_df = read_trips(spark, args.trips, needed=[PICKUP_ID])
    yield experiments.skew_experiment(trips_df).append_to(args.run_log)
    yield skew.top_keys(trips_df)


@commands.add(
    "skew-join",
    TRIPS,
    ZONES,
    option("--variant", "treatment of hot ids", choices=experiments.SKEW_STRATEGIES),
    OPTIONAL_RUN_LOG,
    app_name="skew_join-{variant}",
)
def _time_skew_join(spark, args):
    """Time a shuffle join on skewed pickup IDs with salting, pre-aggregation or no mitigation."""
    input_dfs = read_trips(spark, args.trips), read_zones(spark, args.zones)
    yield experiments.skew_join_experiment(*input_dfs, args.variant).append_to(
        args.run_log
    )


@commands.add(
    "resize",
    TRIPS,
    option("--method", "how to reach the count", choices=skew.RESIZE_METHODS),
    option("--partitions", "partition count", type=positive, default=8),
    OPTIONAL_RUN_LOG,
    app_name="partition_count-{method}",
)
def _time_repartition(spark, args):
    """Time changing the partition count and measure the resulting partition balance."""
    run = experiments.resize_experiment(
        read_trips(spark, args.trips), args.method, args.partitions
    )
    yield run.append_to(args.run_log)


@commands.add(
    "benchmark",
    TRIPS,
    ZONES,
    _RECORDS,
    option("--runs", "runs per variant", type=positive, default=MIN_REPORTABLE_RUNS),
    option(
        "--suites",
        "what to measure",
        nargs="+",
        choices=benchmark.STANDARD_SUITES + benchmark.OPTIONAL_SUITES,
        default=benchmark.STANDARD_SUITES,
    ),
    OPTIONAL_RUN_LOG,
)
def _run_benchmark(spark, args):
    """Run every variant repeatedly and report shuffle, spill and join type per run."""
    paths = args.trips, args.zones, args.records
    yield benchmark.run_benchmark(spark, *paths, args.runs, args.run_log, args.suites)
