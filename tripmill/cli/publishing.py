"""Commands that inspect the input, publish the daily table and maintain the zone lookup."""

from tripmill.cli.commands import (
    OUTPUT,
    RUN_LOG,
    TRIPS,
    ZONES,
    CommandRegistry,
    option,
    resolve_run_log_path,
)
from tripmill.jobs import daily, lookup
from tripmill.jobs.incremental import DailyStore
from tripmill.jobs.inspection import inspect_input
from tripmill.jobs.quarantine import split_trips
from tripmill.sources.trip_files import read_trips
from tripmill.sources.zone_files import read_zone_lines, read_zones

commands = CommandRegistry()

_STORE = option("--store", "root of the incremental store")
_RELEASE = option("--release", "CSV release of the lookup")


@commands.add("inspect", TRIPS, ZONES)
def _inspect(spark, args):
    """Profile the raw input and show the Spark session configuration."""
    profile = inspect_input(spark, args.trips, args.zones)
    yield profile.facts
    yield profile.overview


@commands.add(
    "daily",
    TRIPS,
    ZONES,
    OUTPUT,
    option("--variant", "form of the job", choices=daily.VARIANTS, default="baseline"),
    RUN_LOG,
    app_name="main_pipeline-{variant}",
)
def _publish_daily(spark, args):
    """Publish the daily zone performance table."""
    paths = args.trips, args.zones, args.output
    yield daily.publish_daily(spark, *paths, args.variant, resolve_run_log_path(args))


@commands.add(
    "load",
    TRIPS,
    ZONES,
    _STORE,
    option("--reissued", "replace files that were loaded before", action="store_true"),
)
def _load_incremental(spark, args):
    """Merge new or reissued monthly files into a stored daily table."""
    store = DailyStore(spark, args.store)
    merge_fn = store.replace_files if args.reissued else store.load_new
    rewritten_months = merge_fn(
        read_trips(spark, args.trips), read_zones(spark, args.zones)
    )
    yield {"table": store.table, "months_rewritten": rewritten_months}


@commands.add("rename-zones", ZONES, _STORE)
def _rename_zones(spark, args):
    """Apply an updated zone lookup to a stored daily table without rereading trips."""
    store = DailyStore(spark, args.store)
    rewritten_months = store.rename_zones(read_zones(spark, args.zones))
    yield {"table": store.table, "months_rewritten": rewritten_months}


@commands.add(
    "months",
    option("--table", "month-partitioned daily table"),
    option("--first", "first month, as yyyy-MM"),
    option("--last", "last month, as yyyy-MM"),
)
def _read_monthly_totals(spark, args):
    """Read monthly zone totals from a published daily table."""
    yield daily.read_monthly_totals(spark, args.table, args.first, args.last)


@commands.add(
    "diff", option("--old", "a daily table"), option("--new", "another daily table")
)
def _diff_daily_tables(spark, args):
    """List the groups that differ between two published daily tables."""
    yield daily.diff_outputs(spark, args.old, args.new)


@commands.add(
    "clean", TRIPS, OUTPUT, option("--quarantine", "folder for the rejected trips")
)
def _clean_trips(spark, args):
    """Write valid trips to the output and quarantine the rejected ones."""
    yield split_trips(read_trips(spark, args.trips), args.output, args.quarantine)


@commands.add(
    "load-lookup",
    _RELEASE,
    OUTPUT,
    option("--quarantine", "folder for malformed lines"),
)
def _load_lookup(spark, args):
    """Load a CSV release into the typed zone lookup table."""
    yield lookup.load_lookup(
        read_zone_lines(spark, args.release), args.output, args.quarantine
    )


@commands.add("merge-lookup", _RELEASE, option("--table", "stored zone lookup"))
def _merge_lookup(spark, args):
    """Merge a CSV release into the stored zone lookup."""
    yield lookup.apply_release(read_zone_lines(spark, args.release), args.table)
