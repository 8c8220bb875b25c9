"""Commands that write, scan and compact file layouts."""

from tripmill.cli.commands import (
    OPTIONAL_RUN_LOG,
    OUTPUT,
    RUN_LOG,
    TRIPS,
    CommandRegistry,
    option,
    positive,
    resolve_run_log_path,
)
from tripmill.jobs import compaction, layouts
from tripmill.operators.storage_reports import TARGET_FILE_BYTES
from tripmill.sources import schemas
from tripmill.sources.trip_files import read_trips

commands = CommandRegistry()

_LAYOUT = option("--variant", "file layout", choices=layouts.LAYOUTS)
_FILE_LIMIT = option("--files", "file limit", type=positive, default=8)


@commands.add(
    "write-layout",
    TRIPS,
    OUTPUT,
    _LAYOUT,
    option(
        "--files",
        "default: 200 for small, at most 8 for compact",
        type=positive,
        default=None,
    ),
    RUN_LOG,
    app_name="small_files-{variant}",
)
def _write_layout(spark, args):
    """Time writing the trips as many small or a few large files."""
    trips_df = read_trips(spark, args.trips, needed=schemas.LAYOUT_TRIPS.names)
    yield layouts.write_layout(
        trips_df, args.output, args.variant, args.files, resolve_run_log_path(args)
    )


@commands.add(
    "read-layout",
    option("--folder", "output of write-layout"),
    _LAYOUT,
    OPTIONAL_RUN_LOG,
    app_name="read_files-{variant}",
)
def _read_layout(spark, args):
    """Time a scan of the given file layout."""
    yield layouts.scan_layout(spark, args.folder, args.variant).append_to(args.run_log)


@commands.add("write-ordered", TRIPS, OUTPUT, _FILE_LIMIT)
def _write_ordered(spark, args):
    """Write the trips sorted by pickup time."""
    trips_df = read_trips(spark, args.trips, needed=schemas.LAYOUT_TRIPS.names)
    yield layouts.write_time_ordered(trips_df, args.output, args.files)


@commands.add(
    "write-by-month",
    TRIPS,
    OUTPUT,
    option("--file-rows", "row limit per file", type=positive, default=1_000_000),
)
def _write_by_month(spark, args):
    """Write the cleaned trips partitioned by month."""
    yield layouts.write_by_month(
        read_trips(spark, args.trips), args.output, args.file_rows
    )


@commands.add(
    "compact",
    option("--folder", "small trip files; they are only read"),
    OUTPUT,
    _FILE_LIMIT,
)
def _compact(spark, args):
    """Compact a directory of small files into a few large ones."""
    compacted_df = compaction.compact_folder(
        spark, args.folder, args.output, args.files
    )
    yield {"files": len(compacted_df.inputFiles()), "rows": compacted_df.count()}


@commands.add(
    "compact-months",
    option("--store", "month-partitioned trip store"),
    option("--target-bytes", "file size", type=positive, default=TARGET_FILE_BYTES),
)
def _compact_months(spark, args):
    """Compact the fragmented month partitions of a trip store in place."""
    yield compaction.compact_months(spark, args.store, args.target_bytes)
