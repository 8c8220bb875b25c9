"""Streaming commands that incrementally update tables as files arrive."""

import argparse

from pyspark.sql.streaming import DataStreamWriter

from tripmill.cli.commands import ZONES, CommandRegistry, Output, option, positive
from tripmill.sources.zone_files import read_zones
from tripmill.streaming import stages, trips
from tripmill.streaming.files import (
    MAX_FILES_PER_TRIGGER,
    stream_event_lines,
    stream_file_paths,
    run_available_now,
)

commands = CommandRegistry()

_STREAM = (
    option("--landing", "folder in which Parquet files arrive"),
    option("--table", "table to keep current"),
    option("--progress", "shared folder from which the stream resumes"),
    option(
        "--batch-files",
        "most files in one batch",
        type=positive,
        default=MAX_FILES_PER_TRIGGER,
    ),
    option("--follow", "keep running after catching up", action="store_true"),
)


def _run_stream(args: argparse.Namespace, writer: DataStreamWriter) -> Output:
    if args.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)
    return {"table": args.table}


@commands.add("stream-daily", *_STREAM, ZONES)
def _stream_daily(spark, args):
    """Update the daily table as trip files arrive."""
    input_dfs = stream_file_paths(spark, args.landing, args.batch_files), read_zones(
        spark, args.zones
    )
    yield _run_stream(
        args, trips.daily_table_writer(*input_dfs, args.table, args.progress)
    )


@commands.add(
    "stream-trips", *_STREAM, option("--quarantine", "table for the rejected trips")
)
def _stream_trips(spark, args):
    """Clean incoming trips and write them to a month-partitioned store."""
    file_stream = stream_file_paths(spark, args.landing, args.batch_files)
    writer = trips.trip_store_writer(
        file_stream, args.table, args.quarantine, args.progress
    )
    yield _run_stream(args, writer)


@commands.add("stream-skew", *_STREAM)
def _stream_skew(spark, args):
    """Update the monthly skew report as trip files arrive."""
    file_stream = stream_file_paths(spark, args.landing, args.batch_files)
    yield _run_stream(
        args, trips.key_skew_writer(file_stream, args.table, args.progress)
    )


@commands.add(
    "stream-stages",
    *_STREAM,
    option("--buckets", "table buckets", type=positive, default=stages.BUCKETS),
)
def _stream_stages(spark, args):
    """Update the stage progress table as event log lines arrive."""
    event_stream = stream_event_lines(spark, args.landing, args.batch_files)
    writer = stages.stage_table_writer(
        event_stream, args.table, args.progress, args.buckets
    )
    yield _run_stream(args, writer)
    yield stages.read_stage_table(spark, args.table)
