"""Parse CLI arguments, dispatch the command and print its results."""

import argparse
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tripmill.cli import experiments, layouts, publishing, reports, streams
from tripmill.cli.commands import Output
from tripmill.jobs.timing import TimedRun
from tripmill.plans.inspection import get_formatted_plan
from tripmill.sources import storage
from tripmill.sources.tables import read_stored_table

COMMANDS = {
    name: command
    for module in (publishing, experiments, layouts, reports, streams)
    for name, command in module.commands.items()
}

_DESCRIPTION = (
    "Publish zone performance from taxi trips, and measure how such Spark jobs behave. "
    "Cluster, memory and time zone come from spark-submit or spark-defaults.conf."
)
_INPUT_OPTIONS = ("trips", "updates", "zones", "release", "landing", "logs", "inputs")
_OUTPUT_OPTIONS = ("output", "quarantine", "table", "store", "records")


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse CLI arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(prog="tripmill", description=_DESCRIPTION)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for flag, settings in command.options:
            subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print (default: 50)"
        )
        subparser.add_argument(
            "--save", help="new folder to write the whole result to, as Parquet"
        )
        subparser.add_argument(
            "--explain", action="store_true", help="print the physical plan"
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command on the given Spark session and print its results.

    If the command yields multiple tables, `--save` writes only the last one.
    """
    input_paths = _get_option_values(args, _INPUT_OPTIONS)
    for output_path in _get_option_values(args, _OUTPUT_OPTIONS):
        storage.require_disjoint_paths(spark, output_path, *input_paths)

    outputs = list(COMMANDS[args.command].run(spark, args))
    tables = [output for output in outputs if not isinstance(output, Mapping)]
    for output in outputs:
        if isinstance(output, Mapping):
            _print_facts(output)
        else:
            _print_table(output, args, args.save if output is tables[-1] else None)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark application.

    The Spark UI is disabled; use the `events` reports or a history server to read the event log.
    """
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    app_name = COMMANDS[args.command].app_name.format_map(vars(args))
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    with builder.getOrCreate() as spark:
        run(spark, args)


def _get_option_values(args: argparse.Namespace, names: Sequence[str]) -> list[str]:
    return [value for name in names if (value := getattr(args, name, None))]


def _print_table(
    output: Output, args: argparse.Namespace, save_path: str | None
) -> None:
    is_timed = isinstance(output, TimedRun)
    df = output.result if is_timed else output
    if args.explain:
        print(output.plan if is_timed else get_formatted_plan(df))
    if is_timed:
        _print_facts(output.summary())
    if save_path:
        df.write.parquet(save_path)
        df = read_stored_table(df.sparkSession, save_path, df.schema)
    if args.show:
        df.show(args.show, truncate=60)


def _print_facts(summary: Mapping[str, object]) -> None:
    for name, value in summary.items():
        print(f"{name}: {value}")
