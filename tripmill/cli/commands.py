"""Declaring commands, and the options that several of them share."""

import argparse
import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmill.jobs.timing import TimedRun

Output = DataFrame | TimedRun | Mapping[str, object]
Option = tuple[str, dict[str, object]]
Runner = Callable[[SparkSession, argparse.Namespace], Iterator[Output]]


@dataclass(frozen=True)
class Command:
    """A function that yields what to print, its options, and a template of its application name."""

    run: Runner
    options: Sequence[Option]
    app_name: str


class CommandRegistry(dict[str, Command]):
    """The commands of one topic, by name."""

    def add(
        self, name: str, *options: Option, app_name: str = ""
    ) -> Callable[[Runner], Runner]:
        """Decorate a command. Timed ones are named "experiment-variant" to tie runs to logs."""

        def register(run: Runner) -> Runner:
            self[name] = Command(run, options, app_name or name.replace("-", "_"))
            return run

        return register


def option(flag: str, help_text: str, **settings: object) -> Option:
    """Arguments for `add_argument`. An option with neither default nor action is required."""
    if flag.startswith("--") and not {"default", "action"} & settings.keys():
        settings["required"] = True
    if settings.get("default") and "action" not in settings:
        help_text += " (default: %(default)s)"
    return flag, {"help": help_text, **settings}


def positive(text: str) -> int:
    """The type of an option that counts something."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def resolve_run_log_path(args: argparse.Namespace) -> str:
    """The run log of a command that always keeps one."""
    return args.run_log or posixpath.join(
        posixpath.dirname(args.output.rstrip("/")), "run_log"
    )


TRIPS = option("--trips", "folder, glob or file of Parquet trips")
ZONES = option("--zones", "zone lookup, as CSV with a header or as Parquet")
OUTPUT = option("--output", "folder to write; earlier content is replaced")
OPTIONAL_RUN_LOG = option("--run-log", "run-log folder to append to", default=None)
RUN_LOG = option(
    "--run-log", "run-log folder (default: run_log beside the output)", default=None
)
