"""Command-line interface: the application entry point and one subcommand module per topic."""

from tripmill.cli.application import main, parse_arguments, run

__all__ = ["main", "parse_arguments", "run"]
