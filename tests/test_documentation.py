"""Tests that the documentation and Spark properties file stay in sync with the code."""

from pathlib import Path

from tripmill.cli.application import COMMANDS
from tripmill.queries import all_queries
from tripmill.session import DEFAULT_SETTINGS, NOT_SET

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text().replace(" REPORT`", "`")
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []


def test_catalogue_lists_every_query():
    catalogue = (ROOT / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in catalogue] == []


def test_baseline_properties_match_default_settings():
    lines = (ROOT / "conf" / "baseline.conf").read_text().splitlines()
    settings = dict(line.split("=") for line in lines if line.startswith("spark."))
    assert {
        name: settings.get(name, NOT_SET) for name in DEFAULT_SETTINGS
    } == DEFAULT_SETTINGS
