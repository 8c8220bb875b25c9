"""End-to-end tests that chain CLI commands as a user would."""

import json
import shlex
from collections.abc import Callable

import pytest

from tests.builders import (
    make_event_log_rows,
    parquet_files,
    make_stage_completed_event,
    make_task_end_event,
    trip,
    write_parquet_file,
)
from tripmill import cli
from tripmill.cli import reports
from tripmill.sources import schemas


@pytest.fixture
def tripmill(spark, tmp_path, capsys) -> Callable[[str], str]:
    """Return a CLI runner that expands `@` to a directory with trips, a zone lookup and an event log."""
    rows = [
        trip(),
        trip(location=2),
        trip("2025-02-01", source_file="february"),
        trip(None),
    ]
    events = [make_task_end_event(), make_stage_completed_event(0, 10)]
    write_parquet_file(tmp_path / "raw" / "trips.parquet", rows)
    write_parquet_file(
        tmp_path / "lines" / "0.parquet",
        make_event_log_rows({"app-1": events}),
        schemas.EVENT_LINES,
    )
    zones_csv = "LocationID,Borough,Zone,service_zone\n1,North,Alpha,Core\n"
    (tmp_path / "zones.csv").write_text(zones_csv)
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "app-1").write_text("\n".join(map(json.dumps, events)))

    def run_command(command_line: str) -> str:
        argv = [arg.replace("@", str(tmp_path)) for arg in shlex.split(command_line)]
        cli.run(spark, cli.parse_arguments(argv))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "command_line",
    [
        *(f"trips {report} --trips @/raw" for report in reports.TRIP_REPORTS),
        *(
            f"zones {report} --trips @/raw --zones @/zones.csv"
            for report in reports.ZONE_REPORTS
        ),
    ],
)
def test_explain_prints_physical_plan_for_each_report(tripmill, command_line):
    assert "== Physical Plan ==" in tripmill(f"{command_line} --explain --show 0")


def test_load_then_rename_zones(tripmill, tmp_path):
    expected_months = "['2025-01', '2025-02']"
    assert expected_months in tripmill(
        "load --trips @/raw --zones @/zones.csv --store @/store"
    )
    (tmp_path / "new.csv").write_text("LocationID,Borough,Zone\n1,North,Omega\n")
    assert expected_months in tripmill("rename-zones --zones @/new.csv --store @/store")
    assert "Omega" in tripmill(
        "months --table @/store/daily --first 2025-01 --last 2025-01"
    )


def test_publish_daily_then_diff_read_and_summarize(spark, tripmill, tmp_path):
    tripmill("daily --trips @/raw --zones @/zones.csv --output @/out/flat")
    tripmill(
        "daily --trips @/raw --zones @/zones.csv --output @/out/monthly --variant optimized"
    )

    tripmill("diff --old @/out/flat --new @/out/monthly --save @/differences")
    assert spark.read.parquet(str(tmp_path / "differences")).isEmpty()
    months_output = tripmill(
        "months --table @/out/monthly --first 2025-02 --last 2025-02"
    )
    assert "2025-02" in months_output and "2025-01" not in months_output
    summary_output = tripmill("runs summary --run-log @/out/run_log")
    assert "baseline" in summary_output and "optimized" in summary_output
    assert "main_pipeline" in tripmill("evidence --run-log @/out/run_log --logs @/logs")


def test_record_runs_then_audit_inputs_and_report_conclusions(tripmill):
    input_args = "--trips @/raw --zones @/zones.csv"
    assert "output_bytes" in tripmill(
        f"record {input_args} --output @/out --records @/records"
    )
    record_args = "--run-log @/records/runs --inputs @/records/inputs"
    assert tripmill(f"inputs audit {record_args}").count("same") == 2
    conclusions_output = tripmill(
        f"conclusions {record_args} --logs @/logs --output @/conclusions"
    )
    assert "too_few_runs,no_event_log" in conclusions_output


def test_write_layout_then_scan_and_compact(tripmill):
    write_output = tripmill(
        "write-layout --trips @/raw --output @/small --variant small --files 4"
    )
    assert "output_files: 4" in write_output and "max_file_bytes: " in write_output
    assert "input_partitions" in tripmill(
        "read-layout --folder @/small --variant small"
    )
    assert "files: 1\nrows: 4" in tripmill(
        "compact --folder @/small --output @/large --files 1"
    )

    tripmill("write-by-month --trips @/raw --output @/months --file-rows 1")
    assert "files_after" in tripmill("compact-months --store @/months")


@pytest.mark.parametrize(
    "command_line",
    [
        "stream-daily --landing @/raw --zones @/zones.csv",
        "stream-trips --landing @/raw --quarantine @/bad",
        "stream-skew --landing @/raw",
        "stream-stages --landing @/lines",
    ],
)
def test_stream_commands_process_available_data_and_exit(
    tripmill, tmp_path, command_line
):
    tripmill(f"{command_line} --table @/table --progress @/progress")
    assert parquet_files(tmp_path / "table")


@pytest.mark.parametrize(
    "command_line",
    [
        "join --trips @/raw --zones @/zones.csv --variant nested",
        "read-layout --folder @/raw",
        "resize --trips @/raw",
        "resize --trips @/raw --method coalesce --partitions 0",
        "query unknown --data-dir @",
    ],
)
def test_rejects_missing_or_invalid_arguments(tripmill, command_line):
    with pytest.raises(SystemExit):
        tripmill(command_line)


def test_rejects_output_path_overlapping_input(tripmill, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        tripmill("write-by-month --trips @/raw --output @")
    assert parquet_files(tmp_path / "raw")
