"""Commands that report on trips, run logs, event logs and storage."""

from datetime import date
from functools import partial

from tripmill.cli.commands import OUTPUT, TRIPS, ZONES, CommandRegistry, option
from tripmill.jobs.conclusions import publish_conclusions
from tripmill.jobs.event_ingest import ingest_events
from tripmill.models.demand import forecast_demand
from tripmill.models.fares import predict_fares
from tripmill.models.flow_rank import flow_rank
from tripmill.models.task_time import task_time_model
from tripmill.operators import (
    application_reports,
    performance,
    profiling,
    quality,
    ranking,
    resources,
    run_inputs,
    run_statistics,
    skew,
    stage_reports,
    storage_reports,
    tuning,
    zones,
)
from tripmill.operators.columns import column_profile
from tripmill.operators.critical_path import critical_paths
from tripmill.operators.pruning import month_scan_cost
from tripmill.operators.query_plans import join_changes, join_strategy_cost
from tripmill.queries import all_queries
from tripmill.sources import schemas, storage
from tripmill.sources.event_logs import read_event_log_folder
from tripmill.sources.listing import list_folder
from tripmill.sources.run_log import read_run_log
from tripmill.sources.tables import read_stored_table
from tripmill.sources.trip_files import read_trips
from tripmill.sources.zone_files import read_zones

commands = CommandRegistry()

TRIP_REPORTS = {
    "deliveries": quality.delivery_summary,
    "columns": column_profile,
    "quantiles": profiling.monthly_quantiles,
    "duplicates": quality.duplicate_trips,
    "late": quality.late_trips,
    "scan-cost": month_scan_cost,
    "key-skew": skew.candidate_key_skew,
    "key-cardinality": profiling.key_cardinality,
    "partition-balance": skew.partition_balance,
    "split-plan": skew.split_plan,
    "hot-routes": skew.hot_routes,
    "weekly-trend": performance.weekly_trend,
    "percentiles": ranking.total_percentiles,
    "ranks": ranking.rank_in_location,
    "flow-rank": flow_rank,
}
ZONE_REPORTS = {
    "audit": zones.audit_join,
    "reconciliation": quality.reconcile_revenue,
    "named-trips": zones.name_pickups,
    "revenue": performance.raw_zone_revenue,
    "subtotals": performance.revenue_subtotals,
    "routes": performance.route_flows,
    "busiest": performance.busiest_zones,
}
EVENT_REPORTS = {
    "applications": application_reports.application_metrics,
    "jobs": application_reports.job_metrics,
    "stages": stage_reports.stage_metrics,
    "durations": tuning.stage_durations,
    "stragglers": stage_reports.straggler_tasks,
    "shuffle-skew": stage_reports.shuffle_partition_skew,
    "shuffle-size": tuning.shuffle_partition_advice,
    "executors": stage_reports.executor_load,
    "waste": tuning.wasted_task_time,
    "critical-path": critical_paths,
    "joins": join_changes,
    "join-cost": join_strategy_cost,
    "overhead": resources.scheduler_overhead,
    "resources": resources.audit_resources,
    "settings": application_reports.settings_audit,
    "claims": application_reports.check_optimization_claims,
    "task-model": task_time_model,
}
RUN_REPORTS = {
    "summary": run_statistics.summarize_runs,
    "comparison": run_statistics.compare_variants,
    "stability": run_statistics.run_stability,
    "regressions": run_statistics.run_regressions,
}
INPUT_REPORTS = {"audit": run_inputs.audit_inputs, "scaling": run_inputs.input_scaling}
FILE_REPORTS = {
    "layout": storage_reports.file_layout,
    "usage": storage_reports.directory_usage,
    "compaction-plan": storage_reports.compaction_plan,
    "unfinished": storage_reports.unfinished_outputs,
}

_report_option = partial(option, "report", "what to report")
_date_option = partial(option, type=date.fromisoformat, metavar="YYYY-MM-DD")
_LOGS = option("--logs", "folder of Spark event logs")
_RUNS = option(
    "--run-log", "CSV run log, a folder of them, or the runs table of stored records"
)
_INPUTS = option("--inputs", "Parquet table of the files that each run read")


@commands.add("trips", _report_option(choices=TRIP_REPORTS), TRIPS)
def _report_trips(spark, args):
    """Report data quality, skew or location metrics for trip files."""
    yield TRIP_REPORTS[args.report](read_trips(spark, args.trips))


@commands.add("zones", _report_option(choices=ZONE_REPORTS), TRIPS, ZONES)
def _report_zones(spark, args):
    """Report on trips joined with the zone lookup."""
    yield ZONE_REPORTS[args.report](
        read_trips(spark, args.trips), read_zones(spark, args.zones)
    )


@commands.add(
    "reissue", TRIPS, option("--updates", "reissued and new trip files"), ZONES
)
def _preview_reissue(spark, args):
    """Preview changes from new and reissued files, per file and in the daily table."""
    trips_df = read_trips(spark, args.trips)
    updates_df = read_trips(spark, args.updates)
    yield quality.delivery_diff(trips_df, updates_df)
    yield quality.reissue_impact(trips_df, updates_df, read_zones(spark, args.zones))


@commands.add(
    "forecast",
    TRIPS,
    _date_option("--train-from", "first day to learn from"),
    _date_option("--train-to", "last day to learn from"),
    _date_option("--until", "last day to forecast"),
)
def _forecast_trips(spark, args):
    """Forecast daily trip counts per pickup location."""
    yield forecast_demand(
        read_trips(spark, args.trips), args.train_from, args.train_to, args.until
    )


@commands.add(
    "fares",
    TRIPS,
    _date_option("--score-from", "first day to score; earlier ones are learned"),
)
def _report_fares(spark, args):
    """Compare predicted and actual fares for trips in the scoring period."""
    yield predict_fares(read_trips(spark, args.trips), args.score_from)


@commands.add("runs", _report_option(choices=RUN_REPORTS), _RUNS)
def _report_runs(spark, args):
    """Report on a run log."""
    yield RUN_REPORTS[args.report](read_run_log(spark, args.run_log))


@commands.add("inputs", _report_option(choices=INPUT_REPORTS), _RUNS, _INPUTS)
def _report_inputs(spark, args):
    """Report on the input files of logged runs."""
    inputs_df = read_stored_table(spark, args.inputs, schemas.RUN_INPUTS)
    yield INPUT_REPORTS[args.report](read_run_log(spark, args.run_log), inputs_df)


@commands.add("conclusions", _RUNS, _INPUTS, _LOGS, OUTPUT)
def _publish_conclusions(spark, args):
    """Publish which benchmark comparisons pass validation and which rules the others violate."""
    storage.require_disjoint_paths(spark, args.output, args.run_log)
    runs_df = read_run_log(spark, args.run_log)
    lines_df = read_event_log_folder(spark, args.logs)
    inputs_df = read_stored_table(spark, args.inputs, schemas.RUN_INPUTS)
    yield publish_conclusions(runs_df, inputs_df, lines_df, args.output)


@commands.add("events", _report_option(choices=EVENT_REPORTS), _LOGS)
def _report_events(spark, args):
    """Report on a directory of Spark event logs."""
    yield EVENT_REPORTS[args.report](read_event_log_folder(spark, args.logs))


@commands.add("evidence", _RUNS, _LOGS)
def _report_evidence(spark, args):
    """Join each logged run to its event log metrics."""
    lines_df = read_event_log_folder(spark, args.logs)
    yield application_reports.join_runs_to_applications(
        read_run_log(spark, args.run_log), lines_df
    )


@commands.add(
    "ingest-events", _LOGS, option("--store", "root of the typed event tables")
)
def _ingest_events(spark, args):
    """Append event logs to typed tables."""
    yield ingest_events(read_event_log_folder(spark, args.logs), args.store)


@commands.add(
    "files",
    _report_option(choices=FILE_REPORTS),
    option("--folder", "listed recursively"),
)
def _report_files(spark, args):
    """Report on the files under a directory."""
    yield FILE_REPORTS[args.report](list_folder(spark, args.folder))


@commands.add(
    "query",
    option("name", "one of: %(choices)s", choices=all_queries(), metavar="NAME"),
    option("--data-dir", "folder with the input tables"),
)
def _query(spark, args):
    """Run a predefined query against a data directory."""
    yield all_queries()[args.name](spark, args.data_dir)
