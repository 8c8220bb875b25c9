"""Joins and exchanges in the physical plans that Spark logs for SQL executions, and their cost."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
)

from tripmill.functions.plan_trees import extract_joins_and_exchanges
from tripmill.functions.tasks import SHUFFLE_READ_FIELDS, shuffle_read_bytes
from tripmill.plans.lineage import materialize
from tripmill.sources.event_logs import (
    JOB_START,
    SQL_PLAN_EVENT_SUFFIXES,
    TASK_END,
    filter_lines_by_event_type,
    parse_lines,
    read_events,
)

_EXECUTION_KEY = ["app_id", "execution_id"]


def _get_initial_and_final_nodes(lines: DataFrame) -> DataFrame:
    is_plan_event = reduce(or_, map(col("event").endswith, SQL_PLAN_EVENT_SUFFIXES))
    plans = (
        parse_lines(
            filter_lines_by_event_type(lines, SQL_PLAN_EVENT_SUFFIXES),
            ["execution_id", "plan"],
        )
        .filter(is_plan_event & isnotnull("execution_id") & isnotnull("plan"))
        .withColumn("nodes", extract_joins_and_exchanges(col("line")))
    )
    return plans.groupBy(*_EXECUTION_KEY).agg(
        min_by("nodes", "line_no").alias("first"),
        max_by("nodes", "line_no").alias("final"),
    )


def join_changes(lines: DataFrame) -> DataFrame:
    """Count each join and exchange type in the initial and final plans of each SQL execution."""

    def count_occurrences(nodes_column: str) -> Column:
        return size(F.filter(nodes_column, lambda name: name == col("node_name"))).cast(
            "bigint"
        )

    plan_nodes = _get_initial_and_final_nodes(lines)
    return plan_nodes.withColumn(
        "node_name", explode(array_union("first", "final"))
    ).select(
        *_EXECUTION_KEY,
        "node_name",
        count_occurrences("first").alias("first_count"),
        count_occurrences("final").alias("final_count"),
    )


def get_final_join_types(lines: DataFrame) -> DataFrame:
    """Return the join types in each SQL execution's final plan as the sorted array `joins`."""
    join_types = array_distinct(F.filter("final", lambda name: name.endswith("Join")))
    return _get_initial_and_final_nodes(lines).select(
        *_EXECUTION_KEY, sort_array(join_types).alias("joins")
    )


def join_strategy_cost(lines: DataFrame) -> DataFrame:
    """Return the final join types and the job, task, shuffle and spill totals per SQL execution.

    A stage shared by several jobs is attributed to the first. Task metrics are aggregated per
    stage before any join.
    """
    write_metrics = ["shuffle_write_bytes", "disk_spill_bytes"]
    stage_key = ["app_id", "stage_id"]
    fields = [
        "job_execution",
        "stage_ids",
        "stage_id",
        *SHUFFLE_READ_FIELDS,
        *write_metrics,
    ]
    events = materialize(read_events(lines, [JOB_START, TASK_END], fields))
    job_starts = events.filter(col("event") == JOB_START)
    stage_executions = (
        job_starts.withColumn("stage_id", explode("stage_ids"))
        .groupBy(*stage_key)
        .agg(min_by("job_execution", "line_no").alias("job_execution"))
    )
    cost_metrics = ["tasks", "shuffle_read_bytes", *write_metrics]
    stage_totals = (
        events.filter(col("event") == TASK_END)
        .select(*stage_key, lit(1).alias("tasks"), shuffle_read_bytes(), *write_metrics)
        .groupBy(*stage_key)
        .agg(*(F.sum(name).alias(name) for name in cost_metrics))
    )
    jobs = job_starts.select("app_id", "job_execution", lit(1).alias("jobs"))
    execution_totals = (
        jobs.unionByName(
            stage_totals.join(stage_executions, stage_key), allowMissingColumns=True
        )
        .groupBy("app_id", "job_execution")
        .agg(*(F.sum(name).alias(name) for name in ["jobs", *cost_metrics]))
    )
    return (
        get_final_join_types(lines)
        .withColumn("job_execution", col("execution_id").cast("string"))
        .join(execution_totals, ["app_id", "job_execution"], "left")
        .select(
            *_EXECUTION_KEY,
            array_join("joins", ",").alias("join_types"),
            "jobs",
            *cost_metrics,
        )
        .fillna(0)
    )
