"""Builders for synthetic test rows, tables and event log lines."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.sources import schemas
from tripmill.sources.tables import INPUT_TABLES, create_local_dataframe, table_path

NAN, INF = float("nan"), float("inf")
ZONES = [
    (1, "North", "Alpha", "Core"),
    (2, "South", "Beta", "Ring"),
    (3, "South", "Beta", "Ring"),
    (4, "East", "Gamma", "Outer"),
]


def trip(
    pickup: str | datetime | None = "2025-01-31 08:00",
    location: int | None = 1,
    distance: float | None = 1.0,
    fare: float | None = 10.0,
    tip: float | None = 1.0,
    total: float | None = 12.0,
    **others: object,
) -> tuple:
    """Build a row matching the trip schema. Columns with no value or default are null."""
    values = {
        "source_file": "trips_2025-01.parquet",
        "tpep_pickup_datetime": (
            datetime.fromisoformat(pickup) if type(pickup) is str else pickup
        ),
        "pulocationid": location,
        "trip_distance": distance,
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": total,
        **others,
    }
    return tuple(values.get(name) for name in schemas.TRIPS.names)


def make_trips_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, schemas.TRIPS)


def make_zones_df(
    spark: SparkSession, rows: Iterable[tuple] = tuple(ZONES)
) -> DataFrame:
    return create_local_dataframe(spark, rows, schemas.ZONES)


def make_arrow_table(
    rows: Iterable[tuple], schema: StructType = schemas.TRIPS
) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet_file(
    path: Path, rows: Iterable[tuple], schema: StructType = schemas.TRIPS
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        write_parquet_file(
            Path(table_path(str(folder), name)), rows, INPUT_TABLES[name]
        )
    return str(folder)


def parquet_files(folder: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under `folder`."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def make_task_end_event(
    stage: int | None = 0,
    launch: int | None = 0,
    finish: int | None = 10,
    *,
    attempt: int = 0,
    reason: str = "Success",
    index: int = 0,
    executor: str = "0",
    read: int = 0,
    remote: int = 0,
    local: int = 0,
    written: int = 0,
    spilled: int = 0,
) -> dict:
    return {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage,
        "Stage Attempt ID": attempt,
        "Task End Reason": {"Reason": reason},
        "Task Info": {
            "Task ID": index,
            "Index": index,
            "Launch Time": launch,
            "Finish Time": finish,
            "Executor ID": executor,
        },
        "Task Metrics": {
            "Memory Bytes Spilled": 2 * spilled,
            "Disk Bytes Spilled": spilled,
            "Input Metrics": {"Bytes Read": read},
            "Shuffle Read Metrics": {
                "Remote Bytes Read": remote,
                "Local Bytes Read": local,
            },
            "Shuffle Write Metrics": {"Shuffle Bytes Written": written},
        },
    }


def make_stage_completed_event(
    stage: int, duration_ms: int, parents: Iterable[int] = (), **overrides: object
) -> dict:
    return {
        "Event": "SparkListenerStageCompleted",
        "Stage Info": {
            "Stage ID": stage,
            "Stage Attempt ID": 0,
            "Number of Tasks": 4,
            "Parent IDs": list(parents),
            "Submission Time": 1000,
            "Completion Time": 1000 + duration_ms,
            **overrides,
        },
    }


def make_plan_node(name: str, *children: dict) -> dict:
    return {
        "nodeName": name,
        "simpleString": '"nodeName":"FakeJoin"',
        "children": list(children),
    }


def make_sql_plan_event(
    execution_id: int, plan: dict, event_type: str = "ExecutionStart"
) -> dict:
    return {
        "Event": f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event_type}",
        "executionId": execution_id,
        "sparkPlanInfo": plan,
    }


def make_event_log_rows(logs: Mapping[str, Iterable[dict | str]]) -> list[tuple]:
    """Build `event_lines` rows from each application's events. Strings are used as raw lines."""
    return [
        (app_id, line_no, event if isinstance(event, str) else json.dumps(event))
        for app_id, events in logs.items()
        for line_no, event in enumerate(events, 1)
    ]


def make_event_lines_df(spark: SparkSession, **logs: Iterable[dict | str]) -> DataFrame:
    return create_local_dataframe(spark, make_event_log_rows(logs), schemas.EVENT_LINES)
