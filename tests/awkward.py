"""Generators for small edge-case tables: nulls, NaN, ties, duplicates, hot keys and malformed lines.

All data, including the corrupted text, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    INF,
    NAN,
    make_event_log_rows,
    make_plan_node,
    make_sql_plan_event,
    make_stage_completed_event,
    make_task_end_event,
    trip,
)

_SOURCE_FILES = [
    "trips_2025-01.parquet",
    "trips_2025-08.parquet",
    "Trips 100%/é=2024-13_2025-12",
    "",
]
_PICKUP_TIMES = [
    None,
    "1969-12-31 23:59:59.999999",
    "1994-12-31 12:00",
    "2025-01-24 00:00",
    "2025-01-25 07:00",
    "2025-01-31 23:59:59.999999",
    "2025-02-01 00:00",
    "2025-03-09 02:30",
    "2025-11-02 01:30",
    "2025-11-30 23:59:59",
    "2025-12-01 00:00",
    "2025-12-31 23:00",
    "2088-02-29 10:00",
]
_IDS = [None, -7, 0, 2, 3, 4, 5, 6, 7, 8, 99, 2**62, 1, 1, 1, 1, 1, 1]
_ZONES = [
    (1, "North", "Alpha", "Core"),
    (2, "South", "Beta", "Ring"),
    (3, "South", "Beta", "Ring"),
    (4, "South", "beta ", None),
    (4, "South", "beta ", None),
    (5, "South", "Café", "Core"),
    (5, "SOUTH", None, "Core"),
    (6, "South", "Café", "Core"),
    (7, None, None, None),
    (8, "South", None, "N/A"),
    (-7, "", "", ""),
    (50, "Unused", "\U0001f695", "Core"),
    (51, "Unused", "Ａ", "Core"),
    (51, "Unused", "Ａ", "Ring"),
]
_ZONE_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    "1,North,Alpha,Core",
    '2,"South","Beta, the ""new"" one",Ring',
    "LocationID,only two",
    '"LocationID",bro"ken',
    "",
    "   ",
    "\t",
    "4,South,beta ,",
    '"005",South,Café,Core',
    '7,"",,""',
    "60,New,First,Core",
    '60,New,"""",N/A',
    "60,New,Too,Many,Fields",
    "3,Too few",
    '3,South,"Unclosed,Ring',
    '3,So"uth,Beta,Ring',
    '3,"South"x,Beta,Ring',
    '3, "South",Beta,Ring',
    " 3,South,Beta,Ring",
    "-3,South,Beta,Ring",
    "3.0,South,Beta,Ring",
    "٣,South,Beta,Ring",
    "999999999999999999,Far,Longest id,Ring",
    "9999999999999999999,Far,Too long,Ring",
    "61,Back\\slash,Ends in a line break,Ring\n",
    '62,Long,"' + 'ab,""' * 20_000 + '",Ring',
    ",,,",
]
_MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "plain text about SparkListenerTaskEnd",
    '[{"Event":"SparkListenerApplicationEnd","Timestamp":5}]',
    '{"Event":"SparkListenerApplicationEnd","Timestamp":5} and more',
    '{"Event":"SparkListenerApplicationEnd"}{"Event":"SparkListenerApplicationEnd"}',
    '{"Event":"SparkListenerApplicationEnd"},{"Event":"SparkListenerApplicationEnd"}',
    '{"Event":"SparkListenerApplicationEnd"},"Timestamp":5',
    '{"Event":"X"}],"y":[',
    '{"Event":"X"}],"whole":true}',
    '{"Event":"X"},{}]}',
    "{'Event':'SparkListenerApplicationEnd'}",
    '{"Event":"SparkListenerTaskEnd","Task Info":{"Index":tru},"Stage ID":1}',
    '{"event":"SparkListenerTaskEnd"}',
    '{"Event":5}',
    "{}",
    '{"Event":"Unknown","Nested":{"Event":"SparkListenerTaskEnd"}}',
    ' {"Event":"SparkListener\\u0054askEnd","Stage ID":1,"Stage Attempt ID":0}\t',
]
_APP_NAMES = ["job-a", "job-a", "job-b", "job-B", "two-part-a", "two-part-", "plain"]
_EPOCH = datetime(1970, 1, 1)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    trips = _generate_trips(rng, 500, _SOURCE_FILES)
    unchanged_trips = [
        row for row in trips if row[0] in _SOURCE_FILES[1:3] and rng.random() < 0.5
    ]
    tables = {
        "trips": trips,
        "trip_updates": unchanged_trips
        + unchanged_trips[:5]
        + _generate_trips(rng, 30, [_SOURCE_FILES[1], "trips_2026-01.parquet"]),
        "zones": _ZONES,
        "zone_lines": list(enumerate(_ZONE_LINES, 1)),
        "event_lines": _generate_event_lines(rng),
        "run_log": _generate_run_log(rng),
        "file_listing": _generate_file_listing(rng),
    }
    tables["sweep_log"] = _generate_run_log(rng) + tables["run_log"][:40]
    tables["run_inputs"] = _generate_run_inputs(
        rng, tables["run_log"] + tables["sweep_log"]
    )
    tables["event_lines"] += _generate_setup_lines(rng)
    return tables


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _generate_trips(rng: Random, count: int, source_files: list[str]) -> list[tuple]:
    def random_amount() -> float | None:
        if rng.random() < 0.12:
            return rng.choice([None, NAN, INF, -INF, 0.0, -0.0, -4.5, 1e9])
        return rng.randrange(1, 60) / 4

    rows = [
        trip(
            rng.choice(_PICKUP_TIMES),
            rng.choice(_IDS),
            *(random_amount() for _ in range(4)),
            source_file=rng.choice(source_files),
            dolocationid=rng.choice([*_IDS, 1234]),
            passenger_count=rng.choice([None, 1, 2]),
            store_and_fwd_flag=rng.choice([None, "N", "n", "N ", ""]),
            airport_fee=rng.choice([None, 0.0, -0.0, NAN]),
            cbd_congestion_fee=rng.choice([None, 0.75]),
        )
        for _ in range(count)
    ]
    cross_file_duplicates = [
        (rng.choice(source_files), *row[1:]) for row in rows[: count // 10]
    ]
    cross_vendor_duplicates = [(row[0], 2, *row[2:]) for row in rows[: count // 20]]
    return _with_duplicates(rng, rows + cross_file_duplicates + cross_vendor_duplicates)


def _corrupt_fields(rng: Random, value: object) -> object:
    """Return a copy with a few fields, at any depth, randomly dropped or changed to another type."""
    if rng.random() < 0.04:
        return rng.choice([None, "7", 7, 7.5, True, [7], {"a": 7}, 2**70])
    if isinstance(value, dict):
        return {
            key: _corrupt_fields(rng, value[key])
            for key in value
            if rng.random() > 0.03
        }
    return (
        [_corrupt_fields(rng, item) for item in value]
        if isinstance(value, list)
        else value
    )


def _generate_plan(rng: Random, depth: int) -> dict:
    name = rng.choice(
        ["SortMergeJoin", "BroadcastHashJoin", "Exchange", "Joined", "Project"]
    )
    children = [
        _generate_plan(rng, depth - 1) for _ in range(rng.randint(1, 2) if depth else 0)
    ]
    return make_plan_node(name, *children) | {"metadata": {"nodeName": "NotANodeJoin"}}


def _generate_event(rng: Random) -> dict:
    def random_int(limit: int = 4) -> int:
        return rng.randrange(limit)

    def random_size() -> int:
        return rng.choice([0, 0, 100, random_int(10**7)])

    if rng.random() < 0.6:
        launch_time = random_int(6) * 20_000 - 40_000
        return make_task_end_event(
            rng.choice([1, 1, 1, random_int(6)]),
            launch_time,
            launch_time + rng.choice([-5, 0, 10, 10, 11, 30, 31, 20_000, 80_000]),
            attempt=random_int(5) // 4,
            reason=rng.choice(["Success"] * 5 + ["success", "TaskKilled"]),
            index=random_int(12),
            executor=rng.choice(["0", "0", "0 ", "1"]),
            **{
                metric: random_size()
                for metric in ("read", "remote", "local", "written", "spilled")
            },
        )
    stage_event = make_stage_completed_event(
        random_int(12), rng.choice([-3, 0, 5, 5, 10]), [random_int(14) for _ in "abc"]
    )
    spark_properties = {
        "spark.sql.adaptive.enabled": rng.choice([" TRUE ", "false", "true\t", ""]),
        "spark.sql.shuffle.partitions": rng.choice(["32", "032", 32]),
        rng.choice(
            ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.ENABLED"]
        ): "-1",
    }
    job_fields = {
        "Job ID": random_int(),
        "Submission Time": random_int(50),
        "Completion Time": random_int(99),
    }
    return rng.choice(
        [
            stage_event,
            stage_event,
            stage_event | {"Event": "SparkListenerStageSubmitted"},
            make_stage_completed_event(random_int(), 7, **{"Failure Reason": "lost"}),
            job_fields
            | {
                "Event": "SparkListenerJobStart",
                "Stage IDs": [random_int(6) for _ in "abc"],
            },
            job_fields | {"Event": "SparkListenerJobEnd"},
            {
                "Event": "SparkListenerEnvironmentUpdate",
                "Spark Properties": spark_properties,
            },
            make_sql_plan_event(random_int(2), _generate_plan(rng, 3)),
            make_sql_plan_event(
                random_int(2), _generate_plan(rng, 3), "AdaptiveExecutionUpdate"
            ),
        ]
    )


def _generate_event_lines(rng: Random) -> list[tuple]:
    logs = {"only broken": _MALFORMED_LINES[:4], "mixed": _MALFORMED_LINES}
    for app_index in range(30):
        events = [
            _generate_event(rng)
            for _ in range(400 if app_index == 0 else rng.randrange(40))
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            app_name = rng.choice(_APP_NAMES)
            timestamp = rng.randrange(-3, 8) * 10
            start_event = {
                "Event": "SparkListenerApplicationStart",
                "App Name": app_name,
                "Timestamp": timestamp,
            }
            events.append(start_event)
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            timestamp = rng.choice([10**15, *range(-10, 130, 10)])
            events.append(
                {"Event": "SparkListenerApplicationEnd", "Timestamp": timestamp}
            )
        shuffled = rng.sample(events, len(events))
        lines = [json.dumps(_corrupt_fields(rng, event)) for event in shuffled]
        trim_lengths = [
            rng.choice([1, 2, 30]) if rng.random() < 0.03 else 0 for _ in lines
        ]
        logs[f"app-{app_index}"] = [
            line[: len(line) - n_chars] for line, n_chars in zip(lines, trim_lengths)
        ]
    return _with_duplicates(rng, make_event_log_rows(logs))


def _generate_run_log(rng: Random) -> list[tuple]:
    job_variants = (
        [("job", "a")] * 12
        + [("job", "b")] * 4
        + [("job", "B"), ("two", "part-a"), ("", "")]
    )
    rows = [
        (
            _EPOCH + timedelta(microseconds=rng.randrange(-4, 14) * 10_000 + offset),
            *rng.choice(job_variants),
            rng.choice(
                [None, NAN, INF, -1.0, 0.0, 1.0, 2.0, 2.0, 2.5, 3.0, 3.001, 9.0]
            ),
            rng.choice([None, 1]),
            rng.choice([None, "", 'a "note",\nin two lines']),
        )
        for offset in rng.choices([0, -1, 999, 1000], k=300)
    ]
    rare_variants = [("0s", 3, 0.0), ("one", 1, 1.0), ("two", 2, 2.0), ("z", 3, 3.0)]
    rare_rows = [
        (_EPOCH + timedelta(days=day), "rare", variant, seconds, None, None)
        for variant, n_runs, seconds in rare_variants
        for day in range(n_runs)
    ]
    return _with_duplicates(rng, rows + rare_rows)


def _generate_run_inputs(rng: Random, runs: list[tuple]) -> list[tuple]:
    run_keys = sorted({run[:3] for run in runs}) + [
        (_EPOCH - timedelta(days=1), "job", "a")
    ]
    rows = [
        (*key, path, rng.choice([0, 2**30, 2**30, 2**30, 2**31]))
        for key in run_keys
        for path in rng.choice([[], *[["/a", "/b"]] * 4, ["/a", "/A", "/a"], ["/b"]])
    ]
    return _with_duplicates(rng, rows)


def _generate_setup_lines(rng: Random) -> list[tuple]:
    """Generate extra event log lines covering resources, SQL execution jobs and task run times."""

    def random_event() -> dict:
        spark_properties = {"spark.executor.memory": rng.choice(["1g", "1g", "1G"])}
        job_properties = {"spark.sql.execution.id": rng.choice(["0", "1", "01", 1])}
        task_event = make_task_end_event(
            rng.randrange(6, 9), rng.randrange(-40, 90), rng.randrange(120)
        )
        task_event["Task Metrics"]["Executor Run Time"] = rng.randrange(40)
        return rng.choice(
            [
                {"Event": "SparkListenerLogStart", "Spark Version": rng.choice("4443")},
                {
                    "Event": "SparkListenerEnvironmentUpdate",
                    "Spark Properties": spark_properties,
                },
                {
                    "Event": "SparkListenerExecutorAdded",
                    "Executor ID": rng.choice(["0", "0", "1", None]),
                    "Executor Info": {"Total Cores": rng.choice([2, 2, 4, None])},
                },
                {
                    "Event": "SparkListenerJobStart",
                    "Properties": job_properties,
                    "Stage IDs": [1, 7, 8],
                },
                task_event,
            ]
        )

    rows = [
        (f"app-{app_index}", line_no, json.dumps(_corrupt_fields(rng, random_event())))
        for app_index in range(30)
        for line_no in rng.sample(
            [*range(-9, 0), *range(2**40, 2**40 + 9)], app_index % 9
        )
    ]
    return _with_duplicates(rng, rows)


def _generate_file_listing(rng: Random) -> list[tuple]:
    folders = ["/a/hot/"] * 6 + ["", "/", "//", "/a//b/", "/A/é x/", "/t.parquet/"]
    folders += ["/a/_temporary/0/", "/p/m=1/d=/", "/p/.spark-staging-1/m=2/", "/q/=1/"]
    stems = ["part-", "part-", "Part-", "Ａ", "\U0001f695", ".hidden"]
    suffixes = [".parquet"] * 5 + [".PARQUET", ".parquet.crc", "/"]
    sizes = [0, 1, 40_000_000, 67_108_864, 134_217_727, 134_217_728, 2**40]
    success_markers = [
        (f"{folder}_SUCCESS", 0, _EPOCH) for folder in ("/a/hot/", "/a/_temporary/0/")
    ]
    return success_markers + [
        (
            f"{rng.choice(folders)}{rng.choice(stems)}{file_index}{rng.choice(suffixes)}",
            rng.choice(sizes),
            _EPOCH + timedelta(days=rng.randrange(20_000)),
        )
        for file_index in range(300)
    ]
