"""Incrementally update stage progress from a stream of event-log lines."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    pmod,
    shiftright,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tripmill.operators.stage_reports import STAGE_KEY, stage_progress
from tripmill.sources.event_logs import LINE_KEY
from tripmill.streaming.merged_table import MergedTable

BUCKETS = 256
SLOTS_PER_BUCKET = 128

_RANGE_BITS = 16
_STAGES = (
    "app_id string, stage_id bigint, stage_attempt bigint, state string, planned_tasks bigint, "
    "ended_tasks bigint, succeeded_tasks bigint, max_task_ms bigint, bucket int"
)


def stage_table_writer(
    lines: DataFrame, table: str, progress: str, buckets: int = BUCKETS
) -> DataStreamWriter:
    """Build a writer that upserts each batch's changed stages into a table bucketed by application.

    Only the buckets of applications with new lines are rewritten, once per batch. Set `buckets`
    well above the number of concurrent applications, and keep it fixed for the table's lifetime.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _stage_table(batch_df.sparkSession, table).merge(
            batch_df, batch_id, _upsert_stages
        )

    return (
        stage_progress(lines, partial(first_arrivals, slots=buckets * SLOTS_PER_BUCKET))
        .withColumn("bucket", pmod(F.hash("app_id"), buckets))
        .writeStream.outputMode("update")
        .option("checkpointLocation", progress)
        .foreachBatch(upsert_batch)
    )


def read_stage_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by `stage_table_writer`."""
    return _stage_table(spark, table).read().drop("bucket")


def first_arrivals(
    events: DataFrame, slots: int = BUCKETS * SLOTS_PER_BUCKET
) -> DataFrame:
    """Deduplicate streaming events by application ID and line number, with no state expiry.

    The state is a bitmap with one bit per line. Spark adds milliseconds of overhead to each group
    passed to Python, far more than it takes to process a short log, so logs are hashed into `slots`
    and processed together. Keep `slots` fixed for the stream's lifetime. Each slot has one state
    row per range of 65,536 line numbers, which distributes a very large log across tasks. Non-key
    fields are serialized as JSON to preserve the precision of large integers.
    """
    offset_mask = (1 << _RANGE_BITS) - 1

    def group_indices_by_app(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        # A pandas groupby would merge IDs that differ only after a NUL character.
        indices_by_app = defaultdict(list)
        for row_index, app_id in enumerate(pdf["app_id"].tolist()):
            indices_by_app[app_id].append(row_index)
        return {
            app_id: np.array(row_indices)
            for app_id, row_indices in indices_by_app.items()
        }

    def deduplicate_group(
        _, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmaps_by_app = state.get[0] if state.exists else {}
        for pdf in pdf_iter:
            line_numbers = pdf["line_no"].to_numpy()
            unseen_indices = []
            for app_id, row_indices in group_indices_by_app(pdf).items():
                bitmap = bitmaps_by_app.get(app_id, b"\0")
                seen = np.unpackbits(
                    np.frombuffer(bitmap, np.uint8), count=offset_mask + 1
                )
                offsets, first_indices = np.unique(
                    line_numbers[row_indices] & offset_mask, return_index=True
                )
                unseen_indices.append(row_indices[first_indices[seen[offsets] == 0]])
                seen[offsets] = 1
                bitmaps_by_app[app_id] = np.packbits(seen).tobytes().rstrip(b"\0")
            yield pdf[[*LINE_KEY, "fields"]].iloc[np.concatenate(unseen_indices)]
        state.update((bitmaps_by_app,))

    payload_schema = events.drop(*LINE_KEY).schema
    keyed_df = events.select(
        pmod(F.hash("app_id"), slots).alias("slot"),
        shiftright("line_no", _RANGE_BITS).alias("range"),
        *LINE_KEY,
        to_json(struct(*payload_schema.names)).alias("fields"),
    )
    deduplicated_df = keyed_df.groupBy("slot", "range").applyInPandasWithState(
        deduplicate_group,
        "app_id string, line_no bigint, fields string",
        "seen map<string, binary>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.select(
        *LINE_KEY, inline(array(from_json("fields", payload_schema)))
    )


def _stage_table(spark: SparkSession, table: str) -> MergedTable:
    return MergedTable(spark, table, StructType.fromDDL(_STAGES), "bucket")


def _upsert_stages(stored: DataFrame, changed: DataFrame) -> DataFrame:
    return stored.join(changed, STAGE_KEY, "left_anti").unionByName(changed)
