"""Critical path analysis: the longest path through the stage DAG that ends at each stage.

Parents have lower ids than their children, so id order is topological and one pass is enough. To
keep that pass small for any application size, stages are split in id order into blocks of bounded
size. All blocks are processed in parallel. A block is recomputed and rewritten only if an incoming
path from an earlier block has changed.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    min_by,
    struct,
)

from tripmill.functions.numbers import int_div
from tripmill.plans.joins import join_lookup
from tripmill.plans.lineage import materialize, store
from tripmill.plans.ordering import with_exclusive_running_sum
from tripmill.sources.event_logs import STAGE_COMPLETED, read_events
from tripmill.sources.tables import create_local_dataframe

_PATH_SCHEMA = "path_ms bigint, critical_parent bigint, path_stages int"
_BLOCK_KEY = ["app_id", "block"]
_STAGE_KEY = [*_BLOCK_KEY, "stage_id"]
_STAGE_KEY_SCHEMA = "app_id string, block bigint, stage_id bigint"


def critical_paths(lines: DataFrame, block_stages: int = 100_000) -> DataFrame:
    """Compute each stage's duration across all attempts and the longest path that ends at it."""
    completed_stages = _read_completed_stages(lines).withColumn("one", lit(1))
    numbered = with_exclusive_running_sum(
        completed_stages, ["app_id"], ["stage_id"], "one", "number"
    )
    stages = materialize(
        numbered.withColumn("block", int_div(col("number"), block_stages))
    )
    cross_block_edges = store(
        stages.withColumn(
            "first", F.min("stage_id").over(Window.partitionBy(*_BLOCK_KEY))
        )
        .select(*_STAGE_KEY, "first", explode("parents").alias("critical_parent"))
        .filter(col("critical_parent") < col("first"))
    )
    incoming_paths = create_local_dataframe(
        lines.sparkSession, [], f"{_STAGE_KEY_SCHEMA}, {_PATH_SCHEMA}"
    )
    paths = _compute_block_paths(stages, incoming_paths)
    while cross_block_edges.count:
        previous_incoming = incoming_paths
        incoming_paths = materialize(
            _get_longest_incoming_paths(cross_block_edges.rows, paths)
        )
        stale_blocks = store(
            incoming_paths.subtract(previous_incoming).select(*_BLOCK_KEY).distinct()
        )
        if not stale_blocks.count:
            break
        recomputed_paths = _compute_block_paths(
            stages.join(stale_blocks.rows, _BLOCK_KEY, "left_semi"), incoming_paths
        )
        paths = paths.join(stale_blocks.rows, _BLOCK_KEY, "left_anti").unionByName(
            recomputed_paths
        )
    return paths.drop("block")


def _read_completed_stages(lines: DataFrame) -> DataFrame:
    fields = ["info_stage_id", "stage_submitted_ms", "stage_completed_ms", "parent_ids"]
    stage_id = col("info_stage_id")
    attempt_ms = greatest(col("stage_completed_ms") - col("stage_submitted_ms"), lit(0))
    parents = F.filter("parent_ids", lambda parent_id: parent_id < stage_id)
    return (
        read_events(lines, [STAGE_COMPLETED], fields)
        .filter(stage_id.isNotNull())
        .groupBy("app_id", stage_id.alias("stage_id"))
        .agg(
            F.sum(attempt_ms).alias("stage_ms"),
            array_distinct(flatten(collect_set(parents))).alias("parents"),
        )
    )


def _get_longest_incoming_paths(
    cross_block_edges: DataFrame, paths: DataFrame
) -> DataFrame:
    """Return each stage's longest known path among its parents in earlier blocks."""
    parent_paths = paths.select(
        "app_id", col("stage_id").alias("critical_parent"), "path_ms", "path_stages"
    )
    path = struct("path_ms", "critical_parent", "path_stages")
    longest_path = min_by(path, struct(-col("path_ms"), "critical_parent")).alias(
        "chain"
    )
    candidates = join_lookup(
        cross_block_edges, parent_paths, ["app_id", "critical_parent"]
    ).dropna(subset=["path_ms"])
    return (
        candidates.groupBy(*_STAGE_KEY).agg(longest_path).select(*_STAGE_KEY, "chain.*")
    )


def _compute_block_paths(stages: DataFrame, incoming_paths: DataFrame) -> DataFrame:
    def compute_longest_paths(block: pa.Table) -> pa.Table:
        block = block.sort_by("stage_id")
        stage_ids = block["stage_id"].to_numpy()
        stage_ms = block["stage_ms"].to_numpy()
        path_columns = ["path_ms", "critical_parent", "path_stages"]
        path_ms, critical_parent, path_stages = (
            block[name].fill_null(0).to_numpy().copy() for name in path_columns
        )

        parent_lists = block["parents"].combine_chunks()
        parent_ids = parent_lists.flatten().to_numpy()
        is_in_block = np.isin(parent_ids, stage_ids)
        parent_indices = np.searchsorted(stage_ids, parent_ids[is_in_block])
        child_indices = parent_lists.value_parent_indices().to_numpy()[is_in_block]
        for i, (start, end) in enumerate(
            pairwise(np.searchsorted(child_indices, range(len(stage_ids) + 1)))
        ):
            for parent in parent_indices[start:end]:
                if not path_stages[i] or (-path_ms[parent], stage_ids[parent]) < (
                    -path_ms[i],
                    critical_parent[i],
                ):
                    path_ms[i], path_stages[i] = path_ms[parent], path_stages[parent]
                    critical_parent[i] = stage_ids[parent]
            path_ms[i] += stage_ms[i]
            path_stages[i] += 1

        stage_table = block.select([*_STAGE_KEY, "stage_ms"])
        path_arrays = [
            path_ms,
            pa.array(critical_parent, mask=path_stages == 1),
            path_stages,
        ]
        return pa.table(
            [*stage_table.columns, *path_arrays],
            [*stage_table.column_names, *path_columns],
        )

    blocks = stages.join(incoming_paths, _STAGE_KEY, "left").groupBy(*_BLOCK_KEY)
    return materialize(
        blocks.applyInArrow(
            compute_longest_paths,
            f"{_STAGE_KEY_SCHEMA}, stage_ms bigint, {_PATH_SCHEMA}",
        )
    )
