"""Tests for temporary storage and safe table overwrites."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import parquet_files
from tests.comparison import assert_rows_equal
from tests.interruptions import SimulatedCrash, stop_while_overwriting
from tripmill.plans.lineage import workspace
from tripmill.sources import storage
from tripmill.sources.tables import create_local_dataframe
from tripmill.streaming.merged_table import MergedTable


def test_temp_folders_are_unique_and_under_checkpoint_root(spark):
    first = storage.create_temp_folder(spark, "test")
    second = storage.create_temp_folder(spark, "test")
    assert first != second
    assert Path(first).parent == Path(storage.ensure_checkpoint_root(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_root(SimpleNamespace(conf={}, sparkContext=sc))


@pytest.mark.parametrize(
    ("output", "other", "overlaps"),
    [
        ("/data/raw2", "/data/raw", False),
        ("/data/x/../raw/", "file:/data/raw", True),
        ("/data/raw", "/data/raw/*.parquet", True),
        ("/data/daily", "/data/trips_*.parquet", False),
        ("/", "/data/raw", True),
    ],
)
def test_detects_overlapping_paths(spark, output, other, overlaps):
    if overlaps:
        with pytest.raises(ValueError, match="overlaps"):
            storage.require_disjoint_paths(spark, output, other)
    else:
        storage.require_disjoint_paths(spark, output, other)


def test_workspace_removes_tables_and_restores_config_on_exit(spark):
    original_conf = dict(spark.conf.getAll)
    with workspace(spark) as ws:
        assert ws.store(spark.range(9).repartition(2)).count == 9
        assert parquet_files(ws.folder)
    assert not parquet_files(ws.folder) and dict(spark.conf.getAll) == original_conf


@pytest.fixture
def totals(spark, tmp_path) -> MergedTable:
    schema = StructType.fromDDL("key string, value bigint, part string")
    return MergedTable(spark, str(tmp_path / "totals"), schema, "part")


def add(table: MergedTable, batch: int, *rows: tuple) -> DataFrame:
    def sum_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.union(updates_df)
            .groupBy("key", "part")
            .agg(F.sum("value").alias("value"))
        )

    return table.merge(
        create_local_dataframe(table.spark, rows, table.schema), batch, sum_by_key
    )


def test_merge_rewrites_and_returns_only_affected_partitions(totals):
    add(totals, 0, (None, 1, "a"), ("x", 2, "a"), ("y", 3, "b"))
    unaffected_files = parquet_files(f"{totals.path}/part=b")
    affected_rows = [(None, 11, "a"), ("x", 2, "a"), ("z", 4, "c")]
    assert_rows_equal(add(totals, 1, (None, 10, "a"), ("z", 4, "c")), affected_rows)
    assert_rows_equal(add(totals, 2), [])
    assert_rows_equal(totals.read(), [*affected_rows, ("y", 3, "b")])
    assert parquet_files(f"{totals.path}/part=b") == unaffected_files


def test_batch_replay_is_idempotent_after_crash_or_commit(totals):
    updates = ("x", 10, "a"), ("x", 10, "b")
    add(totals, 0, ("x", 1, "a"), ("y", 2, "a"))
    add(totals, 1, *updates)
    with stop_while_overwriting("tripmill.streaming.merged_table"), pytest.raises(
        SimulatedCrash
    ):
        add(totals, 2, *updates)
    add(totals, 2, *updates)
    add(totals, 2, *updates)
    assert_rows_equal(totals.read(), [("x", 21, "a"), ("y", 2, "a"), ("x", 20, "b")])
