"""Lineage truncation that tolerates executor loss."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmill.sources.storage import (
    ensure_checkpoint_root,
    create_temp_folder,
    staging_folder,
)
from tripmill.sources.tables import overwrite_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: Mapping[str, Any]


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a Parquet table in the shared checkpoint folder and read it back.

    Unlike a checkpoint, the table gives the optimizer an accurate size and allows column pruning.
    """
    return overwrite_table(rows, create_temp_folder(rows.sparkSession, "table"))


def store(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize `rows`, collecting the row count and aggregate `metrics` during the write."""
    return _write_with_metrics(materialize, rows, metrics)


def _write_with_metrics(
    write: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: Mapping[str, Column],
) -> MaterializedTable:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    written_df = write(
        rows.observe(observation, F.count("*").alias("_count"), *metric_cols)
    )
    metric_values = dict(observation.get)
    return MaterializedTable(written_df, metric_values.pop("_count"), metric_values)


@dataclass(frozen=True)
class Workspace:
    """Temporary storage for the intermediate tables of a multi-step job."""

    folder: str

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a table and clean up its shuffle files immediately.

        Spark would otherwise keep them until garbage collection, so the job would need disk space
        for all of its steps combined rather than just the largest.
        """
        conf = rows.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
        conf.set(_SHUFFLE_CLEANUP_CONF, True)
        try:
            return overwrite_table(
                rows, f"{self.folder}/{uuid.uuid4().hex}", compression="zstd"
            )
        finally:
            if previous_value is None:
                conf.unset(_SHUFFLE_CLEANUP_CONF)
            else:
                conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    def store(self, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        """Materialize `rows`, collecting the row count and aggregate `metrics` during the write."""
        return _write_with_metrics(self.materialize, rows, metrics)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace in the shared checkpoint folder and delete its tables on exit."""
    with staging_folder(spark, create_temp_folder(spark, "work")) as folder:
        yield Workspace(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint folder."""
    ensure_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
