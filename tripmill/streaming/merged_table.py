"""A Parquet table that supports exactly-once merges of streaming micro-batches.

Each partition is double-buffered across two `side` subdirectories. A batch reads the active side of
each affected partition and writes the merged rows, tagged with its batch ID, to the inactive side.
The merged rows are therefore written only once, and a batch replayed after a restart still reads
the same previous version.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tripmill.sources.tables import overwrite_partitions, read_or_empty

_VERSION_FIELDS = [StructField("batch", LongType()), StructField("side", IntegerType())]


@dataclass(frozen=True)
class MergedTable:
    """A table with `schema` at `path`, partitioned by the non-null column named by `partition`."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self) -> DataFrame:
        """Return the rows as of the latest batch."""
        stored_df = self._stored()
        return self._on_sides(stored_df, self._latest_sides(stored_df))

    def merge(
        self,
        changes: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite the partitions present in `changes` with `merge_fn(existing_rows, changes)`.

        Returns the merged rows of those partitions. `changes` is cached to avoid recomputation.
        """
        partition_col = col(self.partition)
        changes.persist()
        try:
            affected_partitions = [
                row[0] for row in changes.select(partition_col).distinct().collect()
            ]
            previous_df = self._stored().filter(
                partition_col.isin(affected_partitions) & (col("batch") < batch_id)
            )
            old_sides = self._latest_sides(previous_df)
            new_sides = {
                value: 1 - old_sides.get(value, 1) for value in affected_partitions
            }
            side_col = partition_col.isin(
                [value for value in affected_partitions if new_sides[value]]
            ).cast("int")
            merged_df = merge_fn(self._on_sides(previous_df, old_sides), changes)
            versioned_df = merged_df.withColumns(
                {"batch": lit(batch_id).cast("bigint"), "side": side_col}
            )
            partition_keys = self.partition, "side"
            overwrite_partitions(
                versioned_df.hint("rebalance", *partition_keys),
                self.path,
                *partition_keys
            )
        finally:
            changes.unpersist()
        return self._on_sides(self._stored(), new_sides)

    def _stored(self) -> DataFrame:
        return read_or_empty(
            self.spark, self.path, StructType([*self.schema, *_VERSION_FIELDS])
        )

    def _latest_sides(self, df: DataFrame) -> dict[object, int]:
        return dict(df.groupBy(self.partition).agg(max_by("side", "batch")).collect())

    def _on_sides(self, df: DataFrame, sides: dict[object, int]) -> DataFrame:
        partition_col = col(self.partition)
        side_one_partitions = [value for value in sides if sides[value]]
        predicate = partition_col.isin(list(sides)) & (
            col("side") == partition_col.isin(side_one_partitions).cast("int")
        )
        return df.filter(predicate).select(*self.schema.names)
