"""Ordered window calculations over groups that may be too large for one task.

A window partitioned by group would sort a skewed group in a single task. Instead, the data is
range-partitioned into consecutive slices. Windows run within each slice, and the small amount of
state needed from preceding slices is propagated separately. Group keys must not be null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from tripmill.plans.lineage import store

SLICE_COLUMN = "_slice"


def exclusive_running_sum(
    value: str, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Return the running sum of an integer column per group, excluding the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - col(value)


def top_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `position`, applying the limit before the window."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


@dataclass(frozen=True)
class Slices:
    """Rows range-partitioned by group keys and sort order into `count` slices of similar size."""

    rows: DataFrame
    count: int
    n_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "Slices":
        """Range-partition and materialize `df` so all readers see the same sampled boundaries."""
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
        table = store(partitioned_df, last=F.max(SLICE_COLUMN))
        return cls(table.rows, (table.measures["last"] or 0) + 1, table.count)

    def one_task_each(self, df: DataFrame) -> DataFrame:
        """Repartition by slice ID. Hash partitioning would give some tasks several slices."""
        return df.repartitionById(self.count, SLICE_COLUMN)


def with_exclusive_running_sum(
    data: DataFrame | Slices,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    name: str,
    **group_sums: Column,
) -> DataFrame:
    """Add column `name` with the sum of the non-null integer `value` over preceding group rows.

    Each entry in `group_sums` is also added as a whole-group total. Only the first and last group
    in a slice can cross its boundaries, so the offset table has at most two rows per slice and is
    broadcast. `data` may be a `Slices` already partitioned by the same keys and order.
    """
    slices = data if isinstance(data, Slices) else Slices.of(data, keys, order)
    slice_keys = [*keys, SLICE_COLUMN]
    group_window = Window.partitionBy(*keys)
    slice_window = Window.partitionBy(*slice_keys)
    offsets_df = (
        slices.rows.groupBy(*slice_keys)
        .agg(
            *(
                F.sum(expr).alias(sum_name)
                for sum_name, expr in {value: value, **group_sums}.items()
            )
        )
        .withColumns(
            {sum_name: F.sum(sum_name).over(group_window) for sum_name in group_sums}
        )
        .withColumn("_carried", exclusive_running_sum(value, keys, [SLICE_COLUMN]))
        .withColumn("_slices", F.count("*").over(group_window))
        .filter(col("_slices") > 1)
        .select(*slice_keys, "_carried", *group_sums)
    )
    running_sum = coalesce("_carried", lit(0)) + exclusive_running_sum(
        value, slice_keys, order
    )
    group_totals = [
        coalesce(sum_name, F.sum(expr).over(slice_window)).alias(sum_name)
        for sum_name, expr in group_sums.items()
    ]
    joined_df = slices.one_task_each(slices.rows).join(
        broadcast(offsets_df), slice_keys, "left"
    )
    return joined_df.select(
        *slices.rows.drop(SLICE_COLUMN).columns, running_sum.alias(name), *group_totals
    )


def with_exclusive_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the maximum non-null `value` over preceding group rows.

    Only a slice's first group can start in an earlier slice, so at most one row per slice is
    broadcast.
    """
    slices = Slices.of(df, keys, order)
    slice_keys = [*keys, SLICE_COLUMN]
    frame_bounds = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*frame_bounds)
    )
    slice_window = (
        Window.partitionBy(*slice_keys).orderBy(*order).rowsBetween(*frame_bounds)
    )
    preceding_max_df = (
        slices.rows.groupBy(*slice_keys)
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(group_window))
        .filter(isnotnull("_carried"))
    )
    running_max = greatest("_carried", F.max(value).over(slice_window))
    joined_df = slices.one_task_each(slices.rows).join(
        broadcast(preceding_max_df), slice_keys, "left"
    )
    return joined_df.select(*df.columns, running_max.alias(name))


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    lookback: int,
    name: str,
) -> DataFrame:
    """Add array column `name` with the non-null `value` of up to `lookback` preceding group rows.

    The last rows of each slice are copied into the following slices as overlap for the lag
    window. The copies are excluded from the result.
    """
    slices = Slices.of(df, keys, order)
    descending_window = Window.partitionBy(SLICE_COLUMN).orderBy(
        *map(desc, [*keys, *order])
    )
    overlap_df = (
        slices.rows.withColumn("_lent", row_number().over(descending_window))
        .filter(col("_lent") <= lookback)
        .withColumn(
            SLICE_COLUMN,
            explode(sequence(col(SLICE_COLUMN) + 1, col(SLICE_COLUMN) + lookback)),
        )
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    lag_cols = [
        lag(value, offset).over(slice_window) for offset in range(lookback, 0, -1)
    ]
    return (
        slices.one_task_each(
            slices.rows.unionByName(overlap_df, allowMissingColumns=True)
        )
        .withColumn(name, array_compact(array(*lag_cols)))
        .filter(isnull("_lent"))
        .select(*df.columns, name)
    )
