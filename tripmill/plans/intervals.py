"""Point-in-interval joins that select the best match using only equi-joins.

A range join compares every point with every interval of the same key. Instead, each interval is
covered by aligned cells of 1, 2, 4, ... units, at most two of each size, and each cell keeps only
its top-ranked interval. A point falls in one cell of each size, so the cost is linear in both
inputs, times the logarithm of the length of the key's longest interval.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    struct,
)

from tripmill.plans.joins import join_group_aggregates, join_lookup
from tripmill.plans.lineage import materialize


def _cell(value: Column) -> Column:
    return call_function("shiftright", value, col("_level"))


def join_best_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
    preference: Sequence[Column],
) -> DataFrame:
    """Left-join each distinct row of `points` to its best matching interval.

    An interval matches if its `keys` are equal and `start <= at <= end`, all integers. If several
    match, the first in `preference` order is used. Unmatched points get null interval columns.
    """
    payload = struct(*(name for name in intervals.columns if name not in keys))
    candidate = struct(
        struct(*preference).alias("preference"), payload.alias("payload")
    )
    max_level = length(F.bin(col(end) - col(start) + 1)) - 1
    first_cell = _cell(col(start) - 1) + 1
    last_cell = _cell(col(end) + 1) - 1
    cell_keys = [*keys, "_level", "_cell"]
    interval_cells = materialize(
        intervals.filter(col(start) <= col(end))
        .withColumn("_level", explode(sequence(lit(0), max_level)))
        .filter(first_cell <= last_cell)
        .withColumn("_cell", explode(array(first_cell, last_cell)))
        .groupBy(*cell_keys)
        .agg(F.min(candidate).alias("_match"))
    )
    max_level_by_key = interval_cells.groupBy(*keys).agg(
        F.max("_level").alias("_level")
    )
    point_cells = (
        join_group_aggregates(points, max_level_by_key, keys, how="left")
        .withColumn("_level", explode(sequence(lit(0), coalesce("_level", lit(0)))))
        .withColumn("_cell", _cell(col(at)))
    )
    return (
        join_lookup(point_cells, interval_cells, cell_keys)
        .filter(isnotnull("_match") | (col("_level") == 0))
        .groupBy(*points.columns)
        .agg(F.min("_match").alias("_match"))
        .select(*points.columns, "_match.payload.*")
    )
