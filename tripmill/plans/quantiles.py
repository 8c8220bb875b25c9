"""Exact ranks and medians for groups of any size.

Spark's exact percentiles keep all distinct values of a group in one task's memory. Instead, this
module counts the values, range-partitions them into slices of similar size and ranks each slice.
Group keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lit,
    shiftright,
    sort_array,
    when,
)

from tripmill.plans.joins import join_group_aggregates
from tripmill.plans.lineage import MaterializedTable
from tripmill.plans.ordering import Slices, with_exclusive_running_sum

IN_MEMORY_GROUP_ROWS = 100_000


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value of `value_col`, with its rank statistics.

    Values must be finite and non-null. `value_rows` counts the rows with that value and
    `rows_below` those with a smaller one; `group_rows` and `group_sum` cover the whole group.
    """
    return rank_value_counts(count_values(df, keys, value_col), keys, value_col)


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> Slices:
    """Count rows per group and distinct value as `value_rows`, materialized in ordered slices."""
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("value_rows"))
    return Slices.of(counts_df, keys, [value_col])


def rank_value_counts(
    value_counts: Slices, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `rank_values` from `count_values`, for callers that also need the distinct count."""
    value_rows = col("value_rows")
    return with_exclusive_running_sum(
        value_counts,
        keys,
        order=[value_col],
        value="value_rows",
        name="rows_below",
        group_rows=value_rows,
        group_sum=col(value_col).cast("double") * value_rows,
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate over `rank_values` output for the value at a 1-based ascending rank."""
    return F.max(when(col("rows_below") < rank, col(value_col)))


def lower_middle(count: Column) -> Column:
    """Return the rank of the median of `count` values, or the lower median if `count` is even."""
    return shiftright(count + 1, 1)


def upper_middle(count: Column) -> Column:
    """Return the rank of the median of `count` values, or the upper median if `count` is even."""
    return shiftright(count, 1) + 1


def aggregate_with_ranks(
    table: MaterializedTable,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value_cols: Mapping[str, str],
    get_ranks: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Compute `aggregates` per group, plus an array of order statistics per `value_cols` entry.

    `value_cols` maps output names to input columns. Each array holds the column's non-null values
    at the 1-based ascending ranks `get_ranks(n)`, where n is the non-null count. The result for a
    rank outside 1 to n is undefined. Groups are counted first: those with up to
    `IN_MEMORY_GROUP_ROWS` rows are sorted in memory, and larger ones are ranked in slices.
    """
    df, keys = table.rows, list(keys)

    def in_memory_order_stats(column: Column) -> Column:
        sorted_values = sort_array(collect_list(column))
        return array(
            *(
                get(sorted_values, (rank - 1).cast("int"))
                for rank in get_ranks(F.count(column))
            )
        )

    large_groups_df = (
        df.groupBy(*keys).count().filter(col("count") > IN_MEMORY_GROUP_ROWS)
    )
    if table.count <= IN_MEMORY_GROUP_ROWS or large_groups_df.isEmpty():
        order_stats = [
            in_memory_order_stats(col(value_col)).alias(name)
            for name, value_col in value_cols.items()
        ]
        return df.groupBy(*keys).agg(*aggregates, *order_stats)

    flags_df = large_groups_df.select(*keys, lit(True).alias("_large"))
    flagged_df = join_group_aggregates(df, flags_df, keys, how="left")
    order_stats = [
        in_memory_order_stats(when(isnull("_large"), col(value_col))).alias(name)
        for name, value_col in value_cols.items()
    ]
    result_df = flagged_df.groupBy(*keys).agg(*aggregates, *order_stats)
    for name, value_col in value_cols.items():
        ranked_df = rank_values(
            flagged_df.filter(col("_large") & isnotnull(value_col)), keys, value_col
        )
        large_group_stats = array(
            *(value_at_rank(value_col, rank) for rank in get_ranks(col("group_rows")))
        )
        result_df = result_df.join(
            ranked_df.groupBy(*keys).agg(large_group_stats.alias("_picks")),
            keys,
            "left",
        )
        result_df = result_df.withColumn(name, coalesce("_picks", name)).drop("_picks")
    return result_df


def aggregate_with_medians(
    table: MaterializedTable,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, str],
) -> DataFrame:
    """Compute `aggregates` and exact medians per group using `aggregate_with_ranks`.

    For an even number of values, the median is the mean of the middle two.
    """
    middle_values_df = aggregate_with_ranks(
        table,
        keys,
        aggregates,
        medians,
        lambda count: [lower_middle(count), upper_middle(count)],
    )
    return middle_values_df.withColumns(
        {name: get(name, 0) / 2 + get(name, 1) / 2 for name in medians}
    )
