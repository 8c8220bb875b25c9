"""Join helpers that broadcast only after a size check and otherwise salt skewed keys."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from tripmill.functions.numbers import MEBIBYTE, ceil_div, sum_or_zero
from tripmill.plans.lineage import materialize, store

BROADCAST_LIMIT_BYTES = 64 * MEBIBYTE
IN_LIST_LIMIT = 1000


class BroadcastTooLarge(ValueError):
    """Raised when a DataFrame that must be broadcast exceeds the broadcast size limit."""


def _fixed_bytes(schema: StructType) -> int:
    return 8 * (len(schema) + 1)


def _row_size_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield SQL terms that sum to a row's in-memory size: 8 bytes per field plus variable data."""
    yield f"{_fixed_bytes(schema)}L"
    for field in schema:
        field_path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _row_size_exprs(field.dataType, f"{field_path}.")
        elif isinstance(field.dataType, (ArrayType, MapType, VariantType)):
            yield f"coalesce(octet_length(to_json({field_path})), 0)"
        elif isinstance(field.dataType, (StringType, BinaryType)):
            yield f"coalesce(octet_length({field_path}), 0)"


def _total_bytes(df: DataFrame) -> Column:
    return sum_or_zero(expr(" + ".join(_row_size_exprs(df.schema))))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast limit. Triggers a Spark job to measure its size."""
    return df.agg(_total_bytes(df)).first()[0] <= BROADCAST_LIMIT_BYTES


def fits_broadcast_by_row_count(df: DataFrame, n_rows: int) -> bool:
    """Return whether all columns are numeric and `n_rows` such rows fit the broadcast limit."""
    all_numeric = all(isinstance(field.dataType, NumericType) for field in df.schema)
    return all_numeric and n_rows * _fixed_bytes(df.schema) <= BROADCAST_LIMIT_BYTES


def require_broadcast(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df`, or raise `BroadcastTooLarge` if it exceeds the limit."""
    if not fits_broadcast(df):
        raise BroadcastTooLarge(f"the lookup exceeds {BROADCAST_LIMIT_BYTES} bytes")
    return broadcast(df)


def compute_salt(df: DataFrame, n_buckets: Column) -> Column:
    """Return a uniformly distributed salt from 0 to `n_buckets` - 1 for each row.

    The salt depends on the row's values and input partition, not on row order, so it is stable
    across task retries and identical rows in different partitions are still spread out.
    """
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), n_buckets)
    return when(n_buckets > 1, salt).otherwise(0)


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an "inner" or "left" shuffle join, salting the hot keys of `left_df`.

    Each key with more rows than an average partition, including the null key, is split into as
    many salt buckets as it needs, and its rows in `right_df` are replicated for every bucket.
    There are fewer hot keys than partitions, so their list is broadcast. `counts` optionally
    provides a precomputed `count` of `left_df` rows per key.
    """
    join_key = struct(*keys)
    counts = left_df.groupBy(*keys).count() if counts is None else counts
    shuffle_partitions = int(
        left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_rows = counts.agg(F.sum("count")).scalar()
    buckets_per_key = ceil_div(
        col("count") * shuffle_partitions, greatest(total_rows, lit(1))
    )
    buckets_df = counts.select(join_key.alias("_key"), buckets_per_key.alias("_pieces"))
    hot_keys_df = broadcast(materialize(buckets_df.filter(col("_pieces") > 1)))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, join_key == col("_key"), "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    n_buckets = coalesce("_pieces", lit(1))
    salted_df = with_salt(left_df, compute_salt(left_df, n_buckets))
    replicated_df = with_salt(right_df, explode(sequence(lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table, broadcasting it if it fits and using `join_salted` otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    return join_salted(df, lookup_df, keys, "left")


def join_group_aggregates(
    df: DataFrame,
    aggregates_df: DataFrame,
    keys: Sequence[str],
    group_rows: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to per-group aggregates without sending a skewed group to a single task.

    `aggregates_df` has one row per key and is materialized once. If it is small it is broadcast,
    so `df` is not shuffled. Otherwise `join_salted` is used, which skips recounting `df` if
    `group_rows` names a column of `aggregates_df` that holds each group's row count.
    """
    table = store(aggregates_df, size=_total_bytes(aggregates_df))
    if table.measures["size"] <= BROADCAST_LIMIT_BYTES:
        return df.join(broadcast(table.rows), list(keys), how)
    counts_df = (
        table.rows.select(*keys, col(group_rows).alias("count")) if group_rows else None
    )
    return join_salted(df, table.rows, keys, how, counts_df)


def flag_in_list(df: DataFrame, values_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row's value is in `values_df`.

    `values_df` must have a single non-null column, named after the column of `df` to match.
    A short list becomes an IN predicate, which lets a filter on the flag skip files and row
    groups. A long list is joined instead.
    """
    (column,) = values_df.columns
    values_df = values_df.distinct()
    values = [row[0] for row in values_df.limit(IN_LIST_LIMIT + 1).collect()]
    if len(values) <= IN_LIST_LIMIT:
        return df.withColumn(flag_col, col(column).isin(values))
    joined_df = join_group_aggregates(
        df, values_df.withColumn(flag_col, lit(True)), [column], how="left"
    )
    return joined_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def filter_in_list(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the rows whose value is in `values_df`; see `flag_in_list`."""
    return flag_in_list(df, values_df, "_listed").filter("_listed").drop("_listed")


def filter_not_in_list(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the rows whose non-null value is not in `values_df`; see `flag_in_list`."""
    return flag_in_list(df, values_df, "_listed").filter("NOT _listed").drop("_listed")
