"""Exact column-level profiling of a table.

Multiple `count_distinct` calls would expand each row once per column. Instead, columns of the same
type are unpivoted and counted per value, so each is read once and only distinct values are shuffled.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    get,
    isnan,
    isnotnull,
    lit,
    pmod,
    stack,
    when,
)
from pyspark.sql.types import NumericType, TimestampNTZType

from tripmill.functions.numbers import is_finite, sum_or_zero
from tripmill.functions.times import epoch
from tripmill.sources.tables import create_local_dataframe

# Low-cardinality trip columns that hold a code or a fixed charge.
CODED_TRIP_COLUMNS = (
    "source_file",
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Each record summarizes `count` rows of a column with `values` distinct values (0 for nulls).
_VALUE_COUNTS_SCHEMA = "column_no int, count bigint, values int, number double"


def column_profile(
    rows: DataFrame, coded: Collection[str] = CODED_TRIP_COLUMNS
) -> DataFrame:
    """Compute null, NaN and exact distinct counts and the finite min and max of every column.

    `coded` lists columns expected to have low cardinality. They are pre-aggregated together, with
    one hash lookup per row for all of them. A wrong hint affects only performance.
    """
    column_groups = defaultdict(list)
    for field in rows.schema:
        column_groups[field.dataType, field.name in coded].append(field.name)
    value_counts = []
    for (data_type, is_coded), column_names in column_groups.items():
        unpivoted = _unpivot_columns(rows, column_names, is_coded)
        value_counts.append(
            _count_timestamp_values(unpivoted)
            if data_type == TimestampNTZType()
            else _count_values(unpivoted)
        )
    zero_counts = [
        (column_index, 0, 0, None) for column_index in range(len(rows.columns))
    ]
    finite_value = when(is_finite("number"), col("number"))
    profile = (
        reduce(
            DataFrame.union,
            value_counts,
            create_local_dataframe(
                rows.sparkSession, zero_counts, _VALUE_COUNTS_SCHEMA
            ),
        )
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("rows"),
            sum_or_zero(when(col("values") == 0, col("count"))).alias("null_rows"),
            sum_or_zero(when(isnan("number"), col("count"))).alias("nan_rows"),
            F.sum("values").alias("distinct_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    column_name = get(lit(rows.columns), "column_no").alias("column_name")
    return profile.select(column_name, "*").drop("column_no")


def _unpivot_columns(
    rows: DataFrame, column_names: Sequence[str], pre_aggregate: bool
) -> DataFrame:
    """Unpivot columns into `column_no` and `value` records, each representing `count` rows."""
    values = rows.select(*column_names).toDF(
        *(f"value_{name}" for name in column_names)
    )
    stack_args = [
        arg
        for name, value_column in zip(column_names, values.columns)
        for arg in (lit(rows.columns.index(name)), value_column)
    ]
    if pre_aggregate:
        counts = values.groupBy(*values.columns).count()
    else:
        counts = values.withColumn("count", lit(1))
    return counts.select(
        stack(lit(len(column_names)), *stack_args).alias("column_no", "value"), "count"
    )


def _count_values(unpivoted: DataFrame) -> DataFrame:
    is_numeric = isinstance(unpivoted.schema["value"].dataType, NumericType)
    numeric_value = col("value") if is_numeric else lit(None)
    counts = unpivoted.groupBy("column_no", "value").agg(F.sum("count").alias("count"))
    distinct_count = isnotnull("value").cast("int")
    return counts.select(
        "column_no", "count", distinct_count, numeric_value.cast("double")
    )


def _count_timestamp_values(unpivoted: DataFrame) -> DataFrame:
    """Count rows and distinct timestamps using 64-bit bitmaps.

    Nearly every second occurs in the data, so timestamps that are whole seconds apart share a
    bitmap, with one bit per second.
    """
    since_epoch = col("value") - epoch()
    bit_position = pmod(col("since_epoch").cast("bigint"), 64)
    bucket_start = col("since_epoch") - col("bit") * expr("INTERVAL 1 SECOND")
    return (
        unpivoted.withColumn("since_epoch", since_epoch)
        .withColumn("bit", bit_position.cast("int"))
        .groupBy("column_no", bucket_start)
        .agg(
            F.sum("count").alias("count"),
            expr("bit_or(shiftleft(1L, bit))").alias("seen"),
        )
        .select("column_no", "count", coalesce(bit_count("seen"), lit(0)), lit(None))
    )
