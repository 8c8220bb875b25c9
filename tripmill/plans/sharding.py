"""Sharding that scales each output partition's writer tasks and file count with its size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmill.functions.numbers import ceil_div
from tripmill.plans.joins import join_lookup, compute_salt
from tripmill.plans.lineage import store
from tripmill.plans.ordering import with_exclusive_running_sum


def shard(
    df: DataFrame, keys: Sequence[str], rows_per_shard: int | None = None
) -> DataFrame:
    """Distribute each group evenly across dedicated partitions. Keys must not be null.

    A group gets one partition per `rows_per_shard` rows, or a single partition if that is unset.
    Partition IDs are assigned in Spark, not on the driver, so any number of groups is supported.
    """
    n_shards = ceil_div(col("count"), rows_per_shard) if rows_per_shard else lit(1)
    groups_df = (
        df.groupBy(*keys).count().withColumns({"_shards": n_shards, "_all": lit(0)})
    )
    offsets_df = with_exclusive_running_sum(
        groups_df, ["_all"], keys, "_shards", "_first"
    )
    shard_ranges = store(
        offsets_df.select(*keys, "_first", "_shards"), total=F.sum("_shards")
    )
    shard_id = (col("_first") + compute_salt(df, col("_shards"))).cast("int")
    return (
        join_lookup(df, shard_ranges.rows, keys)
        .select(*df.columns, shard_id.alias("_shard"))
        .repartitionById(shard_ranges.measures["total"] or 1, "_shard")
        .drop("_shard")
    )
