"""Hash-based prefiltering of duplicate candidates before comparing full rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import broadcast, col, count, xxhash64

from tripmill.plans.joins import fits_broadcast_by_row_count
from tripmill.plans.lineage import store

ROWS_PER_TASK = 250_000

# For narrow (hash, count) rows, a join's hash table uses about three times their raw size.
_HASH_TABLE_FACTOR = 3


def group_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by `columns`, keeping only rows whose hash of those columns occurs more than once.

    Every group of two or more rows is complete. Hash collisions can leave single-row groups.
    Hashes are counted first, and if the duplicated ones can be broadcast, all other rows are
    dropped as they are read. Otherwise the rows are shuffled by hash, and `_hash` is added to
    the grouping columns to avoid a second shuffle.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*columns))
    duplicate_hashes = store(
        hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    )
    if fits_broadcast_by_row_count(
        duplicate_hashes.rows, duplicate_hashes.count * _HASH_TABLE_FACTOR
    ):
        return hashed_df.join(
            broadcast(duplicate_hashes.rows), "_hash", "left_semi"
        ).groupBy(*columns)
    return drop_singleton_keys(hashed_df, "_hash", duplicate_hashes.rows).groupBy(
        "_hash", *columns
    )


def drop_singleton_keys(df: DataFrame, key: str, counts_df: DataFrame) -> DataFrame:
    """Drop rows whose non-null key occurs only once, scaling the task count with the row count.

    `counts_df` holds the `count` of each duplicated key. Keys with more rows than an average
    partition bypass the shuffle to avoid skew. There are fewer such keys than tasks.
    """
    total_rows = df.count()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(shuffle_partitions, ceil(total_rows / ROWS_PER_TASK))
    hot_keys = (
        counts_df.filter(col("count") > total_rows / n_tasks).select(key).collect()
    )
    is_hot = col(key).isin([row[0] for row in hot_keys])
    return (
        df.filter(~is_hot)
        .repartition(n_tasks, key)
        .withColumn("_rows", count("*").over(Window.partitionBy(key)))
        .filter(col("_rows") > 1)
        .drop("_rows")
        .unionByName(df.filter(is_hot))
    )
