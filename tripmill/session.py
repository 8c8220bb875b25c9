"""Baseline Spark session settings for comparing benchmark runs."""

from pyspark.sql import SparkSession

NOT_SET = "<not set>"

# The baseline keeps adaptive query execution (AQE) enabled and the broadcast threshold unset.
ADAPTIVE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
DEFAULT_SETTINGS = {
    **dict.fromkeys(ADAPTIVE_SETTINGS, "true"),
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": NOT_SET,
}


def describe_session(spark: SparkSession) -> dict[str, object]:
    """Return the Spark version, master, parallelism and effective `DEFAULT_SETTINGS` values."""
    return {
        "spark_version": spark.version,
        "master": spark.sparkContext.master,
        "default_parallelism": spark.sparkContext.defaultParallelism,
        **{key: spark.conf.get(key) for key in DEFAULT_SETTINGS},
    }
