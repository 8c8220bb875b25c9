"""Capture an event log for part of a running Spark application.

Built-in event logging must be enabled before the session starts, and the log is complete only
after it stops. PySpark has no other access to task metrics, so this module attaches Spark's
`EventLoggingListener` through the JVM gateway. That class is not a public API, so recheck this
module when changing Spark versions.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripmill.sources import storage

_DRAIN_TIMEOUT_MS = 600_000


@contextmanager
def captured_events(spark: SparkSession, folder: str, name: str) -> Iterator[None]:
    """Write all Spark events emitted during the block to the log `name` in an existing `folder`."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        name,
        jvm.scala.Option.empty(),
        jvm.org.apache.hadoop.fs.Path(storage.qualify_path(spark, folder)).toUri(),
        conf.set("spark.eventLog.compress", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(_DRAIN_TIMEOUT_MS)
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty(_DRAIN_TIMEOUT_MS)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
