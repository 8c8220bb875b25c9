"""Streaming sources for landing directories and a runner for available-now queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tripmill.sources import schemas

MAX_FILES_PER_TRIGGER = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _create_stream_reader(
    spark: SparkSession, max_files_per_trigger: int
) -> DataStreamReader:
    return spark.readStream.options(
        pathGlobFilter="*.parquet",
        maxFilesPerTrigger=max_files_per_trigger,
        # By default, Spark skips files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
    )


def stream_file_paths(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream the `path` of each new Parquet file so that it can be read with its own schema."""
    return (
        _create_stream_reader(spark, max_files_per_trigger)
        .load(source_dir, "binaryFile", _BINARY_FILE_SCHEMA)
        .select("path")
    )


def stream_event_lines(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream collected event-log lines from Parquet files as they arrive."""
    return (
        _create_stream_reader(spark, max_files_per_trigger)
        .schema(schemas.EVENT_LINES)
        .parquet(source_dir)
    )


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Run a streaming query from its checkpoint until all available files are processed."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
