"""Read and write the CSV run log, which has one row per timed run."""

import csv
import io
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_add, unix_micros, when

from tripmill.functions.times import epoch
from tripmill.sources import schemas, storage

_UTC_OFFSET_PATTERN = r"[T ].*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def append_run(
    spark: SparkSession,
    folder: str,
    experiment: str,
    variant: str,
    elapsed_sec: float,
    output_files: int,
    notes: str = "",
) -> None:
    """Append one row with the current UTC timestamp to a run log folder.

    Each row is written to its own CSV file, since object stores do not support appends. This also
    keeps concurrent applications from writing to the same file.
    """
    now = datetime.now(timezone.utc)
    row = [
        now.isoformat(),
        experiment,
        variant,
        f"{elapsed_sec:.3f}",
        output_files,
        notes,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([schemas.RUN_LOG.names, row])
    file_name = f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.csv"
    storage.write_text(spark, f"{folder}/{file_name}", buffer.getvalue())


def read_run_log(spark: SparkSession, location: str) -> DataFrame:
    """Read a run log from a CSV file or folder, with headers and quoted multi-line notes.

    Timestamps are ISO 8601, in UTC unless they specify an offset. Missing fields in a truncated
    row are null; a row truncated before its variant cannot identify a run and is dropped. The
    Parquet run table written by `jobs.measurement` is also supported.
    """
    parquet_files_df = spark.read.load(
        location, "binaryFile", pathGlobFilter="*.parquet"
    )
    if storage.list_input_files(parquet_files_df, 1):
        return spark.read.parquet(location).to(schemas.RUN_LOG)
    string_schema = ", ".join(f"{name} string" for name in schemas.RUN_LOG.names)
    raw_df = spark.read.csv(
        location,
        string_schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
    )
    typed_df = raw_df.withColumns(
        {
            "run_ts_utc": _parse_utc_timestamp(col("run_ts_utc")),
            "elapsed_sec": col("elapsed_sec").try_cast("double"),
            "output_files": col("output_files").try_cast("int"),
        }
    )
    return typed_df.dropna(subset=["run_ts_utc", "experiment", "variant"])


def _parse_utc_timestamp(text: Column) -> Column:
    text_with_offset = when(text.rlike(_UTC_OFFSET_PATTERN), text).otherwise(
        concat(text, lit("Z"))
    )
    return timestamp_add(
        "MICROSECOND", unix_micros(text_with_offset.try_cast("timestamp_ltz")), epoch()
    )
