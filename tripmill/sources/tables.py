"""Read and overwrite Parquet tables."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.sources import schemas, storage

INPUT_TABLES = {
    "trips": schemas.TRIPS,
    "trip_updates": schemas.TRIPS,
    "zones": schemas.ZONES,
    "zone_lines": schemas.TEXT_LINES,
    "event_lines": schemas.EVENT_LINES,
    "run_log": schemas.RUN_LOG,
    "sweep_log": schemas.RUN_LOG,
    "run_inputs": schemas.RUN_INPUTS,
    "file_listing": schemas.FILE_LISTING,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table (a Parquet file or folder) in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the `INPUT_TABLES` from a data folder."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this library. Partition columns keep their declared types."""
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
    return (
        spark.read.schema(schema).parquet(storage.literal(path)).select(*quoted_columns)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table, or return an empty DataFrame if it does not exist yet."""
    if storage.exists(spark, path):
        return read_stored_table(spark, path, schema)
    return create_local_dataframe(spark, [], schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, so Spark knows its size and needs no Python worker for it."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def overwrite_table(
    rows: DataFrame, path: str, *partition_by: str, **options: object
) -> DataFrame:
    """Overwrite an entire table, dropping partitions absent from `rows`, and read it back."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*partition_by).parquet(path)
    return read_stored_table(rows.sparkSession, path, rows.schema)


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in `rows` and leave the others untouched."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    write_success_marker(rows.sparkSession, path)


def write_success_marker(spark: SparkSession, path: str) -> None:
    """Write the `_SUCCESS` marker if missing. Spark only creates it on a full table write."""
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        storage.write_text(spark, f"{path}/_SUCCESS")
