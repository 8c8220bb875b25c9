"""Load monthly Parquet trip files into one DataFrame with the declared trip schema.

Source schemas drift: columns are added, change case or change type. Reading all files with one
schema would turn a missing column into nulls, and cleaning would then silently drop that month.
Files are therefore grouped by their footer schema, and each group is validated and cast
separately.
"""

import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    isnan,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmill.functions.paths import replace_path_prefix, scanned_file_name
from tripmill.functions.trips import PICKUP_ID, PICKUP_TIME
from tripmill.plans.lineage import MaterializedTable, store
from tripmill.sources import schemas, storage
from tripmill.sources.file_tasks import column_layouts
from tripmill.sources.listing import files_at

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (
    PICKUP_TIME,
    PICKUP_ID,
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
PARALLEL_FOOTERS_FROM = 64


class TripSchemaError(ValueError):
    """A required trip column is missing from a file or cannot be converted."""


@dataclass(frozen=True)
class ColumnChange:
    """A deviation from the trip schema: "missing", "respelled", "converted" or "unusable"."""

    column: str
    change: str
    found: str | None
    file_count: int
    example: str

    def __str__(self) -> str:
        found_suffix = f" ({self.found})" if self.found else ""
        return (
            f"column {self.column} is {self.change}{found_suffix} "
            f"in {self.file_count} file(s), such as {self.example}"
        )


@dataclass(frozen=True)
class TripFiles:
    """The loaded trips, the number of source files, and any schema drift detected."""

    trips: DataFrame
    file_count: int
    changes: list[ColumnChange]


@dataclass(frozen=True)
class _SchemaGroup:
    """Files that share a schema: their count, an example path, and the locations to read."""

    count: int
    example: str
    locations: list[str]


def load_trip_files(
    spark: SparkSession,
    location: str | list[str],
    needed: Collection[str] = REQUIRED_COLUMNS,
) -> TripFiles:
    """Load `*.parquet` files from a folder, glob, single path or list of exact paths.

    Raises `TripSchemaError` if a `needed` column is missing or has an incompatible type in any
    file; optional columns are set to null in those cases. `source_file` defaults to the file name.
    `TIMESTAMP_LTZ` values are converted to `TIMESTAMP_NTZ` in the session time zone;
    `TIMESTAMP_NTZ` values are unchanged.
    """
    locations = (
        [location]
        if isinstance(location, str)
        else list(map(storage.literal, location))
    )
    schema_groups = _group_files_by_schema(spark, locations)
    if not schema_groups:
        raise FileNotFoundError(f"no *.parquet files at {location}")

    conformed_dfs, changes = [], []
    for group in schema_groups:
        schema = spark.read.parquet(storage.literal(group.example)).schema
        columns, schema_diffs = _conform_schema(schema)
        for diff in schema_diffs:
            change = ColumnChange(*diff, group.count, group.example)
            if change.column in needed and change.change in ("missing", "unusable"):
                raise TripSchemaError(str(change))
            log.log(
                logging.WARNING if change.change == "unusable" else logging.INFO,
                "%s",
                change,
            )
            changes.append(change)
        raw_df = _scan_parquet(spark, schema, group.locations)
        conformed_dfs.append(raw_df.select(*columns).toDF(*schemas.TRIPS.names))
    file_count = sum(group.count for group in schema_groups)
    return TripFiles(reduce(DataFrame.unionByName, conformed_dfs), file_count, changes)


def read_trips(
    spark: SparkSession,
    location: str | list[str],
    needed: Collection[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return only the trips DataFrame from `load_trip_files`."""
    return load_trip_files(spark, location, needed).trips


def _scan_parquet(
    spark: SparkSession, schema: StructType, locations: list[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*locations, pathGlobFilter="*.parquet")


def _group_files_by_schema(
    spark: SparkSession, locations: list[str]
) -> list[_SchemaGroup]:
    """Group files by footer schema. The number of Spark jobs does not scale with the file count.

    Executors read the footers and Spark groups them. Paths are collected to the driver only if
    there are multiple schemas, since each group's files must then be passed to the reader
    explicitly. A small number of files is faster to inspect through the session's Hadoop file
    system, which is also the fallback for files that Python cannot open.
    """
    paths = storage.list_input_files(
        _scan_parquet(spark, schemas.TRIPS, locations), PARALLEL_FOOTERS_FROM
    )
    groups = []
    if len(paths) >= PARALLEL_FOOTERS_FROM:
        fingerprints = _read_schema_fingerprints(spark, locations, paths[0])
        if fingerprints.measures["alike"]:
            return [_SchemaGroup(fingerprints.count, paths[0], locations)]
        paths_by_fingerprint = dict(
            fingerprints.rows.groupBy("layout").agg(collect_list("path")).collect()
        )
        paths, groups = paths_by_fingerprint.pop(None, []), list(
            paths_by_fingerprint.values()
        )
    paths_by_schema = defaultdict(list)
    for path, footer_schema in zip(
        paths, storage.read_parquet_schemas(spark, paths), strict=True
    ):
        paths_by_schema[footer_schema].append(path)
    return [
        _SchemaGroup(len(group), min(group), list(map(storage.literal, sorted(group))))
        for group in [*groups, *paths_by_schema.values()]
    ]


def _read_schema_fingerprints(
    spark: SparkSession, locations: list[str], example_path: str
) -> MaterializedTable:
    """Compute each file's schema fingerprint as the `layout` column.

    Tasks have no access to the mount table, so they are given resolved paths.
    """
    resolved_example = storage.resolve_path(spark, example_path)
    common_suffix_len = len(commonprefix([example_path[::-1], resolved_example[::-1]]))
    real_path = replace_path_prefix(
        col("file_path"),
        example_path[:-common_suffix_len],
        resolved_example[:-common_suffix_len],
    ).alias("real_path")
    files_df = files_at(spark, locations, pathGlobFilter="*.parquet")
    fingerprints_df = files_df.select(
        col("file_path").alias("path"), real_path
    ).mapInArrow(column_layouts, "path string, real_path string, layout string")
    all_schemas_match = (F.min("layout") == F.max("layout")) & (
        F.count("layout") == F.count("*")
    )
    return store(fingerprints_df.drop("real_path"), alike=all_schemas_match)


def _conform_schema(
    schema: StructType,
) -> tuple[list[Column | str], list[tuple[str, str, str | None]]]:
    """Return the expressions that conform `schema` to the trip schema, and the changes they make."""
    source_fields = {field.name.lower(): field for field in schema}
    columns, changes = [], []
    for target_field in schemas.TRIPS:
        source_field = source_fields.get(target_field.name)
        if source_field is None and target_field.name == "source_file":
            columns.append(scanned_file_name())
            continue
        if source_field is None:
            columns.append(lit(None).cast(target_field.dataType))
            changes.append((target_field.name, "missing", None))
            continue
        if source_field.name != target_field.name:
            changes.append((target_field.name, "respelled", source_field.name))
        source_type = source_field.dataType.simpleString()
        if source_field.dataType == target_field.dataType:
            columns.append(source_field.name)
        elif _is_convertible(source_field.dataType, target_field.dataType):
            columns.append(_cast_lossless(source_field, target_field))
            changes.append((target_field.name, "converted", source_type))
        else:
            columns.append(lit(None).cast(target_field.dataType))
            changes.append((target_field.name, "unusable", source_type))
    return columns, changes


def _is_convertible(source_type: DataType, target_type: DataType) -> bool:
    type_families = (NumericType, (TimestampType, TimestampNTZType))
    same_family = any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in type_families
    )
    return same_family or isinstance(source_type, NullType)


def _cast_lossless(source_field: StructField, target_field: StructField) -> Column:
    """Cast a column without data loss. In counts or IDs stored as floats, NaN becomes null."""
    value = col(source_field.name)
    if isinstance(source_field.dataType, FractionalType) and isinstance(
        target_field.dataType, LongType
    ):
        error_message = concat(
            lit(f"column {target_field.name} holds the fraction "), value.cast("string")
        )
        value = when(isnan(value), None).when(
            value % 1 != 0, raise_error(error_message)
        )
        value = value.otherwise(col(source_field.name))
    return value.cast(target_field.dataType)
