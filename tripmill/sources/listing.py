"""List files in storage without reading their contents."""

from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, timestamp_add
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.functions.numbers import sum_or_zero
from tripmill.functions.paths import replace_path_prefix
from tripmill.functions.times import epoch
from tripmill.plans.lineage import materialize
from tripmill.sources import storage
from tripmill.sources.file_tasks import can_reach, folder_entries
from tripmill.sources.tables import create_local_dataframe, read_stored_table

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)
_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"
_FILES_PER_PAGE = 100_000


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder as a `file_listing` table, omitting scheme and host from paths.

    Spark's readers skip empty files and names starting with `_` or `.`, which a storage report
    must include. Executors list the folders breadth-first instead. Storage they cannot access from
    Python is listed in pages through the session's Hadoop file system.
    """
    qualified_path = storage.qualify_path(spark, folder)
    resolved_path = storage.resolve_path(spark, folder)
    if can_reach(resolved_path):
        files_df = _list_in_tasks(spark, resolved_path).withColumn(
            "path", replace_path_prefix(col("path"), resolved_path, qualified_path)
        )
    else:
        files_df = _list_in_pages(spark, qualified_path)
    file_path = regexp_replace("path", _SCHEME_AND_HOST, "").alias("file_path")
    return files_df.select(file_path, "size_bytes", "modified_at")


def _list_in_tasks(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    list_entries = partial(folder_entries, schema=to_arrow_schema(schema))
    folders_df = create_local_dataframe(spark, [(folder,)], "path string")
    level_dfs = []
    while folder_count := folders_df.count():
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        level_dfs.append(
            materialize(
                folders_df.repartition(num_partitions).mapInArrow(list_entries, schema)
            )
        )
        folders_df = level_dfs[-1].where("is_folder").select("path")
    entries_df = reduce(DataFrame.unionByName, level_dfs)
    return entries_df.where(col("size_bytes").isNotNull() & ~col("is_folder"))


def _list_in_pages(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType.fromDDL("path string, size_bytes bigint, modified_ms bigint")
    temp_path = storage.create_temp_folder(spark, "listing")
    for page in batched(storage.walk_files(spark, folder), _FILES_PER_PAGE):
        create_local_dataframe(spark, page, schema).write.mode("append").parquet(
            temp_path
        )
    modified_at = timestamp_add("MILLISECOND", "modified_ms", epoch())
    return read_stored_table(spark, temp_path, schema).withColumn(
        "modified_at", modified_at
    )


def files_at(spark: SparkSession, locations: list[str], **options: object) -> DataFrame:
    """Return `file_path` and `size_bytes` for each file Spark would read from `locations`.

    Each location can be a file, folder or glob.
    """
    files_df = spark.read.load(locations, "binaryFile", **options)
    return files_df.select(
        col("path").alias("file_path"), col("length").alias("size_bytes")
    )


def data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the Parquet files under a folder, with the same columns as `files_at`."""
    options = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}
    return files_at(spark, [storage.literal(folder)], **options)


def get_file_size_stats(spark: SparkSession, folder: str) -> dict[str, int | None]:
    """Return the count and the total, minimum and maximum bytes of a folder's `data_files`."""
    stats_df = data_files(spark, folder).agg(
        count("*").alias("output_files"),
        sum_or_zero("size_bytes").alias("output_bytes"),
        F.min("size_bytes").alias("min_file_bytes"),
        F.max("size_bytes").alias("max_file_bytes"),
    )
    return stats_df.first().asDict()
