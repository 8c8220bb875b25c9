"""Column expressions for slash-separated storage paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    col,
    concat,
    left,
    length,
    lit,
    replace,
    sequence,
    size,
    split,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)


def scanned_file_name() -> Column:
    """Return the decoded name of each row's source file. Spark reports it percent-encoded."""
    name = col("_metadata.file_name")
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def is_parquet(path: Column) -> Column:
    """Return whether the path ends in `.parquet` (case-sensitive)."""
    return path.endswith(".parquet")


def parent_folder(path: Column) -> Column:
    """Return the path before its last slash, or an empty string if it has no slash."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def replace_path_prefix(path: Column, old_prefix: str, new_prefix: str) -> Column:
    """Replace a leading `old_prefix` with `new_prefix`, leaving other paths unchanged."""
    replaced = concat(lit(new_prefix), substr(path, lit(len(old_prefix) + 1)))
    return when(path.startswith(old_prefix), replaced).otherwise(path)


def folder_and_ancestors(folder: Column) -> Column:
    """Return an array of the folder and all its ancestors, excluding the empty root path."""
    depths = sequence(lit(1), size(split(folder, "/")))
    prefixes = transform(
        depths, lambda depth: call_function("substring_index", folder, lit("/"), depth)
    )
    return array_remove(prefixes, "")
