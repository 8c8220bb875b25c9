"""Executor-side Arrow helpers for file metadata and content that Spark's readers do not expose.

The functions are pickled by value, so executors do not need this package installed.
"""

import io
import sys
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
import zstandard
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BATCH_ROWS = 10_000
_BATCH_LINES = 1000


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    return pyarrow.fs.FileSystem.from_uri(uri)


def can_reach(path: str) -> bool:
    """Return whether Arrow has the file system and credentials to access an existing path."""
    try:
        file_system, fs_path = _resolve_filesystem(path)
        return file_system.get_file_info(fs_path).type != pyarrow.fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def open_file(path: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without inferring compression from its extension."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_stream(fs_path, compression=None)


def schema_fingerprint(path: str) -> str | None:
    """Return a hash of a Parquet file's column names and types, or None if Arrow cannot open it."""
    try:
        file_system, fs_path = _resolve_filesystem(path)
        parquet_schema = pyarrow.parquet.read_metadata(
            fs_path, filesystem=file_system
        ).schema
    except (OSError, pa.ArrowException):
        return None
    leaf_columns = [
        (column.path, column.physical_type, str(column.logical_type))
        for column in parquet_schema
    ]
    return sha256(repr(leaf_columns).encode()).hexdigest()


def column_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the schema fingerprint of each `real_path` as `layout`. Used with `mapInArrow`."""
    for batch in batches:
        fingerprints = [
            schema_fingerprint(path) for path in batch["real_path"].to_pylist()
        ]
        yield batch.append_column("layout", pa.array(fingerprints, pa.string()))


def folder_entries(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """List the files and folders directly under each `path`. Used with `mapInArrow`."""
    for batch in batches:
        for folder in batch["path"].to_pylist():
            file_system, fs_path = _resolve_filesystem(folder)
            file_infos = file_system.get_file_info(pyarrow.fs.FileSelector(fs_path))
            for start in range(0, len(file_infos), _BATCH_ROWS):
                entries = [
                    {
                        "path": f"{folder.rstrip('/')}/{entry.base_name}",
                        "is_folder": entry.type == pyarrow.fs.FileType.Directory,
                        "size_bytes": entry.size,
                        "modified_at": entry.mtime,
                    }
                    for entry in file_infos[start : start + _BATCH_ROWS]
                ]
                yield pa.RecordBatch.from_pylist(entries, schema)


def zstd_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read zstd text files into `path`, `line_no` and `line` columns. Used with `mapInArrow`.

    Files are decompressed regardless of their extension.
    """
    for batch in batches:
        for path in batch["path"].to_pylist():
            for numbered_lines in batched(
                enumerate(_read_available_lines(path), 1), _BATCH_LINES
            ):
                line_numbers, lines = zip(*numbered_lines)
                columns = {
                    "path": [path] * len(lines),
                    "line_no": line_numbers,
                    "line": lines,
                }
                yield pa.RecordBatch.from_pydict(columns)


def _read_available_lines(path: str) -> Iterator[str]:
    """Yield the lines written so far to a possibly incomplete zstd file."""
    with open_file(path) as compressed:
        decompressed = zstandard.ZstdDecompressor().stream_reader(
            compressed, read_across_frames=True
        )
        for line in io.TextIOWrapper(decompressed, "utf-8", errors="replace"):
            yield line.removesuffix("\n")
