"""File utilities built on the session's Hadoop file systems, and shared temporary storage.

`staging_folder` and `create_temp_folder` are the only places where the library deletes anything,
and each deletes only the uniquely named folder it created.
"""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_FOOTER_THREADS = 32


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount table or symlink."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.resolvePath(hadoop_path).toString()


def list_input_files(df: DataFrame, limit: int) -> list[str]:
    """Return up to `limit` input file paths of a DataFrame, without fetching the rest from the JVM."""
    return [unquote(path) for path in islice(df._jdf.inputFiles(), limit)]


def walk_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's path, size in bytes and modification time in epoch ms."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    statuses = file_system.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def read_parquet_schemas(spark: SparkSession, paths: Iterable[str]) -> Iterator[str]:
    """Yield each Parquet file's schema string, reading footers concurrently without a Spark job."""
    parquet = spark._jvm.org.apache.parquet
    reader_class = parquet.hadoop.ParquetFileReader
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    skip_row_groups = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_schema(path: str) -> str:
        footer = reader_class.readFooter(hadoop_conf, path_class(path), skip_row_groups)
        return footer.getFileMetaData().getSchema().toString()

    with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
        yield from pool.map(read_schema, paths)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_folders_with_marker(spark: SparkSession, parent: str, marker: str) -> set[str]:
    """Return the names of the folders directly under `parent` that contain the file `marker`."""
    file_system, pattern = _resolve_filesystem(spark, f"{literal(parent)}/*/{marker}")
    matches = file_system.globStatus(pattern) or []
    return {status.getPath().getParent().getName() for status in matches}


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *protected_paths: str
) -> None:
    """Raise `ValueError` if `output_path` equals, contains or is inside any of `protected_paths`.

    Overwriting such an output would damage the protected data.
    """
    output_prefix = qualify_path(spark, output_path).rstrip("/") + "/"
    for protected_path in protected_paths:
        literal_prefix, *glob_suffix = _GLOB_CHARACTER.split(
            qualify_path(spark, protected_path), maxsplit=1
        )
        protected_prefix = (
            literal_prefix.rpartition("/")[0]
            if glob_suffix
            else literal_prefix.rstrip("/")
        ) + "/"
        if protected_prefix.startswith(output_prefix) or (
            output_prefix.startswith(protected_prefix) and not glob_suffix
        ):
            raise ValueError(f"the output {output_path} overlaps {protected_path}")


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, made ready for `DataFrame.checkpoint`.

    Only a local session, which has no other machines, may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tripmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under the shared checkpoint root that is deleted on application exit."""
    path = f"{ensure_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder under `parent`, deleted on success and kept for recovery on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)
    yield path
    file_system.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    file_system, hadoop_path = _resolve_filesystem(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(target)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve_filesystem(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


def move_missing_files(spark: SparkSession, source: str, target: str) -> None:
    """Move files from `source` to `target`, skipping any that already exist there. Idempotent."""
    for name in set(children(spark, source)) - set(children(spark, target)):
        move(spark, f"{source}/{name}", f"{target}/{name}")
