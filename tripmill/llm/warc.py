"""Read WARC records (ISO 28500), parse their HTTP headers, and canonicalize URLs."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    decode,
    left,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    startswith,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from tripmill.sources.file_tasks import can_reach, open_file
from tripmill.sources.storage import list_input_files

# Query parameters that identify the traffic source rather than the requested resource.
TRACKING_PARAMETERS = ("utm_[^=]*", "gclid", "fbclid", "msclkid")

# WARC type of the sentinel record emitted when the rest of a file cannot be decompressed.
UNREADABLE_WARC_TYPE = "unreadable"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20
_PERCENT_ESCAPE_PATTERN = r"%\p{XDigit}{2}"
_ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]+"
_TOKEN_PATTERN = r"[!#$%&'*+.^_`|~0-9A-Za-z-]+"


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read all `*.warc` and `*.warc.gz` files. See `parse_records` for the schema.

    Tasks stream files record by record, so memory use does not depend on file size. Filesystems
    that Arrow cannot open fall back to Spark, which loads whole files and needs them under 2 GiB.

    Truncated or corrupt files are read as far as possible. For compressed files, the data loss is
    reported by a final row with type `UNREADABLE_WARC_TYPE` and the file path as `target_uri`.
    """
    options = {"pathGlobFilter": "*.warc{,.gz}", "recursiveFileLookup": True}
    files = spark.read.load(input_dir, "binaryFile", **options).select(
        "path", "content"
    )
    if all(map(can_reach, list_input_files(files, 1))):
        files = files.withColumn("content", lit(None).cast("binary"))
    return parse_records(files.mapInArrow(_read_record_batches, "record binary"))


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield raw record batches from each file's `content`, or from `path` if `content` is null."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            source = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_file(path)
            )
            with io.BufferedReader(source, _BATCH_BYTES) as reader:
                for records in _batch_records(
                    _iter_file_records(reader, path), _BATCH_BYTES
                ):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _iter_file_records(reader: io.BufferedReader, path: str) -> Iterator[bytes]:
    is_gzipped = reader.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
    try:
        yield from _iter_raw_records(gzip.open(reader) if is_gzipped else reader)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield f"WARC/1.1\r\nWARC-Type: {UNREADABLE_WARC_TYPE}\r\nWARC-Target-URI: {path}".encode()


def _batch_records(records: Iterable[bytes], max_bytes: int) -> Iterator[list[bytes]]:
    """Group records into batches of up to `max_bytes`. An oversized record gets its own batch."""
    batch, batch_bytes = [], 0
    for record in records:
        if batch and batch_bytes + len(record) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(record)
        batch_bytes += len(record)
    if batch:
        yield batch


def _iter_raw_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by Content-Length, since a payload may look like a record."""
    for line in stream:
        if line.startswith(b"WARC/"):
            head = line + b"".join(takewhile(bytes.strip, stream)) + b"\r\n"
            length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d{1,9})\s", head)
            yield head + stream.read(int(length_match[1]) if length_match else 0)


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary column `record`, which holds one uncompressed WARC record per row.

    Returns `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile` and `truncated`, plus the
    `http_head` (status line and headers) and `payload` of the embedded HTTP response. Missing or
    malformed fields are null, and no record is dropped. Other columns are ignored.
    """
    split_df = _split_head_and_body(
        raw_df.select(col("record").cast("binary").alias("message"))
    )
    head = col("head").cast("string")
    content_length = extract_header_value(head, "Content-Length").try_cast("int")
    records = split_df.select(
        extract_header_value(head, "WARC-Record-ID").alias("record_id"),
        lower(extract_header_value(head, "WARC-Type")).alias("warc_type"),
        btrim(extract_header_value(head, "WARC-Target-URI"), lit("<>")).alias(
            "target_uri"
        ),
        extract_header_value(head, "WARC-Date")
        .try_cast("timestamp")
        .alias("warc_date"),
        extract_header_value(head, "WARC-Profile").alias("profile"),
        extract_header_value(head, "WARC-Truncated").isNotNull().alias("truncated"),
        (length("body") < content_length).alias("cut_short"),
        substring("body", 1, coalesce(content_length, length("body"))).alias("message"),
    )
    is_http = startswith("message", lit(b"HTTP/"))
    return _split_head_and_body(records).select(
        "record_id",
        "warc_type",
        "target_uri",
        "warc_date",
        "profile",
        (col("truncated") | coalesce("cut_short", lit(False))).alias("truncated"),
        when(is_http, decode("head", "ISO-8859-1")).alias("http_head"),
        when(is_http, col("body")).alias("payload"),
    )


def _split_head_and_body(df: DataFrame) -> DataFrame:
    """Split `message` into `head` and `body` columns. Without a blank line, `body` is empty."""
    message_text = col("message").cast("string")
    head = substring_index(message_text, _BLANK_LINE.decode(), 1).cast("binary")
    body = substring(
        "message", length("head") + len(_BLANK_LINE) + 1, length("message")
    )
    return df.withColumn("head", head).withColumn("body", body)


def extract_header_value(head: Column, name: str) -> Column:
    """Return the first value of header `name` (case-insensitive), or null if missing or empty."""
    value = regexp_extract(head, rf"\n(?i:{name}):[ \t]*([^\r\n]*[^\s])", 1)
    return nullif(value, lit(""))


def extract_header_lines(head: Column) -> Column:
    """Return the `Name: value` HTTP header lines in order, unfolding continuation lines."""
    unfolded = regexp_replace(coalesce(head, lit("")), r"\r?\n[ \t]+", " ")
    return regexp_extract_all(unfolded, lit(rf"\n({_TOKEN_PATTERN}:[^\r\n]*)"), 1)


def extract_status_code(head: Column) -> Column:
    """Extract the status code from an HTTP response's status line."""
    return regexp_extract(head, r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")


def with_canonical_url(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with the canonical form of `input_col`, so equivalent URLs compare equal.

    Scheme and host are lowercased. Credentials, a default port, a trailing dot in the host, the
    fragment and tracking parameters are dropped, an empty path becomes "/", and parameters are
    sorted. Percent-encoding and dot segments are normalized (RFC 3986, 6.2.2). Path case is
    preserved, and http and https remain distinct. Values that are not absolute URLs yield null.
    """
    df = df.withColumn(
        output_col,
        _normalize_percent_encoding(substring_index(trim(input_col), "#", 1)),
    )
    url = col(output_col)
    origin = lower(regexp_extract(url, _ORIGIN_PATTERN, 0))
    origin = regexp_replace(origin, r"(?<=//).*@|\.(?=(:\d*)?$)", "")
    origin = regexp_replace(
        origin, r"^(http:.*):(?:80)?$|^(https:.*):(?:443)?$", "$1$2"
    )
    path = _normalize_path(regexp_extract(url, r"://[^/?]+/?([^?]*)", 1))
    tracking_pattern = "|".join(TRACKING_PARAMETERS)
    query = regexp_extract(url, r"\?(.*)", 1)
    params = regexp_extract_all(
        query, lit(rf"(?:^|&)(?!(?i:{tracking_pattern})=)([^&]+)"), 1
    )
    sorted_query = array_join(sort_array(params), "&")
    canonical = regexp_replace(concat(origin, path, lit("?"), sorted_query), r"\?$", "")
    return df.withColumn(output_col, when(url.rlike(_ORIGIN_PATTERN), canonical))


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = upper(left(part, lit(3)))
        character = decode(unhex(substring(part, 2, 2)), "ISO-8859-1")
        replacement = when(character.rlike(r"[A-Za-z0-9._~-]"), character).otherwise(
            escape
        )
        return when(
            part.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"), overlay(part, replacement, 1, 3)
        ).otherwise(part)

    normalized = array_join(
        transform(split(url, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape), ""
    )
    return when(url.contains("%"), normalized).otherwise(url)


def _normalize_path(path: Column) -> Column:
    """Prefix a path with "/" and resolve its "." and ".." segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    dot_pattern = r"(^|/)\.\.?"
    segments = split(regexp_replace(path, f"{dot_pattern}$", "$0/"), "/")
    resolved = aggregate(segments, lit(""), apply_segment)
    return when(path.rlike(f"{dot_pattern}(/|$)"), resolved).otherwise(
        concat(lit("/"), path)
    )
