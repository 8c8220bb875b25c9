"""Tests for WARC parsing and revisit resolution, on synthetic valid and malformed records."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, substring_index

from tests.comparison import assert_rows_equal
from tripmill.llm.revisits import resolve_revisits
from tripmill.llm.warc import (
    UNREADABLE_WARC_TYPE,
    _batch_records,
    parse_records,
    read_warc,
    with_canonical_url,
)
from tripmill.sources.tables import create_local_dataframe

PROFILES = "http://netpreserve.org/warc/1.1/revisit"
NOT_MODIFIED = f"WARC-Profile: {PROFILES}/server-not-modified"
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 06 Jan 2025 00:00:00 GMT"


def record(record_id, warc_type, url, minute, block, *extra_headers):
    timestamp = (
        "never"
        if minute is None
        else (datetime(2025, 2, 1) + timedelta(minutes=minute))
    )
    lines = [
        "WARC/1.1",
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {str(timestamp).replace(' ', 'T')}Z",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def http(status, *headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode() + body


def response(record_id, url, minute, *headers, body=None):
    body = record_id.encode() if body is None else body
    return record(record_id, "response", url, minute, http(200, *headers, body=body))


def revisit(record_id, url, minute, *headers):
    return record(record_id, "revisit", url, minute, http(304, *headers), NOT_MODIFIED)


def parse_and_resolve(spark, records):
    raw_df = create_local_dataframe(spark, zip(records), "record binary").repartition(3)
    conflicting_cols = dict.fromkeys(
        ["head", "url", "capture", "outcome", "original"], lit("extra")
    )
    return resolve_revisits(
        parse_records(raw_df.withColumns(conflicting_cols)).withColumns(
            conflicting_cols
        )
    )


def test_etag_and_last_modified_determine_outcome(spark):
    cases = [
        (['ETag: "a"'], ['etag:"a" '], "validated"),
        (['ETag: "a"'], ['ETag: W/"a"'], "validated"),
        (['ETag: W/"a"'], ['ETag: W/"a"'], "validated"),
        (['ETag: W/"a"'], ['ETag: "a"'], "mismatch"),
        (
            ['ETag: "a"', LAST_MODIFIED_HEADER],
            ['ETag: "b"', LAST_MODIFIED_HEADER],
            "mismatch",
        ),
        ([LAST_MODIFIED_HEADER], ['ETag: "b"', LAST_MODIFIED_HEADER], "validated"),
        (
            [LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER.replace("06", "13")],
            "mismatch",
        ),
        ([], ['ETag: "a"'], "mismatch"),
        (['ETag: "a"'], [], "unvalidated"),
    ]
    records, expected = [], []
    for i, (original_headers, revisit_headers, outcome) in enumerate(cases):
        url = f"http://example.com/{i}"
        records += [
            response("full", url, 0, *original_headers),
            revisit(str(i), url, 1, *revisit_headers),
        ]
        expected.append((str(i), outcome, None if outcome == "mismatch" else b"full"))
    assert_rows_equal(
        parse_and_resolve(spark, records).select("record_id", "outcome", "payload"),
        expected,
    )


def test_revisit_updates_only_allowed_headers(spark):
    original_headers = [
        "Content-Type: a/b",
        "Set-Cookie: a",
        "SET-COOKIE: b",
        "Vary: x,\r\n  y",
        "TE: z",
    ]
    revisit_headers = [
        "content-type: c/d",
        "Content-Length: 0",
        "set-cookie: c",
        "set-cookie: d",
    ]
    revisit_headers += ["Connection: close, X-Hop", "X-Hop: 1", "X-New: 2"]
    url = "http://example.com/"
    row = parse_and_resolve(
        spark,
        [
            response("a", url, 0, *original_headers),
            revisit("b", url, 1, *revisit_headers),
        ],
    ).first()
    assert row.headers == [
        *original_headers[:1],
        "Vary: x, y",
        "set-cookie: c",
        "set-cookie: d",
        "X-New: 2",
    ]


def test_handles_malformed_and_edge_case_records(spark):
    url = "http://example.com/"
    binary_payload = bytes(range(256)) * 4000 + b"\r\n\r\n\xff"
    records = [
        None,
        b"",
        b"\xff\xfe not a record",
        revisit("too early", url, 1),
        response("tie 1", url, 1),
        *[response("tie 2", url, 1, body=binary_payload)] * 2,
        record("gone", "response", url, 2, http(404)),
        record("partial", "response", url, 2, http(200), "WARC-Truncated: length"),
        response("cut off", url, 2, body=b"x" * 50)[:-20],
        record(
            "other profile",
            "revisit",
            url,
            3,
            b"",
            f"WARC-Profile: {PROFILES}/identical",
        ),
        record("no block", "revisit", f"<{url}>", 3, b"", NOT_MODIFIED),
        response("blank", url, 4, body=b""),
        *[record("no profile", "revisit", url, 5, http(304))] * 2,
        revisit("no date", url, None),
        revisit("no url", "", 5),
    ]
    assert_rows_equal(
        parse_and_resolve(spark, records).select(
            "record_id", "original_id", "outcome", "payload"
        ),
        [
            ("too early", None, "no_original", None),
            ("no block", "tie 2", "unvalidated", binary_payload),
            *[("no profile", "blank", "unvalidated", b"")] * 2,
            ("no date", None, "malformed", None),
            ("no url", None, "malformed", None),
        ],
    )


def test_resolves_skewed_url_across_time_slices(spark, as_if_huge):
    rng = random.Random(0)
    records = []
    expected = []
    latest_by_url = {}
    for minute in range(900):
        url = f"http://example.com/{rng.choice([5, 5, 5, rng.randrange(10)])}"
        if rng.random() < (0.004 if url.endswith("5") else 0.3):
            latest_by_url[url] = f"full {minute}"
            records.append(response(latest_by_url[url], url, minute))
        else:
            records.append(revisit(str(minute), f"{url.upper()}#top", minute))
            expected.append(
                (
                    str(minute),
                    latest_by_url.get(url),
                    url in latest_by_url and latest_by_url[url].encode(),
                )
            )
    actual = (
        parse_and_resolve(spark, records)
        .select("record_id", "original_id", "payload")
        .collect()
    )
    assert_rows_equal([(*row[:2], row.payload or False) for row in actual], expected)


@pytest.mark.parametrize("streamed", [True, False])
def test_splits_by_content_length_and_recovers_records_before_corruption(
    spark, tmp_path, monkeypatch, streamed
):
    if not streamed:
        monkeypatch.setattr("tripmill.llm.warc.can_reach", lambda path: False)
    url = "http://example.com/"
    nested_record = response("quoted in a payload", url, 0)
    records = [response("a", url, 0, body=nested_record), response("b", url, 1)]
    first_gz, second_gz = map(gzip.compress, records)
    valid_files = {
        "100% plain.warc": b"".join(records),
        "packed.warc.gz": first_gz + second_gz,
    }
    corrupt_files = {
        "cut.warc.gz": first_gz + second_gz[:-60],
        "garbled.warc.gz": first_gz + second_gz[:10] + b"\xff" * 50,
        "trailing.warc.gz": first_gz + b"not gzip",
    }
    for name, content in (
        valid_files | corrupt_files | {"empty.warc": b"", "notes.txt": records[1]}
    ).items():
        (tmp_path / name).write_bytes(content)

    actual_df = read_warc(spark, str(tmp_path))
    is_unreadable = col("warc_type") == UNREADABLE_WARC_TYPE
    expected = [("a", nested_record)] * len(valid_files | corrupt_files) + [
        ("b", b"b")
    ] * len(valid_files)
    assert_rows_equal(
        actual_df.filter(~is_unreadable).select("record_id", "payload"), expected
    )
    assert_rows_equal(
        actual_df.filter(is_unreadable).select(substring_index("target_uri", "/", -1)),
        zip(corrupt_files),
    )


def test_streams_file_exceeding_binary_file_max_length(spark, configure, tmp_path):
    configure("spark.sql.sources.binaryFile.maxLength", 1000)
    (tmp_path / "large.warc").write_bytes(response("a", "http://example.com/", 0) * 100)
    assert read_warc(spark, str(tmp_path)).count() == 100


def test_handles_empty_input(spark):
    assert parse_and_resolve(spark, []).collect() == []


def test_canonicalizes_urls(spark):
    expected = {
        " HTTP://User:Pw@Example.COM.:80#x ": "http://example.com/",
        "https://example.com:443/A/b?z=1&utm_source=x&a=2&": "https://example.com/A/b?a=2&z=1",
        "https://example.com:80?gclid=1": "https://example.com:80/",
        "http://[::1]:8080//a?to=http://b/?c": "http://[::1]:8080//a?to=http://b/?c",
        "http://example.com/%7ea%2fb%c3%a9?%62=%3d&a": "http://example.com/~a%2Fb%C3%A9?a&b=%3D",
        "http://ex%41mple.com/100%/%zz%2541%4": "http://example.com/100%/%zz%2541%4",
        "http://example.com/a/./b/../../../c/.?x=/../": "http://example.com/c/?x=/../",
        "http://example.com/a//b/%2E%2e": "http://example.com/a//",
        "http://example.com/..a/.../b.": "http://example.com/..a/.../b.",
        "dns:example.com": None,
        "": None,
        None: None,
    }
    urls_df = create_local_dataframe(spark, zip(expected), "url string")
    assert dict(with_canonical_url(urls_df, "url", "canonical").collect()) == expected


def test_batches_records_by_byte_size():
    records = [b"a" * size for size in (25, 4, 6, 1, 10, 3)]
    sizes = [list(map(len, batch)) for batch in _batch_records(records, 10)]
    assert sizes == [[25], [4, 6], [1], [10], [3]]
    assert list(_batch_records([], 10)) == []
