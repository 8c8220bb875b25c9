"""Resolve "not modified" WARC revisit records into full responses.

Crawlers store no payload for an HTTP 304. If the validators match, the payload is taken from the
latest earlier full response for the same URL, and its headers are updated with those of the 304.

The as-of join range-partitions payload-free rows by URL and time into evenly sized slices, and
forward-fills each slice's last response into the next. This spreads a frequently fetched URL across
many tasks to avoid skew. Payloads are shuffled once, and hot join keys are salted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    last,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from tripmill.llm.warc import (
    extract_header_lines,
    extract_header_value,
    extract_status_code,
    with_canonical_url,
)
from tripmill.plans.joins import join_salted
from tripmill.plans.lineage import materialize
from tripmill.plans.ordering import SLICE_COLUMN, Slices

# Connection-specific headers that are never stored (RFC 9110, 7.6.1; RFC 9111, 3.1).
HOP_BY_HOP_FIELDS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "upgrade",
)

# Headers that describe the stored payload, which a 304 must not update (RFC 9111, 3.2).
PAYLOAD_FIELDS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "trailer",
    "transfer-encoding",
)

# Revisits sort before responses on timestamp ties, so they only match strictly earlier responses.
_CAPTURE_SORT_KEYS = ["warc_date", "is_response", "record_id", "capture"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of `warc.parse_records`.

    A not-modified revisit has the profile `server-not-modified`, or no profile and status 304. A
    full response has status 200 and is not truncated. Each row has the revisit's `record_id`,
    canonical `url` and `warc_date`, the response's `original_id` and `original_date`, and an
    `outcome`:

    - `validated`: the ETags match or, if either is missing, the Last-Modified dates match.
    - `unvalidated`: the revisit has no validator to compare.
    - `mismatch`: the validators do not match. There is no fallback to older responses.
    - `no_original`: there is no earlier full response.
    - `malformed`: the revisit's URL or date is missing or invalid.

    The first two outcomes also include the merged `headers` and the `payload`, which may be empty
    or large. Timestamp ties between responses go to the largest record id. Duplicate revisits each
    produce a row, while responses are deduplicated. Extra columns are ignored, and empty input
    returns no rows.
    """
    captures_df = _select_captures(records)
    metadata_df = materialize(
        with_canonical_url(captures_df, "target_uri", "url").drop("payload")
    )
    has_join_keys = col("url").isNotNull() & col("warc_date").isNotNull()
    malformed_df = metadata_df.filter(~has_join_keys & ~col("is_response"))
    revisits_df = _with_original(metadata_df.filter(has_join_keys)).unionByName(
        malformed_df, allowMissingColumns=True
    )
    outcomes_df = materialize(
        _apply_validation(
            revisits_df.withColumn("outcome", _validation_outcome(has_join_keys))
        )
    )

    resolved_df = outcomes_df.filter(col("capture").isNotNull())
    payloads_df = captures_df.filter("is_response").select("capture", "payload")
    return (
        join_salted(resolved_df, _deduplicate_payloads(payloads_df), ["capture"])
        .unionByName(
            outcomes_df.filter(col("capture").isNull()), allowMissingColumns=True
        )
        .drop("capture")
    )


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, adding a `capture` hash key to each."""
    status = extract_status_code(col("http_head"))
    warc_type = col("warc_type")
    is_response = (
        (warc_type == "response") & (status == 200) & ~col("truncated").eqNullSafe(True)
    )
    is_not_modified = coalesce(
        col("profile").endswith("/server-not-modified"), status == 304
    )
    columns = ["record_id", "target_uri", "warc_date", "http_head", "payload"]
    capture_key = struct(
        xxhash64(*columns[:3]).alias("named"), xxhash64(*columns).alias("held")
    )
    return records.filter(
        is_response | ((warc_type == "revisit") & is_not_modified)
    ).select(
        *columns,
        (warc_type == "response").alias("is_response"),
        capture_key.alias("capture")
    )


def _deduplicate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Keep one row per `capture` key.

    `row_number` drops duplicates both before and after the shuffle without comparing payloads.
    """
    row_number = F.row_number().over(Window.partitionBy("capture").orderBy(lit(0)))
    return (
        payloads_df.withColumn("copy", row_number).filter(col("copy") == 1).drop("copy")
    )


def _with_original(captures_df: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier response for its URL, added as `original`.

    Only a slice's last URL can span later slices, so at most one row per slice is carried forward.
    """
    slices = Slices.of(captures_df, ["url"], _CAPTURE_SORT_KEYS)
    response = when(col("is_response"), struct(*_CAPTURE_SORT_KEYS, "http_head"))
    boundaries_df = slices.rows.groupBy(SLICE_COLUMN).agg(
        array(F.min("url"), F.max("url")).alias("urls")
    )
    boundaries_df = boundaries_df.select(
        SLICE_COLUMN, explode(array_distinct("urls")).alias("url")
    )
    url_window = Window.partitionBy("url").orderBy(SLICE_COLUMN)
    prior_slices_window = url_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = (
        slices.rows.join(broadcast(boundaries_df), [SLICE_COLUMN, "url"])
        .groupBy(SLICE_COLUMN, "url")
        .agg(F.max(response).alias("last"))
        .select(
            SLICE_COLUMN,
            "url",
            F.max("last").over(prior_slices_window).alias("carried"),
        )
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, "url").orderBy(*_CAPTURE_SORT_KEYS)
    original = coalesce(last(response, ignorenulls=True).over(slice_window), "carried")
    return (
        slices.one_task_each(slices.rows)
        .join(broadcast(carryover_df), [SLICE_COLUMN, "url"], "left")
        .select(*captures_df.columns, original.alias("original"))
        .filter(~col("is_response"))
    )


def _validation_outcome(has_join_keys: Column) -> Column:
    """Classify a revisit by comparing validators per RFC 9111, 4.3.4.

    A strong ETag matches only the same strong ETag; a weak ETag matches its weak or strong form.
    """
    http_heads = col("http_head"), col("original.http_head")
    etag, stored_etag = (extract_header_value(head, "ETag") for head in http_heads)
    last_modified, stored_last_modified = (
        extract_header_value(head, "Last-Modified") for head in http_heads
    )
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    return (
        when(~has_join_keys, "malformed")
        .when(col("original").isNull(), "no_original")
        .when(etag.isNull() & last_modified.isNull(), "unvalidated")
        .when(
            coalesce(etag_matches, last_modified == stored_last_modified), "validated"
        )
        .otherwise("mismatch")
    )


def _field_name(line: Column) -> Column:
    return lower(substring_index(line, ":", 1))


def _filter_storable_headers(
    http_head: Column, excluded_fields: tuple[str, ...]
) -> Column:
    """Return the header lines, except `excluded_fields` and any listed in the Connection header."""
    connection_fields = array_join(
        regexp_extract_all(http_head, lit(r"\n(?i:connection):(.*)"), 1), ","
    )
    field_names = concat(
        lit(list(excluded_fields)), split(lower(trim(connection_fields)), r"\s*,\s*")
    )
    return _without_fields(extract_header_lines(http_head), field_names)


def _without_fields(lines: Column, field_names: Column) -> Column:
    """Drop header lines whose field name is in `field_names`.

    Binding `field_names` to a lambda variable evaluates it once instead of once per line.
    """

    def filter_lines(bound_names: Column) -> Column:
        return F.filter(
            lines, lambda line: ~array_contains(bound_names, _field_name(line))
        )

    return transform(array(field_names), filter_lines)[0]


def _apply_validation(revisits_df: DataFrame) -> DataFrame:
    """Merge headers for accepted revisits and set `capture` to null for the rest."""
    is_accepted = col("outcome").isin("validated", "unvalidated")
    revisit_headers = _filter_storable_headers(
        col("http_head"), HOP_BY_HOP_FIELDS + PAYLOAD_FIELDS
    )
    stored_headers = _filter_storable_headers(
        col("original.http_head"), HOP_BY_HOP_FIELDS
    )
    merged_headers = concat(
        _without_fields(stored_headers, transform("fresh", _field_name)), "fresh"
    )
    return revisits_df.withColumn("fresh", revisit_headers).select(
        "record_id",
        "url",
        "warc_date",
        col("original.record_id").alias("original_id"),
        col("original.warc_date").alias("original_date"),
        "outcome",
        when(is_accepted, merged_headers).alias("headers"),
        when(is_accepted, col("original.capture")).alias("capture"),
    )
