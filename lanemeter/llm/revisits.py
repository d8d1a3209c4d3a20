"""Restore the payloads of WARC revisit records for "304 Not Modified" responses.

Such a record has headers but no payload. It refers to the latest prior full response for the same
canonical URL, provided their validators match. That response's headers are then freshened as in
an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).

The as-of join uses only URLs, timestamps and ids, pre-aggregated map-side to one row per timestamp
and bucketed by time, so a continuously crawled URL is still spread across many tasks.
Payloads are shuffled once, by record id.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    unix_micros,
    when,
)

from lanemeter.llm.corpus import let, materialize
from lanemeter.llm.urls import canonical_url
from lanemeter.llm.warc import header, get_header_values
from lanemeter.operators.frames import evaluate_once
from lanemeter.operators.joins import broadcast_if_small
from lanemeter.operators.running import max_of, with_running_aggregates

# Headers that a 304 must not update: hop-by-hop headers and those describing the stored payload.
UNMERGED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
_BLOCK_BITS = 30  # Each time block spans 2 ** 30 microseconds, about 18 minutes.


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, the output of `parse_records`.

    The `outcome` is one of:

    - `resolved`: the row has the original's `payload` and the merged `http_headers`.
    - `validator_mismatch`: the first shared validator (payload digest, ETag, Last-Modified) differs.
    - `unverified`: the two records have no validator in common.
    - `no_earlier_response`: no response with status 200 strictly precedes the revisit.
    - `invalid`: the revisit has no HTTP URL or no date.

    Unresolved rows keep their own headers and have no payload. `refers_to` and `refers_to_date`
    identify the response that was checked; timestamp ties are broken by the greatest id. Records
    with a null id are dropped, and the rest are deduplicated by id, keeping the earliest. Other
    record types and extra columns are ignored, payloads may be empty or of any length, and empty
    input returns no rows.
    """
    captures = _select_captures(records)
    metadata = materialize(
        captures.drop("payload").withColumn("url", canonical_url("uri"))
    )
    duplicate_ids = materialize(
        metadata.groupBy("record_id").count().filter("count > 1").drop("count")
    )
    metadata = _deduplicate_captures(metadata, duplicate_ids)
    revisits = metadata.filter("is_revisit").withColumn(
        "instant", unix_micros("warc_date")
    )
    with_refs = materialize(
        revisits.join(
            _find_latest_prior_responses(metadata), ["url", "instant"], "left"
        )
    )

    originals = _deduplicate_captures(
        captures.filter("NOT is_revisit"), duplicate_ids
    ).select(col("record_id").alias("refers_to"), struct("*").alias("original"))
    matched = with_refs.join(originals.hint("merge"), "refers_to")
    all_revisits = matched.unionByName(
        with_refs.filter("refers_to IS NULL"), allowMissingColumns=True
    )

    is_resolved = col("outcome") == "resolved"
    revisit_headers = col("http_headers")
    merged_headers = merge_headers(col("original.http_headers"), revisit_headers)
    return evaluate_once(all_revisits, outcome=_outcome()).select(
        "record_id",
        col("uri").alias("target_uri"),
        col("url").alias("canonical_url"),
        "warc_date",
        "outcome",
        "refers_to",
        col("original.warc_date").alias("refers_to_date"),
        when(is_resolved, merged_headers)
        .otherwise(revisit_headers)
        .alias("http_headers"),
        when(is_resolved, col("original.payload")).alias("payload"),
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge eligible new headers into the stored ones, replacing all fields with the same name."""

    def lower_name(field: Column) -> Column:
        return lower(field["name"])

    def drop_headers(fields: Column, names: Column) -> Column:
        return let(
            names,
            lambda n: F.filter(fields, lambda f: ~array_contains(n, lower_name(f))),
        )

    connection_options = lower(
        array_join(get_header_values(new_headers, "connection"), ",")
    )
    excluded_names = concat(
        lit(list(UNMERGED_HEADERS)), split(connection_options, r"\s*,\s*")
    )
    return let(
        drop_headers(new_headers, excluded_names),
        lambda updates: concat(
            drop_headers(stored_headers, transform(updates, lower_name)), updates
        ),
    )


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits."""
    warc_type = col("warc_type")
    status = col("http_status")
    not_modified = coalesce(
        col("profile").contains("/server-not-modified"), status == 304
    )
    is_capture = ((warc_type == "response") & (status == 200)) | (
        (warc_type == "revisit") & not_modified
    )
    empty_headers = array().cast("array<struct<name:string,value:string>>")
    return records.filter(is_capture & col("record_id").isNotNull()).select(
        "record_id",
        (warc_type == "revisit").alias("is_revisit"),
        col("target_uri").alias("uri"),
        "warc_date",
        "payload_digest",
        coalesce("http_headers", empty_headers).alias("http_headers"),
        "payload",
    )


def _deduplicate_captures(captures: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep the earliest capture per id, shuffling only the rows with duplicate ids."""
    duplicate_lookup = broadcast_if_small(duplicate_ids)
    earliest = F.min(
        struct("warc_date", *captures.drop("record_id", "warc_date").columns)
    )
    deduplicated = (
        captures.join(duplicate_lookup, "record_id", "left_semi")
        .groupBy("record_id")
        .agg(earliest.alias("first"))
        .select("record_id", "first.*")
    )
    return captures.join(duplicate_lookup, "record_id", "left_anti").unionByName(
        deduplicated
    )


def _find_latest_prior_responses(metadata: DataFrame) -> DataFrame:
    """Return the latest prior response id as `refers_to` for each revisit's `url` and `instant`."""
    by_timestamp = metadata.groupBy(
        "url", unix_micros("warc_date").alias("instant")
    ).agg(
        F.max(when(~col("is_revisit"), col("record_id"))).alias("response"),
        F.max("is_revisit").alias("revisited"),
    )
    latest = max_of(when(col("response").isNotNull(), struct("instant", "response")))
    timeline = with_running_aggregates(
        by_timestamp,
        ["url"],
        ["instant"],
        {"latest": latest},
        exclusive=True,
        block_bits=_BLOCK_BITS,
    )
    return materialize(
        timeline.filter("revisited").select(
            "url", "instant", expr("latest.response AS refers_to")
        )
    )


def _outcome() -> Column:
    def headers_match(get_validator: Callable[[Column], Column]) -> Column:
        return get_validator(col("http_headers")) == get_validator(
            col("original.http_headers")
        )

    validators_match = coalesce(
        _same_digest(), headers_match(_etag), headers_match(_last_modified)
    )
    return (
        when(col("url").isNull() | col("warc_date").isNull(), "invalid")
        .when(col("refers_to").isNull(), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("unverified")
    )


def _same_digest() -> Column:
    """Compare payload digests, returning null unless both exist and use the same algorithm."""
    revisit = lower("payload_digest")
    original = lower("original.payload_digest")
    return when(
        substring_index(revisit, ":", 1) == substring_index(original, ":", 1),
        revisit == original,
    )


def _etag(headers: Column) -> Column:
    """Return the ETag without `W/` or quotes, since conditional requests use weak comparison."""
    return regexp_replace(header(headers, "etag"), '^W/|"', "")


def _last_modified(headers: Column) -> Column:
    return regexp_replace(lower(header(headers, "last-modified")), r"\s+", " ")
