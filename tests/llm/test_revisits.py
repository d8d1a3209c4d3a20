"""Tests for WARC parsing and revisit resolution. All records are synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import lit

from lanemeter.llm.revisits import resolve_revisits
from lanemeter.llm.urls import canonical_url
from lanemeter.llm.warc import parse_records, read_warc
from tests.llm.support import collect_by_id
from tests.support import make_df

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
TAG = 'ETag: "v1"'
DATE = "Last-Modified: Sun, 01 Feb 2026 00:00:00 GMT"


def record(
    record_id, url, offset_seconds, status, *headers, body=b"", **warc_fields
) -> bytes:
    fields = {
        "Type": "revisit" if status == 304 else "response",
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": (
            None
            if offset_seconds is None
            else f"{START + timedelta(seconds=offset_seconds):%FT%T}Z"
        ),
        "Profile": (
            f"{REVISIT_PROFILE_PREFIX}server-not-modified" if status == 304 else None
        ),
    } | {key.replace("_", "-"): value for key, value in warc_fields.items()}
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1") + body
    )
    header_lines = [
        f"WARC-{key}: {value}" for key, value in fields.items() if value is not None
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(http_block)}", "", ""]
    )
    return warc_header.encode() + http_block


def parse_raw_records(spark, records: list):
    return parse_records(make_df(spark, "record BINARY", [(raw,) for raw in records]))


def test_canonical_url_normalizes_equivalent_urls_and_distinguishes_different_pages(
    spark,
):
    expected = {
        "http://example.com": "example.com/",
        "<HTTPS://me:x@WWW.Example.COM.:443/#top>": "example.com/",
        "http://example.com:443/A/": "example.com:443/A/",
        "http://m.example.com:80/a/./b/../../../c/d/..": "m.example.com/c/",
        "http://example.com/%7eme%2fx%zz%?b=2&&utm_source=x&a=%41&gclid=1": (
            "example.com/~me%2Fx%zz%?a=A&b=2"
        ),
        "http://[::1]:8080?utm_x=1": "[::1]:8080/",
        "dns:example.com": None,
        "http://": None,
        "": None,
        None: None,
    }
    urls_df = make_df(spark, "url STRING", [(url,) for url in expected])
    assert (
        collect_by_id(
            urls_df.withColumn("normal", canonical_url("url")), "normal", key="url"
        )
        == expected
    )


def test_splits_warc_files_into_records_and_preserves_payload_bytes(spark, tmp_path):
    bodies = {
        "a": b"",
        "b": bytes(range(256)) * 9000,
        "c": b"\r\n\r\nWARC/1.1\r\n\r\n\xff",
    }
    records = [
        record(
            record_id,
            "http://x.example",
            7,
            200,
            "X: caf\xe9",
            "Y: one",
            "\ttwo",
            body=body,
        )
        + b"\r\n\r\n"
        for record_id, body in bodies.items()
    ]
    (tmp_path / "plain.warc").write_bytes(records[0])
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1:])))
    records_df = parse_records(read_warc(spark, str(tmp_path)))
    expected_headers = [
        {"name": "X", "value": "caf�"},
        {"name": "Y", "value": "one two"},
    ]
    assert collect_by_id(
        records_df, "payload", "warc_date", "http_headers", key="record_id"
    ) == {
        record_id: (body, START + timedelta(seconds=7), expected_headers)
        for record_id, body in bodies.items()
    }


def test_assigns_expected_outcome_to_each_revisit(spark):
    url = "http://x.example/"
    cases = {
        "weak": (
            "resolved",
            record("weak", "HTTPS://www.x.example#a", 11, 304, 'etag: W/"v1"'),
        ),
        "dated": ("resolved", record("dated", url, 10**6, 304, DATE, Profile=None)),
        "digest": (
            "resolved",
            record("digest", url, 12, 304, Payload_Digest="SHA1:AAA"),
        ),
        "md5": ("resolved", record("md5", url, 12, 304, TAG, Payload_Digest="md5:b")),
        "stale": (
            "validator_mismatch",
            record("stale", url, 12, 304, 'ETag: "v0"', DATE),
        ),
        "new": (
            "validator_mismatch",
            record("new", url, 12, 304, TAG, Payload_Digest="sha1:b"),
        ),
        "bare": ("unverified", record("bare", url, 12, 304)),
        "tied": ("no_earlier_response", record("tied", url, 5, 304, TAG)),
        "alone": ("no_earlier_response", record("alone", f"{url}b", 12, 304, TAG)),
        "no url": ("invalid", record("no url", None, 12, 304, TAG)),
        "no date": ("invalid", record("no date", url, None, 304, TAG)),
    }
    other_records = [
        record("old", url, 5, 200, 'ETag: "v0"', body=b"old"),
        record("a tie", url, 10, 200, TAG, body=b"loses"),
        *[
            record(
                "full", url, 10, 200, TAG, DATE, body=b"page", Payload_Digest="sha1:aaa"
            )
        ]
        * 2,
        record("error", url, 11, 503, body=b"busy"),
        record("undated", url, None, 200, TAG),
        record(
            "copy",
            url,
            12,
            304,
            TAG,
            Profile=f"{REVISIT_PROFILE_PREFIX}identical-payload-digest",
        ),
        record(None, url, 12, 304, TAG),
        cases["weak"][1],
        *(None, b"", b"\xff no record"),
    ]
    records_df = parse_raw_records(
        spark, [*other_records, *(raw for _, raw in cases.values())]
    )
    conflicting_columns_df = records_df.withColumns(
        dict.fromkeys(["url", "outcome", "refers_to"], lit(1))
    )
    assert collect_by_id(
        resolve_revisits(conflicting_columns_df), "outcome", "payload", key="record_id"
    ) == {
        record_id: (outcome, b"page" if outcome == "resolved" else None)
        for record_id, (outcome, _) in cases.items()
    }


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
        "Server: s",
        TAG,
    ]
    revisit_headers = [
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, x-hop",
        "X-Hop: new",
        TAG,
    ]
    url = "http://x.example"
    records = [
        record("full", url, 0, 200, *stored_headers),
        record("again", url, 1, 304, *revisit_headers),
    ]
    (merged_headers,) = (
        resolve_revisits(parse_raw_records(spark, records))
        .select("http_headers")
        .first()
    )
    expected = ["Content-Length: 4", "X-Hop: old", "Server: s", "set-cookie: c", TAG]
    assert [f"{name}: {value}" for name, value in merged_headers] == expected


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(0)
    visits = [
        (
            f"{n:04}",
            f"http://{rng.choice('aaab')}{n % 3}.example",
            rng.randrange(400) * 300,
        )
        for n in range(1500)
    ]
    responses, revisits = visits[:100], visits[100:]
    records = [record(*v, 200, TAG) for v in responses] + [
        record(*v, 304, TAG) for v in revisits
    ]
    actual = collect_by_id(
        resolve_revisits(parse_raw_records(spark, records)),
        "refers_to",
        key="record_id",
    )
    assert len(actual) == len(revisits)
    for record_id, url, offset_seconds in revisits:
        earlier_responses = [
            (s, n) for n, u, s in responses if u == url and s < offset_seconds
        ]
        assert actual[record_id] == (
            max(earlier_responses)[1] if earlier_responses else None
        )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).isEmpty()
