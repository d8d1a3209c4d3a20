"""Read WARC files (ISO 28500) into one typed row per record."""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
)

from lanemeter.operators.frames import evaluate_once

_HEADER_SEPARATOR = "\r\n\r\n"
_BATCH_BYTES = 1 << 24


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into a binary `record` column.

    Each task holds one raw file in memory and decompresses it one record at a time. A truncated
    record at the end of a plain file is returned with the bytes that are available.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _records(content.as_py()):
                records.append(record)
                if (buffered_bytes := buffered_bytes + len(record)) > _BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(split_records, "record BINARY")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each `record` into its WARC fields, HTTP status and headers, and payload.

    The columns are `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile`,
    `payload_digest`, `http_status`, `http_headers` (an array of name/value structs) and `payload`.
    Missing or malformed fields are null.
    """
    warc = evaluate_once(
        records.select("record"),
        **_split_header_and_body(col("record"), "head", "block"),
    )
    http = evaluate_once(
        warc, **_split_header_and_body(col("block"), "http_head", "payload")
    )
    parsed = evaluate_once(http, fields=parse_headers(col("head")))
    fields = col("fields")
    status = regexp_extract("http_head", r"^HTTP/[\d.]+ +(\d{3})\b", 1)
    return parsed.select(
        header(fields, "warc-record-id").alias("record_id"),
        lower(header(fields, "warc-type")).alias("warc_type"),
        header(fields, "warc-target-uri").alias("target_uri"),
        _parse_utc_timestamp(header(fields, "warc-date")).alias("warc_date"),
        header(fields, "warc-profile").alias("profile"),
        header(fields, "warc-payload-digest").alias("payload_digest"),
        status.try_cast("int").alias("http_status"),
        parse_headers(col("http_head")).alias("http_headers"),
        "payload",
    )


def parse_headers(header_text: Column) -> Column:
    """Parse the headers after the start line into (name, value) structs, joining folded lines."""

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    unfolded = regexp_replace(header_text, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\s]+:[^\r\n]*)"), 1), parse_field
    )


def get_header_values(headers: Column, name: str) -> Column:
    """Return the values of all headers matching `name`, which must be lowercase."""
    return F.filter(headers, lambda field: lower(field["name"]) == name)["value"]


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase `name`, or null."""
    return get(get_header_values(headers, name), 0)


def _split_header_and_body(
    message: Column, header_col: str, body_col: str
) -> dict[str, Column]:
    """Split a message at the first blank line into header text and unmodified body bytes."""
    raw_header = substring_index(message.cast("string"), _HEADER_SEPARATOR, 1)
    return {
        header_col: make_valid_utf8(raw_header),
        body_col: substr(
            message, octet_length(raw_header) + len(_HEADER_SEPARATOR) + 1
        ),
    }


def _parse_utc_timestamp(date: Column) -> Column:
    return regexp_replace(date, r"(T[\d:.]+)$", "$1Z").try_cast("timestamp")


def _records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header_bytes = b"".join(lines)
            length_match = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header_bytes)
            yield header_bytes + stream.read(
                int(length_match[1]) if length_match else 0
            )
