"""Read text files from a byte offset, which Spark's built-in readers do not support.

The requested bytes are split into ranges, and each task opens its files through Arrow, which
supports mounted disks, HDFS, S3 and GCS. Input rows identify their file by `uri`; their other
columns are passed through.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    substring_index,
)
from pyspark.sql.types import StructType

from lanemeter.operators.running import max_of, with_running_aggregates, sum_of
from lanemeter.session import staged

RANGE_BYTES = 32 << 20

_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|xz|zip|zst)$"
_RANGES_PER_BLOCK_BITS = 14


def list_plain_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the `uri` and current `size` of every non-empty, uncompressed file at `location`."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    listing = files.select(
        col("_metadata.file_path").alias("uri"), col("length").alias("size")
    )
    return listing.filter(~col("uri").rlike(_COMPRESSED_SUFFIX_PATTERN))


def file_size(uri: Column | str) -> Column:
    """Return the file size in bytes, or null if the file does not exist."""

    @arrow_udf("bigint")
    def get_sizes(uris: pa.Array) -> pa.Array:
        locations = map(fs.FileSystem.from_uri, uris.to_pylist())
        return pa.array(
            [filesystem.get_file_info(path).size for filesystem, path in locations],
            pa.int64(),
        )

    return get_sizes(uri)


def read_appended_lines(
    file_offsets: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read each file's complete lines from `next_byte` to `size`, as in `read_lines_in_spans`.

    Line numbers continue from the file's `stored_lines`. The first pass finds the line endings in
    each byte range, which gives the second pass each span's start offset and the number of
    preceding lines. The lines themselves are never shuffled.
    """
    range_starts = sequence(
        "next_byte", col("size") - 1, lit(range_bytes).cast("bigint")
    )
    ranges = (
        file_offsets.filter(col("size") > col("next_byte"))
        .withColumn("span_start", explode(range_starts))
        .withColumn("span_end", least(col("span_start") + range_bytes, "size"))
    )

    def count_lines(data: pa.Buffer, line_ends: np.ndarray) -> dict:
        return {
            "lines": np.full(len(line_ends[-1:]), len(line_ends)),
            "whole_bytes": line_ends[-1:],
        }

    line_counts = staged(
        _scan_spans(ranges, count_lines, "lines BIGINT, whole_bytes BIGINT")
    )
    running_totals = with_running_aggregates(
        line_counts.withColumn("span_end", col("span_start") + col("whole_bytes")),
        ["uri"],
        ["span_start"],
        {"earlier_lines": sum_of("lines"), "earlier_end": max_of("span_end")},
        exclusive=True,
        block_bits=range_bytes.bit_length() + _RANGES_PER_BLOCK_BITS,
    )
    spans = running_totals.select(
        *file_offsets.drop("size", "next_byte", "stored_lines").columns,
        coalesce("earlier_end", "next_byte").alias("span_start"),
        "span_end",
        (col("stored_lines") + col("earlier_lines")).alias("lines_before"),
    )
    line_no = col("lines_before") + col("line_no")
    return (
        read_lines_in_spans(spans).withColumn("line_no", line_no).drop("lines_before")
    )


def read_lines_in_spans(spans: DataFrame) -> DataFrame:
    """Read the LF- or CRLF-terminated lines between each row's `span_start` and `span_end`.

    Each output row has the line's text in `value`, its `line_no` within the span, its `start_byte`
    and its exclusive `end_byte`. Invalid UTF-8 bytes become replacement characters.
    """

    def split_lines(data: pa.Buffer, line_ends: np.ndarray) -> dict:
        offsets = np.concatenate([[0], line_ends])
        buffers = [None, pa.py_buffer(offsets), data]
        return {
            "line_no": np.arange(1, len(offsets)),
            "start_byte": offsets[:-1],
            "end_byte": line_ends,
            "value": pa.Array.from_buffers(
                pa.large_binary(), len(line_ends), buffers
            ).cast(pa.binary()),
        }

    lines = _scan_spans(
        spans,
        split_lines,
        "line_no BIGINT, start_byte BIGINT, end_byte BIGINT, value BINARY",
    )
    text = make_valid_utf8(col("value").cast("string"))
    columns = {
        name: col("span_start") + col(name) for name in ("start_byte", "end_byte")
    }
    columns["value"] = substring_index(substring_index(text, "\r\n", 1), "\n", 1)
    return lines.withColumns(columns).drop("span_start", "span_end")


def _scan_spans(
    spans: DataFrame,
    parse_span: Callable[[pa.Buffer, np.ndarray], Mapping],
    parsed_schema: str,
) -> DataFrame:
    """Expand each span with the rows `parse_span` builds from its bytes and line-end offsets."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, span in enumerate(batch.to_pylist()):
                filesystem, path = fs.FileSystem.from_uri(span["uri"])
                with filesystem.open_input_file(path) as file:
                    if file.size() < span["span_end"]:
                        raise OSError(f"{span['uri']} shrank while it was read.")
                    file.seek(span["span_start"])
                    data = file.read_buffer(span["span_end"] - span["span_start"])
                line_ends = (
                    np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
                )
                parsed = pa.record_batch(parse_span(data, line_ends))
                passthrough = batch.take(np.full(parsed.num_rows, row_index))
                names = passthrough.schema.names + parsed.schema.names
                yield pa.record_batch(passthrough.columns + parsed.columns, names)

    # The rows are small but expensive to process, so Spark must not coalesce their partitions.
    num_partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType(
        [*spans.schema, *StructType.fromDDL(parsed_schema)]
    ).toNullable()
    return spans.repartition(num_partitions, "uri", "span_start").mapInArrow(
        scan_partition, schema
    )
