"""Add source file metadata and line numbers to rows read from text files.

Spark reads a large file in splits, each in its own task, and does not provide line numbers. A
line's position is therefore derived from its split's byte offset and its row position in the task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from lanemeter.operators.joins import broadcast_if_small
from lanemeter.operators.running import with_running_aggregates, sum_of
from lanemeter.session import checkpointed

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_ROW_POSITION_BITS = 33
_BYTES_PER_BLOCK_BITS = 40


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file's `uri` and `modified_at`, and the `split_start` offset, to a text scan.

    Invalid UTF-8 bytes become replacement characters.
    """
    return text_df.select(
        make_valid_utf8("value").alias("value"),
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def with_line_order(text_df: DataFrame) -> DataFrame:
    """Add a `line_no` that increases monotonically within each file.

    The input must be unshuffled output of `with_file_metadata`. Spark cannot number the rows of a
    streaming DataFrame, so `line_no` is null there; it is populated when applied to a micro-batch.
    """
    split_base = col("split_start").cast("decimal(19,0)") * 2**_ROW_POSITION_BITS
    return _with_row_position(text_df).withColumn("line_no", split_base + col("place"))


def with_line_numbers(
    text_df: DataFrame,
    parse_part_uri: Callable[[Column], tuple[Column, Column]] | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based `line_no` within each file.

    The input must be unshuffled output of `with_file_metadata`. The first scan counts the lines in
    each split, and the second offsets row positions by the line counts of the preceding splits.
    `parse_part_uri` optionally maps a `uri` to a logical file's URI and a part number; lines then
    take the logical file's `uri` and are numbered across all of its parts.
    """
    indexed_df = _with_fixed_partitions(_with_row_position(text_df))
    logical_uri, part_no = (
        parse_part_uri(col("uri")) if parse_part_uri else (col("uri"), lit(0))
    )
    split_stats = indexed_df.groupBy("uri", "split_start").agg(
        count("*").alias("lines"), F.min("place").alias("first_place")
    )
    running_totals = with_running_aggregates(
        split_stats.withColumns({"whole": logical_uri, "piece": part_no}),
        ["whole"],
        ["piece", "uri", "split_start"],
        {"earlier_lines": sum_of("lines")},
        position="split_start",
        exclusive=True,
        block_bits=_BYTES_PER_BLOCK_BITS,
    )
    offset = col("earlier_lines") - col("first_place") + 1
    line_offsets = checkpointed(
        running_totals.select("uri", "split_start", "whole", offset.alias("shift"))
    )
    joined_df = indexed_df.join(
        broadcast_if_small(line_offsets), ["uri", "split_start"]
    )
    return joined_df.withColumns(
        {"uri": col("whole"), "line_no": col("place") + col("shift")}
    )


def _with_fixed_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin a scan's partitions, which Spark would otherwise replan as the executor count changes."""
    spark = scan_df.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        scan_df._jdf.rdd(), scan_df._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def _with_row_position(text_df: DataFrame) -> DataFrame:
    row_position = monotonically_increasing_id().bitwiseAND(2**_ROW_POSITION_BITS - 1)
    return text_df.withColumn(
        "place", lit(None) if text_df.isStreaming else row_position
    )
