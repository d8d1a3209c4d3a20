"""Read CSV report files as lines, either from disk or from a table of uploads.

Each row has the file-level columns `file_id`, `test_id`, `uploaded_at` and `layout`, plus
`line_no` and `line_text`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    regexp_replace,
    split,
    xxhash64,
)

from lanemeter.functions.text import first_match
from lanemeter.operators.frames import evaluate_once, union_all
from lanemeter.operators.joins import broadcast_if_small
from lanemeter.parsing.report_rows import detect_layout
from lanemeter.session import checkpointed
from lanemeter.sources.tables import is_table, read_with_schema
from lanemeter.sources.text import with_line_numbers, with_file_metadata

_FILE_COLUMNS = ("file_id", "test_id", "uploaded_at", "layout")


def read_report_lines(
    spark: SparkSession, locations: str | Sequence[str], test_id: int = 0
) -> DataFrame:
    """Read report lines from one or more files, directories or globs.

    A location ending in `.parquet` is read as a `report_files` table. For a CSV file, `file_id` is
    a hash of its path and `uploaded_at` is its modification time. Its test ID comes from a
    partition directory such as `test_id=7`, falling back to the `test_id` argument.
    """
    paths = [locations] if isinstance(locations, str) else list(locations)
    line_dfs = [
        explode_upload_lines(read_with_schema(spark, p, "report_files"))
        for p in paths
        if is_table(p)
    ]
    if csv_paths := [path for path in paths if not is_table(path)]:
        line_dfs.append(_read_csv_lines(spark, csv_paths, test_id))
    return union_all(line_dfs)


def explode_upload_lines(uploads: DataFrame) -> DataFrame:
    """Explode a `report_files` table into one row per line. An empty file yields one empty line."""
    lines = split(regexp_replace("file_text", r"\A\x{FEFF}", ""), r"\r?\n")
    split_df = evaluate_once(uploads, lines=lines)
    return (
        evaluate_once(split_df, layout=detect_layout(col("lines")[0]))
        .select(*_FILE_COLUMNS, posexplode("lines").alias("index", "line_text"))
        .select(
            *_FILE_COLUMNS,
            (col("index").cast("bigint") + 1).alias("line_no"),
            "line_text",
        )
    )


def _read_csv_lines(spark: SparkSession, paths: list[str], test_id: int) -> DataFrame:
    """Read CSV files line by line, since a long-lived report can be too large for one value."""
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    lines = with_line_numbers(with_file_metadata(text_df)).withColumns(
        {"file_id": xxhash64("uri"), "line_text": regexp_replace("value", r"\r\z", "")}
    )
    path_test_id = first_match("uri", r"/test_id=(-?\d+)/", 1).try_cast("bigint")
    headers = checkpointed(
        lines.filter(col("line_no") == 1).select(
            "file_id",
            coalesce(path_test_id, lit(test_id)).alias("test_id"),
            col("modified_at").alias("uploaded_at"),
            detect_layout(col("line_text")).alias("layout"),
        )
    )
    enriched_lines = lines.join(broadcast_if_small(headers), "file_id")
    return enriched_lines.select(*_FILE_COLUMNS, "line_no", "line_text")
