"""Read log files as rows of `run_id`, `log_file`, `line_no` and `line_text`.

`run_id` comes from a `[run 7] ` line prefix (used in logs shared by several runs), a `run_id=7`
directory in the path, or the caller's default, in that order. `log_file` is the path relative to
the run directory, or the full URI if there is none, so it does not depend on the input path used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
    zeroifnull,
)

from lanemeter import files
from lanemeter.functions.text import fill, piece, drop_leading_chars
from lanemeter.sources.tables import LOG_LINES_SCHEMA, is_table
from lanemeter.sources.text import (
    with_line_numbers,
    with_line_order,
    with_file_metadata,
)

_TAG_START, _TAG_END = "[run ", "] "
_RUN_FOLDER = "/run_id="
_PART_FOLDER_PATTERN = r"/part=(\d+)/[^/]+$"


def read_log(
    spark: SparkSession,
    path: str,
    run_id: int = 0,
    numbered: bool = True,
    join_parts: bool = True,
) -> DataFrame:
    """Read UTF-8 log files, or a table of lines if the path ends in `.parquet`.

    Args:
        path: A file, a directory to search recursively, or a glob. Compressed files are
            decompressed, and large uncompressed files are split across tasks.
        run_id: The default run id for lines with no run tag or run directory.
        numbered: Whether to number each text file's lines consecutively from 1, which requires a
            second scan. Otherwise `line_no` is only increasing, which is enough for reports.
        join_parts: Whether to number a log's `part=N` directories as a single file. Line numbers
            then depend on which parts are read, so load jobs number the parts separately.

    Raises:
        FileNotFoundError: If nothing matches the path.
    """
    if not files.matches(spark, path):
        raise FileNotFoundError(f"There is no log at {path}.")
    if is_table(path):
        return spark.read.schema(LOG_LINES_SCHEMA).parquet(path)
    raw_df = with_file_metadata(
        spark.read.option("recursiveFileLookup", True).text(path)
    )
    if not numbered:
        return text_to_lines(with_line_order(raw_df), run_id)
    return text_to_lines(
        with_line_numbers(raw_df, _split_log_and_part if join_parts else None), run_id
    )


def text_to_lines(df: DataFrame, run_id: int) -> DataFrame:
    """Convert `with_file_metadata` rows that have a `line_no` to log lines.

    Paths and tags are parsed for every line, so this avoids regular expressions.
    """
    lines = with_line_text(with_file_names(df, run_id))
    return lines.select("run_id", "log_file", "line_no", "line_text")


def with_file_names(df: DataFrame, run_id: int) -> DataFrame:
    """Add `run_id` and `log_file` columns derived from each row's `uri`."""
    path, run_path, dir_run_id = map(col, ("uri", "in_run", "folder_run"))
    parsed_run_id = when(run_path != path, piece(run_path, "/", 1).try_cast("bigint"))
    relative_path = drop_leading_chars(run_path, instr(run_path, "/"))
    return (
        df.withColumn("in_run", piece(path, _RUN_FOLDER, -1))
        .withColumn("folder_run", parsed_run_id)
        .withColumn("name", when(dir_run_id.isNull(), path).otherwise(relative_path))
        .select(
            *df.columns,
            coalesce(dir_run_id, lit(run_id)).alias("run_id"),
            _percent_decode(col("name")).alias("log_file"),
        )
    )


def with_line_text(df: DataFrame) -> DataFrame:
    """Add `line_text` by stripping any run tag from `value`. The tag overrides `run_id`."""
    value = col("value")
    tag_run_id = col("tag_run")
    untagged = drop_leading_chars(value, length("tag") + len(_TAG_END))
    return (
        df.withColumn(
            "tag", when(value.startswith(_TAG_START), piece(value, _TAG_END, 1))
        )
        .withColumn(
            "tag_run", drop_leading_chars("tag", len(_TAG_START)).try_cast("bigint")
        )
        .withColumns(
            {
                "run_id": coalesce(tag_run_id, "run_id"),
                "line_text": when(tag_run_id.isNull(), value).otherwise(untagged),
            }
        )
        .drop("tag", "tag_run")
    )


def tagged_line() -> Column:
    """Prefix `line_text` with its `run_id` tag, for logs shared by several runs."""
    return fill(f"{_TAG_START}{{}}{_TAG_END}{{}}", "run_id", "line_text")


def _split_log_and_part(uri: Column) -> tuple[Column, Column]:
    part = regexp_extract(uri, _PART_FOLDER_PATTERN, 1).try_cast("bigint")
    return regexp_replace(uri, _PART_FOLDER_PATTERN, ""), zeroifnull(part)


def _percent_decode(path: Column) -> Column:
    """Decode a percent-encoded URI. Unlike form decoding, this preserves plus signs."""
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)
