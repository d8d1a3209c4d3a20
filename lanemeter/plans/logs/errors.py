"""Extract and classify errors from run logs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    when,
)

from lanemeter.functions.text import first_match, drop_leading_chars
from lanemeter.operators.frames import evaluate_once
from lanemeter.operators.running import max_of, with_running_aggregates
from lanemeter.parsing import consumer_log, queue_log
from lanemeter.parsing.transports import union_transports, entry_level, entry_time
from lanemeter.sources.tables import read_table, read_tables

# Message patterns that identify an error's cause, in order of precedence.
TOPIC_REJECTION_PATTERN = r"(?s)Failed: .*?\| Status: (\d+)"
TOPIC_MARKERS = {
    "network": "Error sending to ",
    "bad_json": "Skipping bad JSON",
    "crash": "Consumer Error",
}
QUEUE_REJECTION_PATTERN = r"Mail Provider failed\. Status: (\w+)"
QUEUE_MARKERS = {"retry": "Could not send email to "}

# Line prefixes in a Java stack trace.
FRAME_PREFIX = "\tat "
CAUSE_PREFIX = "Caused by: "


def error_breakdown(lines: DataFrame) -> DataFrame:
    """Count each topic run's error lines by cause."""
    errors = consumer_log.parse(lines.filter(consumer_log.is_error()))
    return _count_causes(
        errors, _classify_cause(TOPIC_REJECTION_PATTERN, TOPIC_MARKERS)
    )


def queue_error_breakdown(lines: DataFrame) -> DataFrame:
    """Count each queue run's error lines by cause.

    A queue report's error count overstates failures. One failed send logs a rejection, a `retry`
    message and a stack trace, and a delivery also counts if its subject contains "error".
    The `retry` line count is the actual number of failed sends.
    """
    errors = queue_log.parse(lines.filter(queue_log.is_error()))
    trace_label = when(entry_level().isNull(), "stack_trace")
    return _count_causes(
        errors,
        coalesce(_classify_cause(QUEUE_REJECTION_PATTERN, QUEUE_MARKERS), trace_label),
    )


def _classify_cause(rejection_pattern: str, markers: Mapping[str, str]) -> Column:
    line = col("line_text")
    return coalesce(
        concat(lit("status_"), first_match(line, rejection_pattern, 1)),
        *(when(line.contains(marker), name) for name, marker in markers.items()),
        when(col("latency_ms").isNotNull(), "delivered"),
    )


def _count_causes(errors: DataFrame, cause: Column) -> DataFrame:
    counts = errors.groupBy("run_id", coalesce(cause, lit("other")).alias("cause")).agg(
        count("*").alias("error_lines")
    )
    run_total = F.sum("error_lines").over(Window.partitionBy("run_id"))
    return counts.withColumn("share", col("error_lines") / run_total)


def error_entries(consumer_lines: DataFrame, queue_lines: DataFrame) -> DataFrame:
    """Return one record per ERROR log entry, with a summary of its stack trace.

    An entry spans from a line with a timestamp and level to the next such line in the file. Lines
    are reduced to a few flags before the shuffle; only root cause text is retained.
    """
    file_keys = ["transport", "run_id", "log_file"]
    line, level = col("line_text"), col("level")
    cause = when(
        line.startswith(CAUSE_PREFIX), drop_leading_chars(line, len(CAUSE_PREFIX))
    )
    line_flags = evaluate_once(
        union_transports(consumer_lines, queue_lines), level=entry_level()
    ).select(
        *file_keys,
        "line_no",
        level.isNotNull().alias("is_head"),
        when(level == "ERROR", entry_time()).alias("error_time"),
        line.startswith(FRAME_PREFIX).alias("is_frame"),
        cause.alias("cause"),
    )
    entry_start_aggs = {
        "head": max_of(when(col("is_head"), col("line_no"))),
        "error_head": max_of(when(col("error_time").isNotNull(), col("line_no"))),
    }
    cause_line = when(col("cause").isNotNull(), col("line_no"))
    return (
        with_running_aggregates(line_flags, file_keys, ["line_no"], entry_start_aggs)
        .filter(col("head") == col("error_head"))
        .groupBy(*file_keys, "head")
        .agg(
            F.max("error_time").alias("logged_at"),
            count("*").alias("entry_lines"),
            count_if("is_frame").alias("frames"),
            max_by("cause", cause_line).alias("root_cause"),
        )
        .withColumnRenamed("head", "line_no")
    )


def error_breakdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each topic run's error count by cause."""
    return error_breakdown(read_table(spark, data_dir, "consumer_log"))


def queue_error_breakdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each queue run's error count into failed sends, related lines and false positives."""
    return queue_error_breakdown(read_table(spark, data_dir, "queue_log"))


def error_entries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each error entry and its stack trace into one record."""
    return error_entries(*read_tables(spark, data_dir, "consumer_log", "queue_log"))
