"""Load raw input into typed tables.

Loads are idempotent: reloading the same input adds no rows. If a file was replaced by one with
different rows at the same line numbers, the load raises a `ConflictError` that lists them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lanemeter.functions.settings import lower_bound, upper_bound
from lanemeter.parsing import consumer_log, queue_log
from lanemeter.parsing.report_rows import (
    CONSUMER,
    PRIORITY,
    SUBJECT,
    bad_rows,
    good_rows,
)
from lanemeter.plans.mails.requests import dead_letters
from lanemeter.plans.tuning.sheet import parse_scenarios
from lanemeter.session import new_scratch_path
from lanemeter.sinks.tables import Table
from lanemeter.sources.logs import read_log
from lanemeter.sources.report_files import read_report_lines
from lanemeter.sources.tables import read_with_schema, table_path

_LOG_LINE_KEY = ["run_id", "log_file", "line_no"]
_FILE_LINE_KEY = ["file_id", "line_no"]


def consumer_deliveries_job(
    spark: SparkSession, log: str, table: str, run_id: int = 0
) -> DataFrame:
    """Parse a consumer log into a deliveries table, appending only lines not yet loaded."""
    lines = read_log(spark, log, run_id, join_parts=False)
    deliveries = consumer_log.deliveries(lines).select(
        *_LOG_LINE_KEY,
        "topic",
        "consumer",
        "recipient",
        "created_ms",
        "sent_ms",
        "latency_ms",
        "is_error",
    )
    return Table.like(deliveries, table).append_new(
        deliveries, _LOG_LINE_KEY, scope=lines.select("run_id")
    )


def queue_deliveries_job(
    spark: SparkSession, log: str, table: str, run_id: int = 0
) -> DataFrame:
    """Parse a queue log into a deliveries table, appending only lines not yet loaded."""
    lines = read_log(spark, log, run_id, join_parts=False)
    deliveries = queue_log.deliveries(lines).select(
        *_LOG_LINE_KEY,
        queue_log.extract_labelled_field("From").alias("sender"),
        queue_log.extract_labelled_field("To").alias("recipient"),
        "subject",
        "lane",
        col("latency_ms").alias("lag_ms"),
        "is_error",
    )
    return Table.like(deliveries, table).append_new(
        deliveries, _LOG_LINE_KEY, scope=lines.select("run_id")
    )


def consumer_reports_load_job(
    spark: SparkSession, reports: Sequence[str], table: str, quarantine: str
) -> DataFrame:
    """Load consumer report files with either header version into one table."""
    return _load_reports(
        read_report_lines(spark, reports), CONSUMER.kind, table, quarantine
    )


def subject_reports_load_job(
    spark: SparkSession, reports: Sequence[str], table: str, quarantine: str
) -> DataFrame:
    """Load subject report files into one table, with the bounds of each concurrency range."""
    bounds = {
        "min_conc": lower_bound("concurrency"),
        "max_conc": upper_bound("concurrency"),
    }
    lines = read_report_lines(spark, reports)
    return _load_reports(lines, SUBJECT.kind, table, quarantine, **bounds)


def priority_reports_load_job(
    spark: SparkSession, reports: Sequence[str], table: str, quarantine: str
) -> DataFrame:
    """Load priority report files into one table."""
    return _load_reports(
        read_report_lines(spark, reports), PRIORITY.kind, table, quarantine
    )


def quarantine_bad_rows(lines: DataFrame, kind: str, quarantine: str) -> DataFrame:
    """Quarantine invalid rows for manual review, with their source file and line number."""
    rejected = bad_rows(lines, kind)
    return Table.like(rejected, quarantine).append_new(rejected, _FILE_LINE_KEY)


def _load_reports(
    lines: DataFrame, kind: str, table: str, quarantine: str, **derived_columns: Column
) -> DataFrame:
    quarantine_bad_rows(lines, kind, quarantine)
    valid_rows = good_rows(lines, kind).drop("uploaded_at").withColumns(derived_columns)
    return Table.like(valid_rows, table).append_new(
        valid_rows, _FILE_LINE_KEY, scope=lines.select("file_id")
    )


def scenarios_load_job(
    spark: SparkSession, scenarios: str, table: str, unusable: str
) -> DataFrame:
    """Append a new version of the parsed scenario sheet and copy its invalid rows to `unusable`."""
    parsed = parse_scenarios(read_with_schema(spark, scenarios, "scenarios"))
    stored = Table.like(parsed, table).append(parsed)
    Table.like(parsed, unusable).append(stored.filter(~col("usable")))
    return stored


def dead_letters_job(spark: SparkSession, records: str, table: str) -> DataFrame:
    """Append the topic records that cannot be sent to a dead-letter table, with the reason."""
    rejected = dead_letters(read_with_schema(spark, records, "topic_mails"))
    return Table.like(rejected, table).append_new(rejected, ["mail_id"])


def consumer_deliveries_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse consumer logs into a typed table of deliveries."""
    log = table_path(data_dir, "consumer_log")
    return consumer_deliveries_job(
        spark, log, new_scratch_path(spark, "consumer-deliveries")
    )


def queue_deliveries_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse queue logs into a typed table of deliveries."""
    log = table_path(data_dir, "queue_log")
    return queue_deliveries_job(spark, log, new_scratch_path(spark, "queue-deliveries"))


def consumer_reports_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load consumer report files with either header version into one typed table."""
    reports = [table_path(data_dir, "report_files")]
    output = new_scratch_path(spark, "consumer-reports")
    return consumer_reports_load_job(
        spark, reports, f"{output}/rows", f"{output}/quarantine"
    )


def subject_reports_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subject report files from multiple tests into one typed table."""
    reports = [table_path(data_dir, "report_files")]
    output = new_scratch_path(spark, "subject-reports")
    return subject_reports_load_job(
        spark, reports, f"{output}/rows", f"{output}/quarantine"
    )


def priority_reports_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the priority report files from multiple tests into one typed table."""
    reports = [table_path(data_dir, "report_files")]
    output = new_scratch_path(spark, "priority-reports")
    return priority_reports_load_job(
        spark, reports, f"{output}/rows", f"{output}/quarantine"
    )


def scenarios_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained scenario sheet into a typed, validated table."""
    sheet = table_path(data_dir, "scenarios")
    output = new_scratch_path(spark, "scenarios")
    return scenarios_load_job(spark, sheet, f"{output}/rows", f"{output}/unusable")


def mail_dead_letters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic records that cannot be sent into a dead-letter table, with the reason."""
    records = table_path(data_dir, "topic_mails")
    return dead_letters_job(spark, records, new_scratch_path(spark, "dead-letters"))
