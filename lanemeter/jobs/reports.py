"""Build CSV reports from logs.

`log` is any input that `read_log` accepts: text files or a table of lines. A missing log raises
FileNotFoundError before anything is written. `report` is a directory of CSV files, to which each
run is appended once, keyed by `run_id`. Untagged lines are assigned to `run_id` if given, and
otherwise to a new run with the report's next available ID. Reporting a run again is a no-op; if
its ID already exists with different rows, the job raises ConflictError and writes nothing.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lanemeter.parsing.report_rows import CONSUMER, PRIORITY, SUBJECT
from lanemeter.plans.logs.reports import (
    consumer_report,
    consumer_report_from_stats,
    aggregate_consumer_stats,
    priority_report,
    priority_report_from_stats,
    subject_report_from_totals,
    aggregate_subject_stats,
    compute_subject_totals,
)
from lanemeter.session import checkpointed, new_scratch_path
from lanemeter.sinks.reports import CsvReport
from lanemeter.sources.logs import read_log
from lanemeter.sources.tables import table_path

logger = logging.getLogger(__name__)


def consumer_report_job(
    spark: SparkSession, log: str, report: str, run_id: int | None = None
) -> DataFrame:
    """Append the per-consumer latency, volume and error report for each run in a consumer log."""
    sink = CsvReport(spark, report, CONSUMER)
    report_rows = checkpointed(
        consumer_report(_read_log_lines(spark, log, run_id, sink))
    )
    sink.append(report_rows, row_order=["row_no"])
    return report_rows


def priority_report_job(
    spark: SparkSession, log: str, report: str, run_id: int | None = None
) -> DataFrame:
    """Append the per-lane latency report for each run in a consumer log, high priority first."""
    sink = CsvReport(spark, report, PRIORITY)
    report_rows = checkpointed(
        priority_report(_read_log_lines(spark, log, run_id, sink))
    )
    sink.append(report_rows, row_order=["priority"])
    return report_rows


def topic_reports_job(
    spark: SparkSession,
    log: str,
    consumers: str,
    priorities: str,
    run_id: int | None = None,
) -> DataFrame:
    """Append both reports from a single scan of a consumer log, and return the priority report.

    The consumer report allocates the run ID and is written last, so a job that is interrupted
    between the two writes completes the same run on restart.
    """
    consumer_sink = CsvReport(spark, consumers, CONSUMER)
    stats = checkpointed(
        aggregate_consumer_stats(_read_log_lines(spark, log, run_id, consumer_sink))
    )
    by_consumer = consumer_sink.unreported(consumer_report_from_stats(stats))
    by_priority = priority_report_from_stats(stats)
    CsvReport(spark, priorities, PRIORITY).append(by_priority, row_order=["priority"])
    consumer_sink.append(by_consumer, row_order=["row_no"])
    return by_priority


def subject_report_job(
    spark: SparkSession, log: str, report: str, run_id: int | None = None
) -> DataFrame:
    """Append the per-subject lag report for a queue log's runs; warn if any has no deliveries."""
    sink = CsvReport(spark, report, SUBJECT)
    totals = compute_subject_totals(
        aggregate_subject_stats(_read_log_lines(spark, log, run_id, sink))
    )
    _warn_of_runs_without_deliveries(totals, log)
    report_rows = checkpointed(subject_report_from_totals(totals))
    sink.append(report_rows, row_order=["row_no"])
    return report_rows


def _read_log_lines(
    spark: SparkSession, log: str, run_id: int | None, sink: CsvReport
) -> DataFrame:
    run_id = sink.next_report_id() if run_id is None else run_id
    return read_log(spark, log, run_id, numbered=False)


def _warn_of_runs_without_deliveries(totals: DataFrame, log: str) -> None:
    run_totals = totals.groupBy("run_id").agg(F.sum("mails").alias("mails"))
    run_count, empty_run_count = run_totals.agg(
        count("*"), count_if(col("mails") == 0)
    ).first()
    if empty_run_count == run_count:
        logger.warning("There are no deliveries in %s.", log)
    elif empty_run_count:
        logger.warning(
            "%d of the %d runs in %s have no deliveries.",
            empty_run_count,
            run_count,
            log,
        )


def consumer_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-consumer report for every run in the consumer logs."""
    log = table_path(data_dir, "consumer_log")
    return consumer_report_job(spark, log, new_scratch_path(spark, "consumer-report"))


def priority_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the high- and low-priority report for every run in the consumer logs."""
    log = table_path(data_dir, "consumer_log")
    return priority_report_job(spark, log, new_scratch_path(spark, "priority-report"))


def subject_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-subject report for every run in the queue logs."""
    log = table_path(data_dir, "queue_log")
    return subject_report_job(spark, log, new_scratch_path(spark, "subject-report"))
