"""Build chart data from CSV report files. Each run appends a full snapshot to `output`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanemeter.parsing.report_rows import CONSUMER, SUBJECT, good_rows
from lanemeter.plans.archive.charts import (
    concurrency_curves,
    consumer_panels,
    subject_bars,
)
from lanemeter.session import new_scratch_path
from lanemeter.sinks.tables import Table
from lanemeter.sources.report_files import read_report_lines
from lanemeter.sources.tables import table_path


def consumer_dashboard_job(
    spark: SparkSession, reports: Sequence[str], output: str
) -> DataFrame:
    """Write the data for the three consumer charts, partitioned by panel."""
    panels = consumer_panels(
        good_rows(read_report_lines(spark, reports), CONSUMER.kind)
    )
    return Table.like(panels, output, partition_by=["panel"]).append(panels)


def subject_dashboard_job(
    spark: SparkSession, reports: Sequence[str], output: str
) -> DataFrame:
    """Write the data for the subject latency, volume and concurrency charts."""
    bars = subject_bars(good_rows(read_report_lines(spark, reports), SUBJECT.kind))
    return Table.like(bars, output).append(bars)


def concurrency_analysis_job(
    spark: SparkSession, reports: Sequence[str], output: str
) -> DataFrame:
    """Write latency-versus-concurrency curves across subject reports, in axis order."""
    curves = concurrency_curves(
        good_rows(read_report_lines(spark, reports), SUBJECT.kind)
    )
    sort_cols = ["axis_no", "subject"]
    return (
        Table.like(curves, output).append(curves.orderBy(sort_cols)).orderBy(sort_cols)
    )


def consumer_dashboard_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the three charts of each consumer report file."""
    reports = [table_path(data_dir, "report_files")]
    return consumer_dashboard_job(
        spark, reports, new_scratch_path(spark, "consumer-dashboard")
    )


def subject_dashboard_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart data for each subject report file."""
    reports = [table_path(data_dir, "report_files")]
    return subject_dashboard_job(
        spark, reports, new_scratch_path(spark, "subject-dashboard")
    )


def concurrency_analysis_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the subject report files of all tests into latency-versus-concurrency curves."""
    reports = [table_path(data_dir, "report_files")]
    return concurrency_analysis_job(
        spark, reports, new_scratch_path(spark, "concurrency-curves")
    )
