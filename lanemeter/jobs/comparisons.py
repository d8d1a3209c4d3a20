"""Compare baseline and candidate sets of archived reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanemeter.plans.tuning.comparison import compare_reports
from lanemeter.session import new_scratch_path
from lanemeter.sinks.tables import Table
from lanemeter.sources.tables import read_with_schema, table_path


def compare_reports_job(
    spark: SparkSession,
    reports: str,
    baseline: Sequence[int],
    candidate: Sequence[int],
    output: str,
) -> DataFrame:
    """Write the per-topic latency change from the baseline reports to the candidate reports.

    `reports` is a `consumer_reports` table, such as one loaded from CSV by `consumer-reports-load`.
    Both lists of report numbers apply to every test in it. Means are unweighted, and a negative
    change means lower latency. Each call appends a new snapshot to `output`.
    """
    comparison = compare_reports(
        read_with_schema(spark, reports, "consumer_reports"), baseline, candidate
    )
    return Table.like(comparison, output).append(comparison)


def compare_reports_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first three reports of every test with its next three."""
    reports = table_path(data_dir, "consumer_reports")
    output = new_scratch_path(spark, "comparison")
    return compare_reports_job(spark, reports, [0, 1, 2], [3, 4, 5], output)
