"""Audit uploaded report files and select the rows to upsert into the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    struct,
    when,
    zeroifnull,
)

from lanemeter.functions.text import first_match
from lanemeter.parsing.report_rows import (
    OLD_CONSUMER,
    file_kind,
    has_layout,
    is_valid_row,
)
from lanemeter.plans.archive.consumers import REPORT
from lanemeter.sources.report_files import explode_upload_lines
from lanemeter.sources.tables import read_table


def audit_report_files(lines: DataFrame) -> DataFrame:
    """Return each file's kind, valid and invalid row counts, and next report number."""
    is_valid = col("good")
    return (
        lines.withColumn("good", is_valid_row())
        .withColumn(
            "report_no", when(is_valid, first_match("line_text", r"\d+").cast("bigint"))
        )
        .groupBy(
            "file_id",
            file_kind().alias("kind"),
            has_layout(OLD_CONSUMER).alias("old_header"),
        )
        .agg(
            count_if(is_valid).alias("good_rows"),
            count_if(~is_valid).alias("bad_rows"),
            count_distinct("report_no").alias("reports"),
            zeroifnull(F.max("report_no") + 1).alias("next_report_no"),
        )
    )


def select_rows_to_upsert(uploaded: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the uploaded rows to upsert into the archive.

    Uses each report's latest upload, breaking ties by highest file id, and skips reports already
    archived from that upload or a later one. `origin` marks the report as `added` or `replaced`.
    """
    version = struct("uploaded_at", "file_id")
    latest_versions = uploaded.groupBy(*REPORT).agg(F.max(version).alias("offered"))
    archived_versions = archived.select(*REPORT, version.alias("held")).distinct()
    is_new = col("held").isNull()
    reports_to_upsert = (
        latest_versions.join(archived_versions, list(REPORT), "left")
        .filter(is_new | (col("offered") > col("held")))
        .withColumn("origin", when(is_new, "added").otherwise("replaced"))
        .select(*REPORT, "offered.file_id", "origin")
    )
    return uploaded.join(reports_to_upsert, [*REPORT, "file_id"])


def report_file_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every uploaded report file and determine its next report number."""
    return audit_report_files(
        explode_upload_lines(read_table(spark, data_dir, "report_files"))
    )
