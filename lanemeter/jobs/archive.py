"""The consumer report archive, and the jobs that populate it from uploads and run logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, zeroifnull

from lanemeter.jobs.loads import quarantine_bad_rows
from lanemeter.operators.joins import join_totals, semi_join_with_pushdown
from lanemeter.operators.running import row_count, with_running_aggregates
from lanemeter.parsing.report_rows import CONSUMER, SECONDS, good_rows
from lanemeter.plans.archive.consumers import REPORT
from lanemeter.plans.archive.uploads import select_rows_to_upsert
from lanemeter.plans.logs.reports import consumer_report
from lanemeter.session import checkpointed, new_scratch_path
from lanemeter.sinks.tables import Table
from lanemeter.sinks.upserts import UpsertTable
from lanemeter.sources.logs import read_log
from lanemeter.sources.report_files import read_report_lines
from lanemeter.sources.tables import read_with_schema, table_path

# The time columns use a wider decimal type than report files so that any logged latency fits.
_ARCHIVE_SCHEMA = """
    test_id BIGINT, report_no BIGINT, topic STRING, consumer STRING, total_mails BIGINT,
    avg_s DECIMAL(18,2), max_s DECIMAL(18,2), grand_total_mails BIGINT, total_errors BIGINT,
    origin STRING, file_id BIGINT, uploaded_at TIMESTAMP, run_id BIGINT"""
_RUN_NUMBERS_SCHEMA = "run_id BIGINT, test_id BIGINT, report_no BIGINT"
_TIME_COLUMNS = ("avg_s", "max_s")

_MICROSECONDS_PER_BLOCK_BITS = 30


class ReportArchive:
    """Consumer reports keyed by test and report number. Writes upsert whole reports atomically.

    `origin` records a report's source: `kept` from the initial load, `added` or
    `replaced` by an upload, or `logged` by a run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = UpsertTable(spark, f"{path}/reports", _ARCHIVE_SCHEMA, REPORT)
        self._run_numbers = Table(spark, f"{path}/run_numbers", _RUN_NUMBERS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the archive's current rows."""
        return self._rows.read()

    def start_from(self, reports: DataFrame) -> None:
        """Seed a new archive with existing reports. No-op if it is already populated."""
        self._rows.upsert(reports.withColumn("origin", lit("kept")), batch=0)

    def merge_uploads(self, lines: DataFrame) -> None:
        """Parse the lines of uploaded files and upsert their reports into the archive."""
        uploaded = checkpointed(good_rows(lines, CONSUMER.kind))
        self._rows.upsert(select_rows_to_upsert(uploaded, self.read()))

    def append_runs(self, lines: DataFrame, runs: DataFrame) -> DataFrame:
        """Append reports for registered runs that have log lines, and return the appended rows.

        Report numbers are persisted before the reports, so they survive a failure between writes.
        """
        self._number(
            runs.join(lines.select("run_id").distinct(), "run_id", "left_semi")
        )
        archived_keys = self.read().select(*REPORT).distinct()
        pending_runs = checkpointed(
            self._run_numbers.read().join(archived_keys, list(REPORT), "left_anti")
        )
        reports = consumer_report(
            semi_join_with_pushdown(lines, pending_runs.select("run_id"))
        )
        return self._rows.upsert(
            reports.join(pending_runs, "run_id").withColumn("origin", lit("logged"))
        )

    def _number(self, runs: DataFrame) -> None:
        """Assign each unnumbered run the next report number for its test, ordered by start time."""
        numbered_runs = self._run_numbers.read()
        used_numbers = (
            self.read().select(*REPORT).unionByName(numbered_runs.select(*REPORT))
        )
        next_numbers = used_numbers.groupBy("test_id").agg(
            (F.max("report_no") + 1).alias("first_free")
        )
        ranked_runs = with_running_aggregates(
            runs.join(numbered_runs, "run_id", "left_anti").select(
                "test_id", "run_id", unix_micros("started_at").alias("started_us")
            ),
            ["test_id"],
            ["started_us", "run_id"],
            {"ahead": row_count()},
            exclusive=True,
            block_bits=_MICROSECONDS_PER_BLOCK_BITS,
        )
        report_no = zeroifnull("first_free") + col("ahead")
        self._run_numbers.append(
            join_totals(ranked_runs, next_numbers, ["test_id"], "left").withColumn(
                "report_no", report_no
            )
        )


def report_archive_merge_job(
    spark: SparkSession,
    reports: Sequence[str],
    archive: str,
    quarantine: str,
    start_from: str | None = None,
) -> DataFrame:
    """Upsert uploaded consumer reports into the archive, and return the archive.

    `start_from` is a `consumer_reports` table used to seed the archive if it is empty.
    """
    lines = read_report_lines(spark, reports)
    store = _open_archive(spark, archive, start_from)
    quarantine_bad_rows(lines, CONSUMER.kind, quarantine)
    store.merge_uploads(lines)
    archive_df = store.read().drop("uploaded_at", "run_id")
    return archive_df.withColumns(
        {name: col(name).try_cast(SECONDS) for name in _TIME_COLUMNS}
    )


def report_history_append_job(
    spark: SparkSession,
    log: str,
    runs: str,
    archive: str,
    start_from: str | None = None,
) -> DataFrame:
    """Append the reports of newly logged runs to the archive, and return the appended rows.

    `start_from` is a `consumer_reports` table used to seed the archive if it is empty.
    """
    lines = read_log(spark, log, numbered=False)
    appended_df = _open_archive(spark, archive, start_from).append_runs(
        lines, read_with_schema(spark, runs, "test_runs")
    )
    return appended_df.select(
        "run_id",
        "topic",
        "consumer",
        *REPORT,
        "total_mails",
        *(col(name).cast("double") for name in _TIME_COLUMNS),
        "grand_total_mails",
        "total_errors",
    )


def _open_archive(
    spark: SparkSession, path: str, start_from: str | None
) -> ReportArchive:
    store = ReportArchive(spark, path)
    if start_from:
        store.start_from(read_with_schema(spark, start_from, "consumer_reports"))
    return store


def report_archive_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded consumer reports into the archive, replacing reports as a whole."""
    output = new_scratch_path(spark, "report-archive")
    return report_archive_merge_job(
        spark,
        [table_path(data_dir, "report_files")],
        f"{output}/archive",
        f"{output}/quarantine",
        start_from=table_path(data_dir, "consumer_reports"),
    )


def report_history_append_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each newly logged run the next report number for its test, and archive its report."""
    return report_history_append_job(
        spark,
        table_path(data_dir, "consumer_log"),
        table_path(data_dir, "test_runs"),
        new_scratch_path(spark, "report-archive"),
        start_from=table_path(data_dir, "consumer_reports"),
    )
