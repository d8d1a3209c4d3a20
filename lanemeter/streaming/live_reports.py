"""Reports updated incrementally as log files arrive. Each log is read only once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lanemeter.functions.latency import (
    LATENCY_STATS_SCHEMA,
    mean_ms,
    latency_merge_aggregates,
    report_latency_columns,
    latency_aggregates,
)
from lanemeter.functions.numbers import MINUTE_MS, floor_to_multiple
from lanemeter.operators.frames import union_all
from lanemeter.parsing import consumer_log
from lanemeter.plans.logs.reports import (
    SUBJECT_STATS_KEYS,
    SUBJECT_STATS_SCHEMA,
    subject_stats_merge_aggs,
    subject_report_from_totals,
    aggregate_subject_stats,
    compute_subject_totals,
)
from lanemeter.session import new_scratch_path
from lanemeter.sinks.upserts import UpsertTable
from lanemeter.sources.feeds import LogFeed, as_log_feed
from lanemeter.sources.tables import table_path
from lanemeter.streaming.runner import StreamingJob
from lanemeter.streaming.state import computed_once

_SLICE_MS = 10 * MINUTE_MS

# Mails are merged by sorting, which is fastest when the leading key column has high cardinality.
_MAIL_KEY = ("created_ms", "run_id", "slice", "topic", "recipient")

_MAILS_SCHEMA = """
    run_id BIGINT, slice BIGINT, topic STRING, recipient STRING, created_ms BIGINT,
    first_send STRUCT<sent_ms: BIGINT, consumer: STRING>"""
_SLICES_SCHEMA = f"run_id BIGINT, slice BIGINT, topic STRING, consumer STRING, {LATENCY_STATS_SCHEMA}"
_ERRORS_SCHEMA = "run_id BIGINT, error_lines BIGINT"
_CONSUMER_REPORT_SCHEMA = """
    run_id BIGINT, topic STRING, consumer STRING, total_mails BIGINT, avg_s DOUBLE, max_s DOUBLE,
    grand_total_mails BIGINT, total_errors BIGINT"""
_SUBJECT_REPORT_SCHEMA = """
    run_id BIGINT, subject STRING, concurrency STRING, avg_s DOUBLE, max_s DOUBLE,
    total_mails BIGINT, total_errors BIGINT"""
_WINDOWS_SCHEMA = f"window_start_ms BIGINT, lane STRING, {LATENCY_STATS_SCHEMA}"


def live_consumer_report_job(
    spark: SparkSession, log: str | LogFeed, output: str, follow: bool = False
) -> StreamingJob:
    """Incrementally update the per-consumer report, counting only the first send of each mail.

    A late line can reassign a mail to another consumer, and a maximum cannot be retracted. Since
    duplicates of a mail share a creation time, runs are bucketed into slices by creation time, and
    each batch re-aggregates only the slices in which it has deliveries.
    """
    feed = as_log_feed(log)
    first_send = F.min("first_send").alias("first_send")
    error_lines = F.sum("error_lines").alias("error_lines")
    mails = UpsertTable(
        spark, f"{output}/mails", _MAILS_SCHEMA, _MAIL_KEY, merge=[first_send]
    )
    errors = UpsertTable(
        spark, f"{output}/errors", _ERRORS_SCHEMA, ["run_id"], merge=[error_lines]
    )
    slices = UpsertTable(spark, f"{output}/slices", _SLICES_SCHEMA, ["run_id", "slice"])
    report = UpsertTable(spark, f"{output}/report", _CONSUMER_REPORT_SCHEMA, ["run_id"])

    @computed_once
    def upsert_batch(sends: DataFrame, batch_id: int) -> None:
        mails.upsert(sends.dropna(subset="slice"), batch_id)
        run_ids = errors.upsert(
            sends.groupBy("run_id").agg(error_lines), batch_id
        ).select("run_id")
        slices.upsert(
            mails.touched_by(batch_id, *slices.keys)
            .withColumn("latency_ms", col("first_send.sent_ms") - col("created_ms"))
            .groupBy(*slices.keys, "topic", "first_send.consumer")
            .agg(*latency_aggregates()),
            batch_id,
        )
        run_stats = union_all(
            table.read(matching=run_ids) for table in (slices, errors)
        )
        report.upsert(_report_from_slices(run_stats), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = consumer_log.parse(feed.lines(batch)).withColumns(
            {
                "slice": floor_to_multiple("created_ms", _SLICE_MS),
                "first_send": struct("sent_ms", "consumer"),
                "error_lines": col("is_error").cast("int"),
            }
        )
        upsert_batch(lines.groupBy(*_MAIL_KEY).agg(first_send, error_lines), batch_id)

    job = StreamingJob(spark, output, follow, report.read)
    return job.for_each_batch("report", feed.open(spark), process_batch)


def _report_from_slices(slices: DataFrame) -> DataFrame:
    run_window = Window.partitionBy("run_id")
    return (
        slices.groupBy("run_id", "topic", "consumer")
        .agg(*latency_merge_aggregates(), F.sum("error_lines").alias("error_lines"))
        .select(
            "*",
            col("mails").alias("total_mails"),
            *report_latency_columns(),
            F.sum("mails").over(run_window).alias("grand_total_mails"),
            F.sum("error_lines").over(run_window).alias("total_errors"),
        )
        .filter(col("total_mails") > 0)
    )


def live_subject_report_job(
    spark: SparkSession, log: str | LogFeed, output: str, follow: bool = False
) -> StreamingJob:
    """Incrementally update the per-subject report. Each batch rewrites only the affected runs."""
    feed = as_log_feed(log)
    subject_stats = UpsertTable(
        spark,
        f"{output}/tallies",
        SUBJECT_STATS_SCHEMA,
        SUBJECT_STATS_KEYS,
        merge=subject_stats_merge_aggs(),
    )
    report = UpsertTable(spark, f"{output}/report", _SUBJECT_REPORT_SCHEMA, ["run_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        subject_stats.upsert(aggregate_subject_stats(feed.lines(batch)), batch_id)
        updated_totals = compute_subject_totals(
            subject_stats.touched_by(batch_id, "run_id")
        )
        report.upsert(subject_report_from_totals(updated_totals), batch_id)

    job = StreamingJob(spark, output, follow, report.read)
    return job.for_each_batch("report", feed.open(spark), process_batch)


def minute_latency_job(
    spark: SparkSession, log: str | LogFeed, output: str, follow: bool = False
) -> StreamingJob:
    """Incrementally aggregate volume and latency per lane and minute of send time.

    The state is one row per lane and minute, small enough to retain indefinitely for late data.
    """
    feed = as_log_feed(log)
    windows = UpsertTable(
        spark, f"{output}/windows", _WINDOWS_SCHEMA, ["window_start_ms", "lane"]
    )
    changed_windows = (
        consumer_log.deliveries(feed.lines(feed.open(spark)))
        .groupBy(
            floor_to_multiple("sent_ms", MINUTE_MS).alias("window_start_ms"), "lane"
        )
        .agg(*latency_aggregates())
    )

    def read_result() -> DataFrame:
        return windows.read().select(*windows.keys, "mails", mean_ms(), "max_ms")

    job = StreamingJob(spark, output, follow, read_result)
    return job.for_each_batch("windows", changed_windows, windows.upsert)


def stream_consumer_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-consumer report as logs arrive, counting each resent mail only once."""
    log = table_path(data_dir, "consumer_log")
    return live_consumer_report_job(
        spark, log, new_scratch_path(spark, "live-consumers")
    ).wait()


def stream_subject_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-subject queue report as logs arrive."""
    log = table_path(data_dir, "queue_log")
    return live_subject_report_job(
        spark, log, new_scratch_path(spark, "live-subjects")
    ).wait()


def stream_minute_latency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume and latency per lane in one-minute windows of send time."""
    log = table_path(data_dir, "consumer_log")
    return minute_latency_job(
        spark, log, new_scratch_path(spark, "minute-latency")
    ).wait()
