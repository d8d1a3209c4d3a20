"""Streaming jobs that maintain status and alert tables from provider responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    max_by,
    unix_millis,
    when,
)

from lanemeter.functions.sending import NETWORK_ERROR, is_delivered, is_rate_limited
from lanemeter.operators.frames import union_all
from lanemeter.operators.sessions import assign_session_numbers, session_cell
from lanemeter.parsing.mails import decode_attempts
from lanemeter.session import checkpointed, new_scratch_path
from lanemeter.sinks.upserts import UpsertTable
from lanemeter.sources.feeds import Feed, as_feed
from lanemeter.sources.tables import table_path
from lanemeter.streaming.runner import StreamingJob
from lanemeter.streaming.state import computed_once, deduplicate_stream

_STATUS_SCHEMA = """
    mail_id BIGINT, last_attempt_no BIGINT, run_id BIGINT, outcome STRING, http_status INT,
    finished_ms BIGINT, first_delivered_ms BIGINT"""
_OVERDUE_SCHEMA = """
    mail_id BIGINT, run_id BIGINT, queue_name STRING, status STRING, wait_ms BIGINT,
    due_ms BIGINT"""
_BURSTS_SCHEMA = """
    run_id BIGINT, start_ms BIGINT, end_ms BIGINT, failures BIGINT, rate_limited BIGINT,
    network_errors BIGINT"""


def mail_status_job(
    spark: SparkSession, attempts: str | Feed, output: str, follow: bool = False
) -> StreamingJob:
    """Upsert each mail's highest-numbered attempt and first delivery time into the `status` table.

    Rows are merged with max and min, so duplicate and out-of-order rows need no streaming state.
    """
    last_attempt_columns = ("run_id", "outcome", "http_status", "finished_ms")
    merge_aggs = [
        F.max("last_attempt_no").alias("last_attempt_no"),
        *(max_by(name, "last_attempt_no").alias(name) for name in last_attempt_columns),
        F.min("first_delivered_ms").alias("first_delivered_ms"),
    ]
    status_table = UpsertTable(
        spark, f"{output}/status", _STATUS_SCHEMA, ["mail_id"], merge_aggs
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        status_table.upsert(batch.groupBy("mail_id").agg(*merge_aggs), batch_id)

    responses = (
        decode_attempts(as_feed(attempts, "send_attempts").open(spark))
        .withColumnRenamed("attempt_no", "last_attempt_no")
        .withColumn("first_delivered_ms", when(is_delivered(), col("finished_ms")))
    )
    job = StreamingJob(spark, output, follow, status_table.read)
    return job.for_each_batch("status", responses, process_batch)


def overdue_mails_job(
    spark: SparkSession,
    records: str | Feed,
    attempts: str | Feed,
    output: str,
    follow: bool = False,
    limit_ms: int = 10_000,
) -> StreamingJob:
    """Track queue mails not delivered within `limit_ms` in the `alerts` table.

    Mails and responses are aggregated into one small state row per mail, in any arrival order. An
    alert is retracted when a late response shows that the mail was delivered on time. With
    `follow`, the result excludes mails whose deadline has not passed yet.
    """
    alerts = UpsertTable(spark, f"{output}/alerts", _OVERDUE_SCHEMA, ["mail_id"])
    mails = as_feed(records, "queue_mails").open(spark)
    responses = decode_attempts(as_feed(attempts, "send_attempts").open(spark)).drop(
        "run_id"
    )

    enqueued_ms = unix_millis(F.max("enqueued_at"))
    delivered_ms = F.min(when(is_delivered(), col("finished_ms")))
    status = (
        when(delivered_ms.isNotNull(), "late")
        .when(F.max("attempt_no").isNotNull(), "failing")
        .otherwise("unattempted")
    )
    status_updates = (
        union_all([mails, responses])
        .groupBy("mail_id")
        .agg(
            F.max("run_id").alias("run_id"),
            F.max("queue_name").alias("queue_name"),
            status.alias("status"),
            (delivered_ms - enqueued_ms).alias("wait_ms"),
            (enqueued_ms + limit_ms).alias("due_ms"),
        )
        .filter(col("queue_name").isNotNull())
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_on_time = coalesce(col("wait_ms") <= limit_ms, lit(False))
        retracted = alerts.read(
            before=batch_id, matching=batch.filter(is_on_time).select("mail_id")
        )
        alerts.upsert(batch.filter(~is_on_time), batch_id, remove=retracted)

    def read_result() -> DataFrame:
        is_overdue = col("due_ms") < unix_millis(current_timestamp())
        return alerts.read().filter(is_overdue | lit(not follow)).drop("due_ms")

    job = StreamingJob(spark, output, follow, read_result)
    return job.for_each_batch("alerts", status_updates, computed_once(process_batch))


def failure_bursts_job(
    spark: SparkSession,
    attempts: str | Feed,
    output: str,
    follow: bool = False,
    quiet_ms: int = 1000,
    min_failures: int = 5,
) -> StreamingJob:
    """Track each run's bursts of failed sends in the `alerts` table.

    A burst ends after `quiet_ms` without a failure. Bursts below the `min_failures` alert threshold
    are also stored, in `bursts`, because a late failure can extend one burst or merge two.
    """
    key_columns = ["run_id", "start_ms"]
    max_gap = quiet_ms - 1
    bursts = UpsertTable(spark, f"{output}/bursts", _BURSTS_SCHEMA, key_columns)
    alerts = UpsertTable(spark, f"{output}/alerts", _BURSTS_SCHEMA, key_columns)
    merge_aggs = [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        *(
            F.sum(name).alias(name)
            for name in ("failures", "rate_limited", "network_errors")
        ),
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        time_bounds = batch.groupBy("run_id").agg(
            (F.min("start_ms") - max_gap).alias("from_ms"),
            (F.max("end_ms") + max_gap).alias("to_ms"),
        )
        affected_bursts = checkpointed(
            bursts.read(before=batch_id, matching=batch.select("run_id"))
            .join(time_bounds, "run_id")
            .filter("end_ms >= from_ms AND start_ms <= to_ms")
            .drop("from_ms", "to_ms")
        )
        new_spans = (
            batch.groupBy("run_id", session_cell("start_ms", max_gap))
            .agg(*merge_aggs)
            .drop("cell")
        )
        spans = new_spans.unionByName(affected_bursts)
        spans = assign_session_numbers(spans, ["run_id"], "start_ms", "end_ms", max_gap)
        merged = bursts.upsert(
            spans.groupBy("run_id", "session_no").agg(*merge_aggs),
            batch_id,
            affected_bursts,
        )
        is_alert = col("failures") >= min_failures
        alerts.upsert(
            merged.filter(is_alert), batch_id, remove=affected_bursts.filter(is_alert)
        )

    failed_attempts = decode_attempts(
        as_feed(attempts, "send_attempts").open(spark)
    ).filter(~is_delivered())
    failures = deduplicate_stream(failed_attempts, ["mail_id", "attempt_no"]).select(
        "run_id",
        col("finished_ms").alias("start_ms"),
        col("finished_ms").alias("end_ms"),
        lit(1).alias("failures"),
        is_rate_limited().eqNullSafe(True).cast("int").alias("rate_limited"),
        (col("outcome") == NETWORK_ERROR).cast("int").alias("network_errors"),
    )
    job = StreamingJob(spark, output, follow, alerts.read)
    return job.for_each_batch("alerts", failures, computed_once(process_batch))


def stream_mail_status_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each mail's latest send status as provider responses arrive."""
    attempts = table_path(data_dir, "send_attempts")
    return mail_status_job(
        spark, attempts, new_scratch_path(spark, "mail-status")
    ).wait()


def stream_overdue_mails_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the mail and response streams for queue mails not delivered within ten seconds."""
    inputs = (table_path(data_dir, table) for table in ("queue_mails", "send_attempts"))
    return overdue_mails_job(
        spark, *inputs, new_scratch_path(spark, "overdue-mails")
    ).wait()


def stream_failure_bursts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect provider outages and rate-limit episodes as bursts of failed sends."""
    attempts = table_path(data_dir, "send_attempts")
    return failure_bursts_job(
        spark, attempts, new_scratch_path(spark, "failure-bursts")
    ).wait()
