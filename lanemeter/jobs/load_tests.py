"""End-to-end load tests: consume the mails, write the delivery log, and build a report from it.

The report is built from the text files as written, so it shows what an operator would see,
including mails whose unusual content makes their log lines unparseable. Under `output`, every run
appends a part to `log` and a new version to `report`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, struct, when, zeroifnull

from lanemeter.config import QUEUE_LANES
from lanemeter.functions.lanes import OTHER
from lanemeter.functions.latency import report_latency_columns, latency_aggregates
from lanemeter.functions.log_format import queue_attempt_line, topic_attempt_line
from lanemeter.functions.sending import is_delivered
from lanemeter.functions.text import piece
from lanemeter.parsing import consumer_log, queue_log
from lanemeter.parsing.mails import (
    decode_attempts,
    decode_queue_mails,
    deduplicate_attempts,
    deduplicate_mails,
    join_mail_columns,
)
from lanemeter.parsing.payloads import decode_payloads, is_valid
from lanemeter.plans.mails.requests import DEAD_LETTER_COLUMNS
from lanemeter.session import staged, new_scratch_path
from lanemeter.sinks.logs import append_log
from lanemeter.sinks.tables import Table
from lanemeter.sources.logs import read_log
from lanemeter.sources.tables import read_with_schema, table_path


def topic_benchmark_job(
    spark: SparkSession, records: str, attempts: str, output: str
) -> DataFrame:
    """Run a topic load test and report each lane's latency and mail counts at every stage."""
    decoded = decode_payloads(read_with_schema(spark, records, "topic_mails"))
    pruned = decoded.withColumn("payload", when(~is_valid(), col("payload")))
    mails = staged(
        deduplicate_mails(
            pruned, *DEAD_LETTER_COLUMNS, "lane", "recipient", "created_ms"
        )
    )

    rejected = mails.filter(~is_valid()).select("mail_id", *DEAD_LETTER_COLUMNS)
    Table.like(rejected, f"{output}/dead_letters").append_new(rejected, ["mail_id"])

    unique_attempts = deduplicate_attempts(
        read_with_schema(spark, attempts, "send_attempts"),
        "consumer_no",
        "outcome",
        "finished_ms",
        "http_status",
        "error_text",
    )
    deliveries = unique_attempts.filter(is_delivered()).join(
        mails.filter(is_valid()), "mail_id"
    )
    lines = deliveries.withColumn("line_text", topic_attempt_line())
    log = append_log(lines, f"{output}/log", tag_runs=True, partition_by=["lane"])

    log_stats = (
        consumer_log.parse(read_log(spark, log, numbered=False))
        .groupBy("run_id", piece(piece("log_file", "lane=", -1), "/", 1).alias("lane"))
        .agg(count("*").alias("logged"), *latency_aggregates())
    )
    report = (
        mails.filter(col("lane") != OTHER)
        .groupBy("run_id", "lane")
        .agg(count("*").alias("published"), count("reason").alias("rejected"))
        .join(log_stats, ["run_id", "lane"], "left")
        .select(
            "run_id",
            "lane",
            "published",
            "rejected",
            zeroifnull("logged").alias("logged"),
            zeroifnull("mails").alias("reported"),
            *report_latency_columns(),
        )
    )
    return Table.like(report, f"{output}/report").append(report)


def queue_benchmark_job(
    spark: SparkSession, records: str, attempts: str, output: str
) -> DataFrame:
    """Run a queue load test: log each mail's first delivery, and report the lag per subject."""
    is_subscribed_queue = col("queue_name").isin(
        *(lane.queue_name for lane in QUEUE_LANES.values())
    )
    response = struct("outcome", "finished_ms", "http_status", "response_body")
    first_deliveries = (
        decode_attempts(read_with_schema(spark, attempts, "send_attempts"))
        .filter(is_delivered())
        .groupBy("mail_id")
        .agg(min_by(response, "attempt_no").alias("answer"))
        .select("mail_id", "answer.*")
    )
    deliveries = join_mail_columns(
        first_deliveries,
        decode_queue_mails(
            read_with_schema(spark, records, "queue_mails").filter(is_subscribed_queue)
        ),
        "run_id",
        "queue_name",
        "sender",
        "recipient",
        "subject",
        "created_ms",
    )
    lines = deliveries.withColumn("kind", lit("sent")).withColumn(
        "line_text", queue_attempt_line()
    )
    log = append_log(lines, f"{output}/log", tag_runs=True)

    report = (
        queue_log.deliveries(read_log(spark, log, numbered=False))
        .groupBy("run_id", "subject")
        .agg(*latency_aggregates())
        .select(
            "run_id",
            "subject",
            col("mails").alias("total_mails"),
            *report_latency_columns(),
        )
    )
    return Table.like(report, f"{output}/report").append(report)


def topic_benchmark_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a topic load test from published mails through the log to the priority report."""
    input_paths = (
        table_path(data_dir, table) for table in ("topic_mails", "send_attempts")
    )
    return topic_benchmark_job(
        spark, *input_paths, new_scratch_path(spark, "topic-benchmark")
    )


def queue_benchmark_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a queue load test from enqueued mails through the log to the subject report."""
    input_paths = (
        table_path(data_dir, table) for table in ("queue_mails", "send_attempts")
    )
    return queue_benchmark_job(
        spark, *input_paths, new_scratch_path(spark, "queue-benchmark")
    )
