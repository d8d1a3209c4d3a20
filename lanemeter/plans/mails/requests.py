"""Build provider requests from mail records and format provider responses as log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, octet_length

from lanemeter.functions.log_format import (
    queue_attempt_kinds,
    queue_attempt_line,
    topic_attempt_line,
)
from lanemeter.functions.sending import (
    is_sender_missing,
    queue_form_body,
    topic_form_body,
)
from lanemeter.parsing.mails import (
    decode_queue_mails,
    deduplicate_attempts,
    deduplicate_mails,
    distinct_valid_mails,
    join_mail_columns,
)
from lanemeter.parsing.payloads import decode_payloads, is_valid
from lanemeter.sources.tables import read_table

DEAD_LETTER_COLUMNS = (
    "run_id",
    "topic",
    "partition_no",
    "offset_no",
    "reason",
    "payload",
)


def build_send_requests(records: DataFrame) -> DataFrame:
    """Return valid topic mails as typed requests. Consumer numbers map 1:1 to partition numbers."""
    return distinct_valid_mails(
        records,
        "run_id",
        "topic",
        "lane",
        col("partition_no").alias("consumer_no"),
        "recipient",
        "subject",
        "body",
        "created_ms",
        "time_defaulted",
    )


def dead_letters(records: DataFrame) -> DataFrame:
    """Return invalid topic mails with their partition, offset, rejection reason and payload."""
    return deduplicate_mails(
        decode_payloads(records).filter(~is_valid()), *DEAD_LETTER_COLUMNS
    )


def topic_form_bodies(records: DataFrame) -> DataFrame:
    """Build the provider request body for each valid topic mail."""
    bodies = distinct_valid_mails(records, "recipient", "subject", "body").select(
        "mail_id", topic_form_body().alias("form_body")
    )
    return bodies.withColumn("content_length", octet_length("form_body").cast("bigint"))


def queue_form_bodies(records: DataFrame) -> DataFrame:
    """Build the provider request body for each queue mail."""
    return deduplicate_mails(records, "sender", "recipient", "subject").select(
        "mail_id",
        queue_form_body().alias("form_body"),
        is_sender_missing().alias("sender_defaulted"),
    )


def consumer_log_lines(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Format one consumer log line for each attempt to send a valid topic mail."""
    mail_attempts = join_mail_columns(
        deduplicate_attempts(
            attempts,
            "consumer_no",
            "outcome",
            "finished_ms",
            "http_status",
            "error_text",
        ),
        decode_payloads(records).filter(is_valid()),
        "run_id",
        "topic",
        "recipient",
        "created_ms",
    )
    return mail_attempts.select(
        "mail_id", "attempt_no", "run_id", topic_attempt_line().alias("line_text")
    )


def queue_log_lines(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Format one or two queue log lines for each attempt to send a queue mail."""
    mail_attempts = join_mail_columns(
        deduplicate_attempts(
            attempts, "outcome", "finished_ms", "http_status", "response_body"
        ),
        decode_queue_mails(records),
        "run_id",
        "queue_name",
        "sender",
        "recipient",
        "subject",
        "created_ms",
    )
    line = queue_attempt_line().alias("line_text")
    exploded = mail_attempts.withColumn("kind", explode(queue_attempt_kinds()))
    return exploded.select("mail_id", "attempt_no", "run_id", "kind", line)


def mail_payload_parse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records into typed send requests with their lane and consumer."""
    return build_send_requests(read_table(spark, data_dir, "topic_mails"))


def topic_form_bodies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the form-encoded provider request for every valid topic mail."""
    return topic_form_bodies(read_table(spark, data_dir, "topic_mails"))


def queue_form_bodies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the form-encoded provider request for every queue mail."""
    return queue_form_bodies(read_table(spark, data_dir, "queue_mails"))
