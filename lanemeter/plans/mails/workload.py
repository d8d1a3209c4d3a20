"""Generate deterministic test loads of numbered mails from publish requests."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    lower,
    sequence,
    unix_millis,
    when,
)

from lanemeter.functions.text import fill
from lanemeter.parsing.transports import QUEUE, TOPIC

# Content templates for generated mails.
BODY = "Please process immediately."
TOPIC_KEY = "key-{}"
TOPIC_PAYLOAD = '{ "to": "user-{}@{}.example", "subject": "{} Alert #{}", "body": "{}", "createdAt": {} }'
QUEUE_SENDER = "noreply@relay.example"
QUEUE_RECIPIENT = "user-{}@student.example"

_MAILS_PER_CHUNK = 20_000
_MAILS_PER_TASK = (100_000, 4_000_000)


def generate_topic_load(requests: DataFrame) -> DataFrame:
    """Generate keyed JSON mails for topic publish requests."""
    tier = when(col("topic").contains("high"), "VIP").otherwise("Standard")
    payload = fill(
        TOPIC_PAYLOAD, "mail_no", lower(tier), tier, "mail_no", lit(BODY), "created_ms"
    )
    return _explode_requests(requests, TOPIC).select(
        "request_id",
        "mail_no",
        "topic",
        fill(TOPIC_KEY, "mail_no").alias("mail_key"),
        payload.alias("payload"),
    )


def generate_queue_load(requests: DataFrame) -> DataFrame:
    """Generate typed mail records for queue publish requests."""
    return _explode_requests(requests, QUEUE).select(
        "request_id",
        "mail_no",
        col("topic").alias("queue_name"),
        lit(QUEUE_SENDER).alias("sender"),
        fill(QUEUE_RECIPIENT, "mail_no").alias("recipient"),
        "subject",
        lit(BODY).alias("body"),
        "created_ms",
    )


def _explode_requests(requests: DataFrame, transport: str) -> DataFrame:
    """Explode requests into one row per mail, chunking large ones to spread them across tasks."""
    matching_requests = requests.filter(
        (col("transport") == transport) & (col("mail_count") > 0)
    )
    last_mail_no = col("mail_count").cast("bigint") - 1
    chunk_starts = sequence(lit(0), last_mail_no, lit(_MAILS_PER_CHUNK))
    chunks = matching_requests.withColumn("first", explode(chunk_starts))
    mail_numbers = sequence(
        "first", least(col("first") + _MAILS_PER_CHUNK - 1, last_mail_no)
    )
    return (
        chunks.repartition(_task_count(matching_requests), "request_id", "first")
        .withColumn("mail_no", explode(mail_numbers))
        .withColumn("created_ms", unix_millis("requested_at"))
    )


def _task_count(requests: DataFrame) -> int:
    """Derive the task count from output rows, as Spark's input-based sizing ignores the fan-out."""
    total_mails = requests.agg(F.sum("mail_count")).first()[0] or 1
    max_tasks, min_tasks = (math.ceil(total_mails / size) for size in _MAILS_PER_TASK)
    return max(
        min_tasks, min(max_tasks, requests.sparkSession.sparkContext.defaultParallelism)
    )
