"""Parse topic consumer logs: deliveries, consumer starts and errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, struct, when

from lanemeter.functions.lanes import topic_lane
from lanemeter.functions.text import SPACE, trimmed
from lanemeter.parsing.messages import DIGITS, WORD, LogMessagePattern

# Patterns for messages with data. Matching is case-sensitive and uses the first match in a line.
DELIVERY_MESSAGE = LogMessagePattern(
    pattern=rf"Topic:([^|]+)\|{SPACE}*Consumer:([^|]+)\|{SPACE}*Sent to:([^|]+)\|"
    rf"{SPACE}*Created:{SPACE}*(\d+){SPACE}*\|{SPACE}*Sent:{SPACE}*(\d+)",
    usual=rf"Topic: {WORD} \| Consumer: {WORD} \| Sent to: {WORD} \| "
    rf"Created: {DIGITS} \| Sent: {DIGITS}",
)
START_PATTERN = (
    r"Started Consumer (\d+) \| Topic:([^|]+)\| Batch: (\d{1,9}) \| Wait: (\d{1,9})ms"
)
SHUTDOWN_MARKER = "Shutdown complete."


def is_error() -> Column:
    """Return whether a line is an error line. A delivery line can also be an error line."""
    return col("line_text").contains("ERROR")


def parse_consumer_start() -> Column:
    """Return a `consumer`, `topic`, `batch`, `wait_ms` struct for start lines, otherwise null."""
    line = col("line_text")
    consumer, topic, batch, wait = (
        regexp_extract(line, START_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return when(
        line.contains("Started Consumer ") & line.rlike(START_PATTERN),
        struct(
            consumer.alias("consumer"),
            trimmed(topic).alias("topic"),
            batch.cast("int").alias("batch"),
            wait.cast("int").alias("wait_ms"),
        ),
    )


def parse(lines: DataFrame) -> DataFrame:
    """Parse the delivery fields of every line, leaving them null for non-delivery lines.

    Adds `topic`, `consumer`, `recipient`, `lane`, `created_ms`, `sent_ms`, the signed
    `latency_ms`, and `is_error`. A line whose timestamps overflow BIGINT is not a delivery.
    """
    topic, consumer, recipient, created, sent = (col("fields")[i] for i in range(5))
    created_ms = created.try_cast("bigint")
    sent_ms = sent.try_cast("bigint")
    latency = sent_ms - created_ms
    fields = {
        "topic": topic,
        "consumer": consumer,
        "recipient": recipient,
        "lane": topic_lane(topic),
        "created_ms": created_ms,
        "sent_ms": sent_ms,
    }
    is_delivery = latency.isNotNull()
    return DELIVERY_MESSAGE.extract(lines).select(
        *lines.columns,
        *(when(is_delivery, value).alias(name) for name, value in fields.items()),
        latency.alias("latency_ms"),
        is_error().alias("is_error"),
    )


def deliveries(lines: DataFrame) -> DataFrame:
    """Return only the delivery lines, with the columns added by `parse`."""
    return parse(lines).filter(col("latency_ms").isNotNull())
