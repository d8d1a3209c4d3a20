"""Log line formatting for topic consumers and queue workers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, timestamp_add, when

from lanemeter.functions.lanes import HIGH, topic_lane
from lanemeter.functions.numbers import SECOND_MS, floor_to_multiple
from lanemeter.functions.sending import FAILED, delivery_latency, is_delivered
from lanemeter.functions.text import fill, replace_line_breaks

# Log layout and message templates for topic consumers.
CONSUMER_LAYOUT = "{} {} {} - {}"
SENDER_LOGGER = "mail.relay.Sender"
POLLER_LOGGER = "mail.relay.Poller"
CONSUMER_DELIVERED = "Topic: {} | Consumer: {} | Sent to: {} | Created: {} | Sent: {}"
CONSUMER_FAILED = "Failed: {} | Status: {}"
CONSUMER_NETWORK_ERROR = "Error sending to {}: {}"
CONSUMER_BAD_PAYLOAD = "Skipping bad JSON"
CONSUMER_STARTED = "Started Consumer {} | Topic: {} | Batch: {} | Wait: {}ms"
CONSUMER_STOPPED = ("Shutting down...", "Shutdown complete.")

# Log layout and message templates for queue workers.
QUEUE_LAYOUT = "{} {} - {}"
QUEUE_STARTED = "Starting {}Consumers. Concurrency range: {}"
QUEUE_DELIVERED = "| From: {} | To: {} | Subject: {} | HTTP: 200 OK | Lag: {}ms"
QUEUE_REFUSED = "Error, Mail Provider failed. Status: {} | Body: {}"
QUEUE_RETRY = "[Error {}] Could not send email to {}. Will retry."

INFO, ERROR = "INFO ", "ERROR"


def log_time(epoch_ms: Column | str) -> Column:
    """Format `epoch_ms` as `yyyy-MM-dd HH:mm:ss` in UTC, regardless of the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add(
        "MILLISECOND", floor_to_multiple(epoch_ms, SECOND_MS), epoch
    ).cast("string")


def consumer_line(
    epoch_ms: Column, level: Column | str, logger: str, message: Column
) -> Column:
    """Format a message as a consumer log line."""
    return fill(
        CONSUMER_LAYOUT,
        log_time(epoch_ms),
        lit(level),
        lit(logger),
        replace_line_breaks(message),
    )


def queue_line(epoch_ms: Column, level: Column | str, message: Column) -> Column:
    """Format a message as a queue log line."""
    return fill(
        QUEUE_LAYOUT, log_time(epoch_ms), lit(level), replace_line_breaks(message)
    )


def topic_attempt_line() -> Column:
    """Build the consumer log line for a row with a topic mail and one send attempt."""
    delivered_message = fill(
        CONSUMER_DELIVERED,
        "topic",
        "consumer_no",
        "recipient",
        "created_ms",
        "finished_ms",
    )
    message = (
        when(is_delivered(), delivered_message)
        .when(
            col("outcome") == FAILED, fill(CONSUMER_FAILED, "recipient", "http_status")
        )
        .otherwise(fill(CONSUMER_NETWORK_ERROR, "recipient", "error_text"))
    )
    return consumer_line(col("finished_ms"), _attempt_level(), SENDER_LOGGER, message)


def queue_attempt_kinds() -> Column:
    """Return the kinds of log line that a queue attempt emits, in logging order."""
    return (
        when(is_delivered(), lit(["sent"]))
        .when(col("outcome") == FAILED, lit(["refused", "retry"]))
        .otherwise(lit(["retry"]))
    )


def queue_attempt_line() -> Column:
    """Build the queue log line for a row with a queue mail, one send attempt and a `kind`."""
    kind = col("kind")
    lane_label = when(topic_lane("queue_name") == HIGH, "VIP").otherwise("STD")
    delivered_message = fill(
        QUEUE_DELIVERED, "sender", "recipient", "subject", delivery_latency()
    )
    message = (
        when(kind == "sent", delivered_message)
        .when(kind == "refused", fill(QUEUE_REFUSED, "http_status", "response_body"))
        .otherwise(fill(QUEUE_RETRY, lane_label, "recipient"))
    )
    return queue_line(col("finished_ms"), _attempt_level(), message)


def _attempt_level() -> Column:
    return when(is_delivered(), INFO).otherwise(ERROR)
