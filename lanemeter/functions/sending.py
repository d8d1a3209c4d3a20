"""Build mail provider requests and classify the responses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, url_encode, when

from lanemeter.functions.text import fill

# Fallback sender for mails without one, and the fixed body text that queue workers send.
DEFAULT_SENDER = "sender@example.com"
QUEUE_MAIL_TEXT = "Body content here..."

DELIVERED = "delivered"
FAILED = "failed"
NETWORK_ERROR = "network_error"
HTTP_OK, HTTP_RATE_LIMITED = 200, 429


def is_sender_missing() -> Column:
    """Return whether `sender` is null or empty. A whitespace-only value counts as present."""
    return coalesce(col("sender") == "", lit(True))


def sender_or_default() -> Column:
    """Return `sender`, falling back to `DEFAULT_SENDER` if it is missing."""
    return when(is_sender_missing(), DEFAULT_SENDER).otherwise(col("sender"))


def form_body(
    sender: Column, recipient: Column, subject: Column, text: Column
) -> Column:
    """Build a form-encoded request body, encoding nulls as empty values."""
    values = (
        url_encode(coalesce(v, lit(""))) for v in (sender, recipient, subject, text)
    )
    return fill("from={}&to={}&subject={}&text={}", *values)


def topic_form_body() -> Column:
    """Build the request body for a decoded topic mail."""
    return form_body(lit(DEFAULT_SENDER), col("recipient"), col("subject"), col("body"))


def queue_form_body() -> Column:
    """Build the request body for a queue mail."""
    return form_body(
        sender_or_default(), col("recipient"), col("subject"), lit(QUEUE_MAIL_TEXT)
    )


def outcome() -> Column:
    """Classify an attempt. A non-null `error_text` overrides the status; only 200 is a success."""
    return (
        when(col("error_text").isNotNull(), NETWORK_ERROR)
        .when(col("http_status") == HTTP_OK, DELIVERED)
        .otherwise(FAILED)
    )


def is_delivered() -> Column:
    """Return whether `outcome` is a successful delivery."""
    return col("outcome") == DELIVERED


def is_rate_limited() -> Column:
    """Return whether the provider rate-limited the request (HTTP 429)."""
    return (col("outcome") == FAILED) & (col("http_status") == HTTP_RATE_LIMITED)


def delivery_latency() -> Column:
    """Return the signed latency from `created_ms` to `finished_ms`, or null if not delivered."""
    return when(is_delivered(), col("finished_ms") - col("created_ms"))
