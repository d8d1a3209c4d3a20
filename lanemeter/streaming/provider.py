"""Mail provider interface for the consumers: maps a DataFrame of requests to responses."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from lanemeter.functions.sending import is_delivered
from lanemeter.operators.joins import join_totals, semi_join_with_pushdown
from lanemeter.parsing.mails import decode_attempts
from lanemeter.sources.tables import read_with_schema

ANSWER_SCHEMA = """
    attempt_no BIGINT, consumer_no INT, outcome STRING, finished_ms BIGINT, http_status INT,
    response_body STRING, error_text STRING"""
RESPONSE_COLUMNS = tuple(field.split()[0] for field in ANSWER_SCHEMA.split(","))


class Provider(Protocol):
    """Interface for sending mails.

    Requests have one row per `mail_id`, with a `form_body` and, if any were attempted before, a
    `last_attempt_no`. Responses add `RESPONSE_COLUMNS` to the request columns; these are null for
    a request that got no response. Jobs evaluate the responses once and persist them.

    Topic requests also have a `poll_id`. Mails in the same poll come from one partition, do not
    exceed their lane's batch size, and may be sent concurrently.
    """

    def send_once(self, requests: DataFrame) -> DataFrame:
        """Make one send attempt per request."""

    def send_until_delivered(self, requests: DataFrame) -> DataFrame:
        """Return one row per attempt for each request, up to and including its first delivery."""


@dataclass(frozen=True)
class RecordedProvider:
    """Provider that replays responses from a `send_attempts` table, re-read for each batch."""

    attempts: str

    def send_once(self, requests: DataFrame) -> DataFrame:
        responses = self._unused_answers(requests)
        first_responses = responses.groupBy("mail_id").agg(
            F.min(struct(*RESPONSE_COLUMNS)).alias("answer")
        )
        return requests.join(
            first_responses.select("mail_id", "answer.*"), "mail_id", "left"
        )

    def send_until_delivered(self, requests: DataFrame) -> DataFrame:
        responses = self._unused_answers(requests)
        deliveries = responses.filter(is_delivered()).groupBy("mail_id")
        first_deliveries = deliveries.agg(F.min("attempt_no").alias("delivery_no"))
        return (
            join_totals(responses, first_deliveries, ["mail_id"], "left")
            .filter(col("attempt_no") <= coalesce("delivery_no", "attempt_no"))
            .drop("delivery_no")
            .distinct()
            .join(requests, "mail_id", "right")
        )

    def _unused_answers(self, requests: DataFrame) -> DataFrame:
        attempts = read_with_schema(
            requests.sparkSession, self.attempts, "send_attempts"
        )
        matched = semi_join_with_pushdown(attempts, requests.select("mail_id"))
        if "last_attempt_no" in requests.columns:
            last_attempt_no = col("last_attempt_no")
            matched = matched.join(
                requests.select("mail_id", last_attempt_no), "mail_id"
            ).filter(last_attempt_no.isNull() | (col("attempt_no") > last_attempt_no))
        return decode_attempts(matched).select("mail_id", *RESPONSE_COLUMNS)


def as_provider(provider: str | Provider) -> Provider:
    """Wrap a `send_attempts` table path in a `RecordedProvider`, or return a provider unchanged."""
    return RecordedProvider(provider) if isinstance(provider, str) else provider
