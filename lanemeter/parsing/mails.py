"""Decode and deduplicate mail records from both transports and the provider's responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, unix_millis

from lanemeter.functions.sending import sender_or_default, outcome
from lanemeter.parsing.payloads import decode_payloads, is_valid


def decode_queue_mails(records: DataFrame) -> DataFrame:
    """Resolve `sender` and add `created_ms` for each queue record.

    A missing creation time defaults to the enqueue time.
    """
    created_ms = unix_millis(coalesce("created_at", "enqueued_at"))
    return records.withColumns(
        {"sender": sender_or_default(), "created_ms": created_ms}
    )


def decode_attempts(attempts: DataFrame) -> DataFrame:
    """Add `outcome`, `started_ms` and `finished_ms` to each send attempt."""
    return attempts.withColumns(
        {
            "outcome": outcome(),
            "started_ms": unix_millis("started_at"),
            "finished_ms": unix_millis("finished_at"),
        }
    )


def deduplicate_mails(mails: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per mail, with `mail_id` and the given columns.

    Rows with the same ID are duplicates. They are projected first and deduplicated map-side, so
    payloads stay out of the shuffle and a heavily duplicated mail does not cause skew.
    """
    return mails.select("mail_id", *columns).distinct()


def distinct_valid_mails(
    records: DataFrame, *columns: Column | str, with_copies: bool = False
) -> DataFrame:
    """Return one row per valid topic mail, with `mail_id` and the given `decode_payloads` columns.

    Set `with_copies` to skip deduplication and its shuffle, so the caller can filter out most
    mails before deduplicating.
    """
    valid = decode_payloads(records).filter(is_valid())
    return (
        valid.select("mail_id", *columns)
        if with_copies
        else deduplicate_mails(valid, *columns)
    )


def deduplicate_attempts(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per attempt: `mail_id`, `attempt_no` and `columns` from `decode_attempts`."""
    return (
        decode_attempts(attempts).select("mail_id", "attempt_no", *columns).distinct()
    )


def join_mail_columns(
    attempts: DataFrame, mails: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join attempts to the deduplicated mails on `mail_id`, adding the given mail columns."""
    return attempts.join(deduplicate_mails(mails, *columns), "mail_id")
