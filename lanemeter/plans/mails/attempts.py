"""Failure, retry, batch and open socket metrics derived from provider responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    max_by,
    posexplode,
    struct,
    when,
)

from lanemeter.functions.latency import mean_ms, latency_aggregates
from lanemeter.functions.numbers import exact_sum
from lanemeter.functions.sending import (
    FAILED,
    HTTP_RATE_LIMITED,
    NETWORK_ERROR,
    delivery_latency,
    is_delivered,
    is_rate_limited,
)
from lanemeter.functions.settings import SOCKET_BUDGET
from lanemeter.operators.running import (
    max_of,
    row_count,
    with_running_aggregates,
    sum_of,
)
from lanemeter.parsing.mails import deduplicate_attempts, join_mail_columns
from lanemeter.parsing.payloads import decode_payloads, is_valid
from lanemeter.sources.tables import read_table, read_tables


def send_outcomes(attempts: DataFrame) -> DataFrame:
    """Count attempts by outcome and undelivered mails for each run."""
    conditions = {
        "delivered": is_delivered(),
        "failed": col("outcome") == FAILED,
        "network_errors": col("outcome") == NETWORK_ERROR,
        "rate_limited": is_rate_limited(),
    }
    per_mail = (
        deduplicate_attempts(attempts, "run_id", "outcome", "http_status")
        .groupBy("run_id", "mail_id")
        .agg(
            count("*").alias("attempts"),
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    return per_mail.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"),
        count("*").alias("mails"),
        *(F.sum(name).alias(name) for name in conditions),
        ((F.sum("failed") + F.sum("network_errors")) / F.sum("attempts")).alias(
            "error_rate"
        ),
        count_if(col("delivered") == 0).alias("undelivered_mails"),
    )


def batch_latency(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute size, duration and latency stats for each batch polled by a topic consumer."""
    mail_attempts = join_mail_columns(
        deduplicate_attempts(
            attempts.filter(col("batch_no").isNotNull()),
            "run_id",
            "consumer_no",
            "batch_no",
            "outcome",
            "started_ms",
            "finished_ms",
        ),
        decode_payloads(records).filter(is_valid()),
        "topic",
        "created_ms",
    )
    batch_keys = ["run_id", "topic", "consumer_no", "batch_no"]
    return (
        mail_attempts.withColumn("latency_ms", delivery_latency())
        .groupBy(*batch_keys)
        .agg(
            count("*").alias("requests"),
            count_if(is_delivered()).alias("delivered"),
            (F.max("finished_ms") - F.min("started_ms")).alias("duration_ms"),
            F.min("latency_ms").alias("min_ms"),
            *latency_aggregates(),
        )
        .select(
            *batch_keys,
            "requests",
            "delivered",
            "duration_ms",
            "min_ms",
            mean_ms(),
            "max_ms",
        )
    )


def retry_funnel(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count delivered, retried and abandoned mails per queue and attempt, with mean retry delay.

    Attempts after a mail's first delivery are ignored.
    """
    mail_attempts = join_mail_columns(
        deduplicate_attempts(attempts, "outcome", "started_ms", "finished_ms"),
        records,
        "queue_name",
    )
    running_aggs = {
        "tries": row_count(),
        "successes": sum_of(is_delivered().cast("int")),
        "previous": max_of(struct("attempt_no", "finished_ms")),
    }
    round_no = col("tries") + 1
    is_last = round_no == col("tries_total")
    return (
        with_running_aggregates(
            mail_attempts,
            ["mail_id"],
            ["attempt_no"],
            running_aggs,
            exclusive=True,
            totals=True,
        )
        .filter(col("successes") == 0)
        .groupBy("queue_name", round_no.cast("int").alias("round_no"))
        .agg(
            count("*").alias("tried"),
            count_if(is_delivered()).alias("delivered"),
            count_if(~is_delivered() & ~is_last).alias("retried"),
            count_if(~is_delivered() & is_last).alias("stranded"),
            avg(col("started_ms") - col("previous.finished_ms")).alias("avg_pause_ms"),
        )
    )


def count_open_requests(attempts: DataFrame) -> DataFrame:
    """Count in-flight requests per run at each millisecond (`at_ms`) when one starts or ends.

    `open` counts requests that have started but not finished, and `change` is the delta from the
    previous timestamp. `started` counts attempts that begin in that millisecond, and `limited`
    counts the subset that received HTTP 429.
    """
    has_duration = col("finished_ms") > col("started_ms")
    event_times = when(has_duration, array("started_ms", "finished_ms")).otherwise(
        array("started_ms")
    )
    is_start = col("edge") == 0
    per_timestamp = (
        deduplicate_attempts(
            attempts, "run_id", "http_status", "started_ms", "finished_ms"
        )
        .select("*", posexplode(event_times).alias("edge", "at_ms"))
        .groupBy("run_id", "at_ms")
        .agg(
            (count_if(is_start & has_duration) - count_if(~is_start)).alias("change"),
            count_if(is_start).alias("started"),
            count_if(is_start & (col("http_status") == HTTP_RATE_LIMITED)).alias(
                "limited"
            ),
        )
    )
    return with_running_aggregates(
        per_timestamp, ["run_id"], ["at_ms"], {"open": sum_of("change")}
    )


def open_sockets_peak(attempts: DataFrame, budget: int = SOCKET_BUDGET) -> DataFrame:
    """Compute each run's peak in-flight requests, busy time and time at or above `budget`."""
    current_open = col("open")
    previous_open = col("open") - col("change")

    def duration_at_or_above(threshold: int) -> Column:
        """Sum the timestamps of downward threshold crossings minus those of upward crossings."""
        crossing_sign = (previous_open >= threshold).cast("int") - (
            current_open >= threshold
        ).cast("int")
        return exact_sum(crossing_sign * col("at_ms")).cast("bigint")

    first_peak = max_by("at_ms", struct(current_open, -col("at_ms")))
    return (
        count_open_requests(attempts)
        .groupBy("run_id")
        .agg(
            F.sum("started").alias("attempts"),
            F.max(current_open).alias("peak_open"),
            when(F.max(current_open) > 0, first_peak).alias("peak_at_ms"),
            duration_at_or_above(1).alias("busy_ms"),
            duration_at_or_above(budget).alias("over_budget_ms"),
        )
    )


def send_outcomes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify provider responses and count failed and rate-limited attempts per run."""
    return send_outcomes(read_table(spark, data_dir, "send_attempts"))


def batch_latency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, duration and latency stats for each polled batch."""
    return batch_latency(*read_tables(spark, data_dir, "topic_mails", "send_attempts"))


def retry_funnel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many queue mails each retry delivers and the mean delay before it."""
    return retry_funnel(*read_tables(spark, data_dir, "queue_mails", "send_attempts"))


def open_sockets_peak_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure peak concurrent provider requests per run."""
    return open_sockets_peak(read_table(spark, data_dir, "send_attempts"))
