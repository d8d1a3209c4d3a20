"""Bottleneck analysis: delivery latency breakdown and poll batch utilization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from lanemeter.functions.lanes import topic_lane
from lanemeter.functions.numbers import exact_sum, ratio
from lanemeter.functions.sending import is_delivered
from lanemeter.parsing.mails import (
    decode_attempts,
    decode_queue_mails,
    deduplicate_mails,
)
from lanemeter.parsing.payloads import decode_payloads, is_valid
from lanemeter.parsing.transports import union_transports
from lanemeter.plans.mails.attempts import batch_latency
from lanemeter.plans.tuning.sheet import SCENARIO_KEYS
from lanemeter.sources.tables import read_tables


def latency_breakdown(
    topic_records: DataFrame, queue_records: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Split mean time to first delivery into three additive components, per run and lane.

    `waiting_ms` is the time until the first attempt starts; adding consumers reduces it.
    `retrying_ms` runs from then until the successful attempt starts; smaller batches reduce it.
    `sending_ms` is the duration of the successful attempt, which depends on the provider.
    """
    mails = union_transports(
        decode_payloads(topic_records).filter(is_valid()),
        decode_queue_mails(queue_records).withColumn("lane", topic_lane("queue_name")),
    )
    delivered_attempt_no = when(is_delivered(), col("attempt_no"))
    delivery_times = (
        decode_attempts(attempts)
        .groupBy("mail_id")
        .agg(
            min_by("started_ms", "attempt_no").alias("first_try_ms"),
            min_by("started_ms", delivered_attempt_no).alias("last_try_ms"),
            min_by("finished_ms", delivered_attempt_no).alias("delivered_ms"),
        )
        .filter(col("delivered_ms").isNotNull())
    )

    def mean_duration(start_col: str, end_col: str) -> Column:
        return ratio(exact_sum(col(end_col) - col(start_col)), count("*"))

    lane_keys = ["transport", "run_id", "lane"]
    return (
        deduplicate_mails(mails, *lane_keys, "created_ms")
        .join(delivery_times, "mail_id")
        .groupBy(*lane_keys)
        .agg(
            count("*").alias("mails"),
            mean_duration("created_ms", "first_try_ms").alias("waiting_ms"),
            mean_duration("first_try_ms", "last_try_ms").alias("retrying_ms"),
            mean_duration("last_try_ms", "delivered_ms").alias("sending_ms"),
            mean_duration("created_ms", "delivered_ms").alias("total_ms"),
        )
    )


def poll_utilization(
    records: DataFrame, attempts: DataFrame, runs: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Compare poll sizes with the scenario's batch size, per topic run and lane.

    Nearly empty polls mean the lane is polled too often; full polls mean the batch size is the
    bottleneck. `batch_size`, `fill` and `full_polls` are null when no scenario matches.

    Polls are inferred from provider requests. Invalid payloads produce no request, so a full poll
    containing one is not counted as full.
    """
    polls_by_size = (
        batch_latency(records, attempts)
        .groupBy("run_id", topic_lane("topic").alias("lane"), "requests")
        .agg(count("*").alias("polls"))
    )
    configured_sizes = runs.join(scenarios, list(SCENARIO_KEYS)).select(
        "run_id", "lane", "batch_size"
    )
    polls = col("polls")
    requests = col("requests")
    mean_size = ratio(F.sum(polls * requests), F.sum(polls))
    return (
        polls_by_size.join(configured_sizes, ["run_id", "lane"], "left")
        .groupBy("run_id", "lane", "batch_size")
        .agg(
            F.sum(polls).alias("polls"),
            F.sum(polls * (requests >= col("batch_size")).cast("int")).alias(
                "full_polls"
            ),
            mean_size.alias("avg_requests"),
            F.max(requests).alias("max_requests"),
            ratio(mean_size, "batch_size").alias("fill"),
        )
    )


def latency_breakdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lane's latency into waiting, retrying and sending."""
    tables = ("topic_mails", "queue_mails", "send_attempts")
    return latency_breakdown(*read_tables(spark, data_dir, *tables))


def poll_fill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report poll batch utilization for each topic lane."""
    tables = ("topic_mails", "send_attempts", "test_runs", "scenarios")
    return poll_utilization(*read_tables(spark, data_dir, *tables))
