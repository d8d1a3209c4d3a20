"""Topic consumers that validate each mail, send it once, and log the outcome."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    unix_millis,
    when,
    xxhash64,
)

from lanemeter.config import TOPIC_LANES, TopicLane
from lanemeter.functions import log_format
from lanemeter.functions.lanes import (
    DESTINATION_SUFFIX,
    LANES,
    PRIORITY_LANES,
    is_in_lane,
    lane_of,
)
from lanemeter.functions.numbers import integer_divide
from lanemeter.functions.sending import (
    FAILED,
    NETWORK_ERROR,
    delivery_latency,
    is_delivered,
    topic_form_body,
)
from lanemeter.operators.frames import union_all
from lanemeter.parsing.payloads import decode_payloads, is_valid
from lanemeter.plans.mails.partitions import PARTITION_KEYS
from lanemeter.plans.mails.requests import DEAD_LETTER_COLUMNS
from lanemeter.session import new_scratch_path
from lanemeter.sinks.tables import Table
from lanemeter.sources.feeds import Feed, as_feed, feeds_by_lane
from lanemeter.sources.logs import read_log
from lanemeter.sources.tables import table_path
from lanemeter.streaming.lifecycle import (
    LaneLifecycleLog,
    lifecycle_messages,
    start_message,
)
from lanemeter.streaming.provider import (
    RESPONSE_COLUMNS,
    ANSWER_SCHEMA,
    Provider,
    as_provider,
)
from lanemeter.streaming.runner import StreamingJob
from lanemeter.streaming.state import computed_once, deduplicate_stream

DEAD_LETTER = "dead_letter"
UNANSWERED = "unanswered"
PRIORITY_TOPICS = tuple(lane + DESTINATION_SUFFIX for lane in PRIORITY_LANES)
_POLLS_PER_BLOCK = 256

_SENDS_SCHEMA = f"""
    mail_id BIGINT, run_id BIGINT, topic STRING, lane STRING, partition_no INT, offset_no BIGINT,
    published_at TIMESTAMP, reason STRING, payload STRING, recipient STRING, created_ms BIGINT,
    form_body STRING, {ANSWER_SCHEMA}"""


def topic_consumer_job(
    spark: SparkSession,
    records: str | Feed,
    provider: str | Provider,
    output: str,
    follow: bool = False,
    lanes: Mapping[str, TopicLane] = TOPIC_LANES,
    topics: Sequence[str] = (),
) -> StreamingJob:
    """Consume topics with one query per lane, each with its own batch size, wait and checkpoint.

    `lanes` maps each lane to consume to its consumer count, batch size per consumer and poll wait,
    e.g. `high=6/50/5 low=1/200/10000` on the command line. Mails are passed to the provider in
    polls of that batch size, and a lane waits only when it has no backlog. If `topics` is given,
    only those topics are consumed.

    Failed sends are recorded but not retried. `sends/<lane>` is partitioned by outcome: dead
    letters retain their payload and reason, and undelivered mails their request body. The delivery
    log is written to `log/<lane>` and includes consumer startup lines, plus shutdown lines after a
    graceful stop. The result has one row per mail.
    """
    sender = as_provider(provider)
    feeds = feeds_by_lane(as_feed(records, "topic_mails"), lanes)

    def create_lane_log(lane: str) -> LaneLifecycleLog:
        lane_topics = [
            topic for topic in topics or PRIORITY_TOPICS if lane_of(topic) == lane
        ]
        return LaneLifecycleLog(spark, f"{output}/log/{lane}", lanes[lane], lane_topics)

    logs = {lane: create_lane_log(lane) for lane in feeds}

    def process_batch(lane: str, batch: DataFrame, batch_id: int) -> None:
        # Build the log from the stored sends so that a replayed batch does not resend mails.
        sends = _send(batch, sender, lanes[lane].batch)
        stored_sends = _sends(spark, output, lane).append(sends, batch_id)
        logs[lane].append(stored_sends, _log_lines(stored_sends), batch_id)

    def close_logs() -> None:
        runs = union_all(log.runs() for log in logs.values())
        with ThreadPoolExecutor() as pool:
            list(pool.map(lambda log: log.close(runs), logs.values()))

    def read_outcomes() -> DataFrame:
        return _read_all_sends(spark, output).select(
            "mail_id",
            "run_id",
            "lane",
            "outcome",
            "consumer_no",
            "http_status",
            delivery_latency().alias("latency_ms"),
        )

    job = StreamingJob(
        spark, output, follow, read_outcomes, on_graceful_stop=close_logs
    )
    topic_filter = col("topic").isin(*topics) if topics else lit(True)
    for lane, feed in feeds.items():
        stream = feed.open(spark, lanes[lane].records_per_batch)
        mails = deduplicate_stream(
            stream.filter(is_in_lane("topic", lane) & topic_filter), ["mail_id"]
        )
        handler = computed_once(partial(process_batch, lane))
        job.for_each_batch(lane, _build_requests(mails), handler, lanes[lane].wait_ms)
    return job


def read_quarantined_mails(spark: SparkSession, output: str) -> DataFrame:
    """Return a consumer job's invalid mails, each with its offset, rejection reason and payload."""
    rejected = _read_all_sends(spark, output).filter(col("outcome") == DEAD_LETTER)
    return rejected.select("mail_id", *DEAD_LETTER_COLUMNS)


def read_failed_sends(spark: SparkSession, output: str) -> DataFrame:
    """Return a consumer job's failed sends, each with its request body and response."""
    failed = _read_all_sends(spark, output).filter(
        col("outcome").isin(FAILED, NETWORK_ERROR)
    )
    return failed.select("mail_id", "run_id", "topic", "form_body", *RESPONSE_COLUMNS)


def _sends(spark: SparkSession, output: str, lane: str) -> Table:
    return Table(spark, f"{output}/sends/{lane}", _SENDS_SCHEMA, ["outcome"])


def _read_all_sends(spark: SparkSession, output: str) -> DataFrame:
    return union_all(_sends(spark, output, lane).read() for lane in LANES)


def _build_requests(mails: DataFrame) -> DataFrame:
    """Build the request body for valid mails and keep the raw payload for invalid ones."""
    content_columns = {
        "form_body": when(is_valid(), topic_form_body()),
        "payload": when(~is_valid(), col("payload")),
    }
    decoded = decode_payloads(mails)
    return decoded.withColumns(content_columns).drop(
        "mail_key", "subject", "body", "time_defaulted"
    )


def _split_into_polls(mails: DataFrame, poll_size: int) -> DataFrame:
    """Assign poll IDs per topic partition, bucketing by offset to spread it across tasks."""
    block_keys = [
        *PARTITION_KEYS,
        integer_divide("offset_no", poll_size * _POLLS_PER_BLOCK),
    ]
    index = (
        row_number().over(
            Window.partitionBy(*block_keys).orderBy("offset_no", "mail_id")
        )
        - 1
    )
    return mails.withColumn(
        "poll_id", xxhash64(*block_keys, integer_divide(index, poll_size))
    )


def _send(requests: DataFrame, provider: Provider, poll_size: int) -> DataFrame:
    sent = (
        provider.send_once(_split_into_polls(requests, poll_size).filter(is_valid()))
        .fillna({"outcome": UNANSWERED})
        .withColumn("form_body", when(~is_delivered(), col("form_body")))
    )
    return union_all(
        [sent, requests.filter(~is_valid()).withColumn("outcome", lit(DEAD_LETTER))]
    )


def _log_lines(sends: DataFrame) -> DataFrame:
    bad_payload_line = log_format.consumer_line(
        unix_millis("published_at"),
        log_format.ERROR,
        log_format.POLLER_LOGGER,
        lit(log_format.CONSUMER_BAD_PAYLOAD),
    )
    line = when(is_valid(), log_format.topic_attempt_line()).otherwise(bad_payload_line)
    return sends.filter(col("outcome") != UNANSWERED).select(
        "run_id", line.alias("line_text")
    )


def topic_consumer_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topics by lane: validate each mail, send it once and log the outcome."""
    inputs = (table_path(data_dir, table) for table in ("topic_mails", "send_attempts"))
    return topic_consumer_job(
        spark, *inputs, new_scratch_path(spark, "topic-consumer")
    ).wait()


def consumer_lifecycle_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priority consumers' startup and shutdown log messages with delivery counts."""
    inputs = (table_path(data_dir, table) for table in ("topic_mails", "send_attempts"))
    output = new_scratch_path(spark, "lifecycle")
    lanes = {n: TOPIC_LANES[n] for n in PRIORITY_LANES}
    topic_consumer_job(
        spark, *inputs, output, lanes=lanes, topics=PRIORITY_TOPICS
    ).wait()

    startup = coalesce(
        *(when(col("lane") == n, start_message(s)) for n, s in lanes.items())
    )
    expected_messages = array(startup, *map(lit, log_format.CONSUMER_STOPPED))
    delivery_counts = (
        _read_all_sends(spark, output)
        .filter(is_delivered())
        .select("run_id", explode(expected_messages).alias("message"))
        .groupBy("run_id", "message")
        .agg(count("*").alias("delivered"))
    )
    messages = lifecycle_messages(read_log(spark, f"{output}/log", numbered=False))
    return messages.join(delivery_counts, ["run_id", "message"], "left").fillna(
        {"delivered": 0}
    )
