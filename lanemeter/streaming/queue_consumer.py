"""Queue consumers that retry each mail until it is delivered and log every attempt."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    unix_millis,
    when,
)

from lanemeter.config import QUEUE_LANES, QueueLane
from lanemeter.functions import log_format
from lanemeter.functions.sending import (
    DELIVERED,
    delivery_latency,
    is_delivered,
    queue_form_body,
)
from lanemeter.operators.frames import union_all
from lanemeter.parsing.mails import decode_queue_mails
from lanemeter.session import checkpointed, new_scratch_path
from lanemeter.sinks.logs import append_log
from lanemeter.sinks.tables import Table
from lanemeter.sinks.upserts import UpsertTable
from lanemeter.sources.feeds import Feed, as_feed
from lanemeter.sources.tables import table_path
from lanemeter.streaming.provider import (
    RESPONSE_COLUMNS,
    ANSWER_SCHEMA,
    Provider,
    as_provider,
)
from lanemeter.streaming.runner import StreamingJob
from lanemeter.streaming.state import computed_once, deduplicate_stream
from lanemeter.streaming.steps import get_batch_step, is_batch_step

RETRYING, WAITING = "retrying", "waiting"

_MAIL_SCHEMA = """
    mail_id BIGINT, run_id BIGINT, queue_name STRING, sender STRING, recipient STRING,
    subject STRING, created_ms BIGINT, attempts_used BIGINT, last_attempt_no BIGINT"""


class _LaneConsumer:
    """Consumer for one lane. Each step processes a batch of new mails or retries the backlog.

    A step persists its sends first and derives the backlog and the log from them, so an interrupted
    step can be completed without resending any mail.
    """

    def __init__(
        self,
        spark: SparkSession,
        provider: Provider,
        output: str,
        lane: str,
        concurrency: str,
    ):
        self._spark = spark
        self._provider = provider
        self._setting = log_format.QUEUE_STARTED.format(lane.capitalize(), concurrency)
        self._log = f"{output}/log/{lane}"
        self._sends = Table(
            spark, f"{output}/sends/{lane}", f"{_MAIL_SCHEMA}, {ANSWER_SCHEMA}"
        )
        self._backlog = UpsertTable(
            spark,
            f"{output}/backlog/{lane}",
            f"{_MAIL_SCHEMA}, status STRING",
            ["mail_id"],
        )
        self._last_step = max(self._sends.numbers(), default=-1)
        self._is_complete = self._last_step < 0
        self._one_step_at_a_time = threading.Lock()

    def launch(self) -> None:
        line = self._setting_line(unix_millis(current_timestamp()))
        append_log(
            self._spark.range(1, numPartitions=1).select(line), f"{self._log}/launches"
        )
        if self._last_step >= 0:
            self.retry()

    def take_in(self, new_mails: DataFrame, batch_id: int) -> None:
        with self._next_step():
            if get_batch_step(batch_id) > self._last_step:
                responses = self._send(new_mails.withColumn("attempts_used", lit(0)))
                self._store(responses, get_batch_step(batch_id))

    def retry(self) -> None:
        """Retry the backlog. Only mails that receive a response are written."""
        with self._next_step():
            responses = checkpointed(
                self._send(self._backlog.read()).dropna(subset="attempt_no")
            )
            if not responses.isEmpty():
                self._store(responses, self._last_step + 1)

    def current(self) -> DataFrame:
        delivered = _aggregate_mail_status(self._sends.read()).filter(
            col("status") == DELIVERED
        )
        return union_all([delivered, self._backlog.read()])

    def _send(self, mails: DataFrame) -> DataFrame:
        return self._provider.send_until_delivered(
            mails.withColumn("form_body", queue_form_body())
        )

    @contextmanager
    def _next_step(self) -> Iterator[None]:
        """Run a step under the lock, completing the previous step first."""
        with self._one_step_at_a_time:
            self._complete_last_step()
            yield
            self._complete_last_step()

    def _store(self, responses: DataFrame, step: int) -> None:
        self._sends.append(responses, step)
        self._last_step, self._is_complete = step, False

    def _complete_last_step(self) -> None:
        if self._is_complete:
            return
        step = self._last_step
        sends = self._sends.read([self._last_step])
        undelivered = _aggregate_mail_status(sends).filter(col("status") != DELIVERED)
        delivered_on_retry = (
            None if is_batch_step(step) else sends.filter(is_delivered())
        )
        self._backlog.upsert(undelivered, step, remove=delivered_on_retry)
        append_log(self._log_lines(sends), f"{self._log}/sends", step, tag_runs=True)
        self._is_complete = True

    def _log_lines(self, sends: DataFrame) -> DataFrame:
        """Build the attempt log lines, plus the concurrency line that each run's report needs."""
        attempts = sends.filter(col("attempt_no").isNotNull())
        setting_lines = attempts.groupBy("run_id").agg(
            self._setting_line(F.min("finished_ms"))
        )
        attempt_lines = attempts.withColumn(
            "kind", explode(log_format.queue_attempt_kinds())
        ).select("run_id", log_format.queue_attempt_line().alias("line_text"))
        return setting_lines.unionByName(attempt_lines)

    def _setting_line(self, epoch_ms: Column) -> Column:
        line = log_format.queue_line(epoch_ms, log_format.INFO, lit(self._setting))
        return line.alias("line_text")


def queue_consumer_job(
    spark: SparkSession,
    records: str | Feed,
    provider: str | Provider,
    output: str,
    follow: bool = False,
    lanes: Mapping[str, QueueLane] = QUEUE_LANES,
    retry_ms: int = 30_000,
) -> StreamingJob:
    """Consume the queues with one consumer and one checkpoint per lane.

    `lanes` maps each lane to its queue and concurrency, written on the command line as
    `high=high-priority-mails/5-10`.

    Mails that are still `retrying`, or `waiting` for a first response, stay in `backlog/<lane>`.
    The backlog is retried on every start and, with `follow`, every `retry_ms`. `sends/<lane>`
    holds every attempt and `log/<lane>` the delivery log. The result has one row per mail.
    """
    feed = as_feed(records, "queue_mails")
    mail_provider = as_provider(provider)
    consumers = {
        lane: _LaneConsumer(spark, mail_provider, output, lane, settings.concurrency)
        for lane, settings in lanes.items()
    }

    def read_result() -> DataFrame:
        mail_columns = (
            "mail_id",
            "run_id",
            "queue_name",
            "sender",
            "recipient",
            "subject",
        )
        mails = union_all(consumer.current() for consumer in consumers.values())
        return mails.select(*mail_columns, "status", "attempts_used", "lag_ms")

    for consumer in consumers.values():
        consumer.launch()
    job = StreamingJob(spark, output, follow, read_result)
    for lane, consumer in consumers.items():
        queued_mails = feed.open(spark).filter(
            col("queue_name") == lanes[lane].queue_name
        )
        # Queue consumers send a fixed text, so drop the mail body to avoid shuffling it.
        mails = deduplicate_stream(queued_mails.drop("body"), ["mail_id"])
        job.for_each_batch(
            lane, decode_queue_mails(mails), computed_once(consumer.take_in)
        )
        if follow:
            job.every(f"{lane}-retries", retry_ms, consumer.retry)
    return job


def _aggregate_mail_status(sends: DataFrame) -> DataFrame:
    attempts_used = col("attempts_used") + col("new_attempts")
    status = (
        when(col("got_through"), DELIVERED)
        .when(attempts_used > 0, RETRYING)
        .otherwise(WAITING)
    )
    last_attempt_no = coalesce("newest_no", "last_attempt_no")
    return (
        sends.groupBy(*sends.drop(*RESPONSE_COLUMNS).columns)
        .agg(
            count("attempt_no").alias("new_attempts"),
            F.max("attempt_no").alias("newest_no"),
            bool_or(is_delivered()).alias("got_through"),
            F.max(delivery_latency()).alias("lag_ms"),
        )
        .withColumns(
            {
                "status": status,
                "attempts_used": attempts_used,
                "last_attempt_no": last_attempt_no,
            }
        )
    )


def queue_consumer_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the two mail queues, retrying each mail until it is delivered."""
    inputs = (table_path(data_dir, table) for table in ("queue_mails", "send_attempts"))
    return queue_consumer_job(
        spark, *inputs, new_scratch_path(spark, "queue-consumer")
    ).wait()
