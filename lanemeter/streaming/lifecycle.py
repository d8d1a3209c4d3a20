"""Write a topic lane's delivery log, including consumer startup and shutdown messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    posexplode,
    struct,
    unix_millis,
    when,
)

from lanemeter.config import TopicLane
from lanemeter.functions import log_format
from lanemeter.functions.text import fill, first_match
from lanemeter.session import new_scratch_path
from lanemeter.sinks.logs import append_log
from lanemeter.sinks.tables import PartStore
from lanemeter.sinks.upserts import UpsertTable
from lanemeter.streaming.steps import get_batch_step

_CONSUMER_KEYS = ["run_id", "topic", "consumer_no"]
_STARTED_SCHEMA = "run_id BIGINT, topic STRING, consumer_no INT"
_POLLER_MESSAGE_PATTERN = (
    rf"^\S+ \S+ {log_format.INFO} {log_format.POLLER_LOGGER} - (.*)"
)


class LaneLifecycleLog:
    """Log writer for one lane, from job launch to shutdown.

    Runs are only discovered through their mails, so a consumer's startup is logged with the first
    batch it could take part in. Startups are logged for the lane's configured consumers on each of
    `topics`, and for any other consumer the provider reports.
    """

    def __init__(
        self, spark: SparkSession, path: str, lane: TopicLane, topics: Sequence[str]
    ):
        self._log = PartStore(spark, path)
        self._lane = lane
        self._topics = list(topics)
        self._started = UpsertTable(
            spark, new_scratch_path(spark, "started"), _STARTED_SCHEMA, _CONSUMER_KEYS
        )

    def append(self, sends: DataFrame, lines: DataFrame, batch_id: int) -> None:
        """Append the `lines` for a batch's `sends`, preceded by any missing startup messages."""
        if not self._log.has(get_batch_step(batch_id)):
            batch_consumers = sends.select(*_CONSUMER_KEYS).distinct()
            reported_consumer = when(
                col("run_id").isNotNull(), struct("topic", "consumer_no")
            )
            new_consumers = self._started.upsert(
                self._unstarted(self._standing(batch_consumers, reported_consumer))
            )
            # Output files preserve the union's order, which is the order in which the log is read.
            log_lines = _format_log_lines(
                new_consumers, start_message(self._lane)
            ).union(lines)
            append_log(
                log_lines, self._log.path, get_batch_step(batch_id), tag_runs=True
            )

    def runs(self) -> DataFrame:
        """Return the run IDs logged since this launch."""
        return self._started.read().select("run_id")

    def close(self, runs: DataFrame) -> None:
        """Log the shutdown of `runs`, after the startup of consumers that never received a mail."""
        runs = runs.distinct()
        startups = self._unstarted(self._standing(runs)).select(
            "run_id", lit(-1).alias("place"), start_message(self._lane).alias("message")
        )
        shutdown_messages = posexplode(lit(list(log_format.CONSUMER_STOPPED)))
        shutdowns = runs.select("run_id", shutdown_messages)
        sorted_messages = (
            startups.union(shutdowns)
            .repartition("run_id")
            .sortWithinPartitions("place")
        )
        append_log(
            _format_log_lines(sorted_messages, col("message")),
            self._log.path,
            tag_runs=True,
        )

    def _standing(self, runs: DataFrame, *extra_consumers: Column) -> DataFrame:
        """Expand each row of `runs` into the lane's configured consumers plus `extra_consumers`."""
        lane_consumers = (
            struct(lit(topic).alias("topic"), lit(consumer_no).alias("consumer_no"))
            for topic in self._topics
            for consumer_no in range(self._lane.consumers)
        )
        consumers = array(*lane_consumers, *extra_consumers).cast(
            "array<struct<topic string, consumer_no int>>"
        )
        return runs.select("run_id", inline(consumers)).dropna(
            subset=["topic", "consumer_no"]
        )

    def _unstarted(self, consumers: DataFrame) -> DataFrame:
        return consumers.distinct().join(
            self._started.read(), _CONSUMER_KEYS, "left_anti"
        )


def start_message(lane: TopicLane) -> Column:
    """Build a consumer's startup message from the `consumer_no` and `topic` columns."""
    settings = lit(lane.batch), lit(lane.wait_ms)
    return fill(log_format.CONSUMER_STARTED, "consumer_no", "topic", *settings)


def lifecycle_messages(lines: DataFrame) -> DataFrame:
    """Extract the distinct startup and shutdown messages per `run_id` from a consumer job's log."""
    poller_lines = lines.filter(col("line_text").contains(log_format.POLLER_LOGGER))
    message = first_match("line_text", _POLLER_MESSAGE_PATTERN, 1).alias("message")
    return poller_lines.select("run_id", message).dropna().distinct()


def _format_log_lines(df: DataFrame, message: Column) -> DataFrame:
    now_ms = unix_millis(current_timestamp())
    line = log_format.consumer_line(
        now_ms, log_format.INFO, log_format.POLLER_LOGGER, message
    )
    return df.select("run_id", line.alias("line_text"))
