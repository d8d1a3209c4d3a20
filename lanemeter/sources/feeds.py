"""Streaming sources (feeds), always read from the earliest record."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lanemeter import files
from lanemeter.config import TOPIC_LANES
from lanemeter.functions.lanes import lane_of, topic_lane
from lanemeter.functions.partitioning import key_hash
from lanemeter.functions.text import piece
from lanemeter.sources.logs import text_to_lines
from lanemeter.sources.tables import SCHEMAS, is_table
from lanemeter.sources.text import with_line_order, with_file_metadata

FILES_PER_BATCH = 1000
KAFKA_SCHEME = "kafka://"
PRODUCED_PREFIX = "produced:"

# The union of the two producer jobs' output schemas.
_PRODUCED_SCHEMA = """
    request_id BIGINT, mail_no BIGINT, topic STRING, mail_key STRING, payload STRING,
    queue_name STRING, sender STRING, recipient STRING, subject STRING, body STRING,
    created_ms BIGINT"""


class Feed(Protocol):
    """A streaming source that is read in bounded micro-batches."""

    def open(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        """Open the stream. `max_records` caps broker batches; files are always read in full."""


@dataclass(frozen=True)
class FileFeed:
    """A source that streams an input table's rows from files as they arrive at a path."""

    path: str
    table: str
    file_format: str = "parquet"
    files_per_batch: int = FILES_PER_BATCH

    def open(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        return (
            spark.readStream.format(self.file_format)
            .schema(SCHEMAS[self.table])
            .options(**file_stream_options(self.files_per_batch))
            .load(_to_stream_path(spark, self.path))
        )


@dataclass(frozen=True)
class ProducedFeed:
    """A source that streams a producer job's output as `topic_mails` or `queue_mails` rows.

    `mail_id` is derived from the part number, request id and mail number, and also serves as the
    offset. Mails are hash-partitioned by key across their lane's `partitions`, as in a broker.
    The publish time is the file's modification time.
    """

    path: str
    table: str
    run_id: int = 0
    partitions: Mapping[str, int] = field(
        default_factory=lambda: {
            name: lane.consumers for name, lane in TOPIC_LANES.items()
        }
    )

    def open(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        options = file_stream_options(FILES_PER_BATCH)
        produced = (
            spark.readStream.schema(_PRODUCED_SCHEMA)
            .options(**options)
            .parquet(self.path)
        )
        part = piece(piece("_metadata.file_path", "/part=", -1), "/", 1)
        mail_id = _mail_id([part, "request_id"], "mail_no")
        by_lane = (
            when(topic_lane("topic") == lane, n) for lane, n in self.partitions.items()
        )
        num_partitions = coalesce(*by_lane, lit(1))
        written_at = col("_metadata.file_modification_time")
        columns = {
            "mail_id": mail_id,
            "run_id": lit(self.run_id),
            "partition_no": (key_hash(col("mail_key")) % num_partitions).cast("int"),
            "offset_no": mail_id,
            "created_at": timestamp_millis("created_ms"),
            "published_at": written_at,
            "enqueued_at": written_at,
        }
        return produced.withColumns(columns).to(StructType.fromDDL(SCHEMAS[self.table]))


@dataclass(frozen=True)
class LogFeed:
    """A source that streams rotated log files, in either format that `read_log` supports."""

    path: str
    run_id: int = 0
    files_per_batch: int = FILES_PER_BATCH

    def open(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        """Open the raw stream. Pass it, or each of its micro-batches, to `lines`."""
        if is_table(self.path):
            return FileFeed(
                self.path, "consumer_log", "parquet", self.files_per_batch
            ).open(spark)
        reader = spark.readStream.options(**file_stream_options(self.files_per_batch))
        return with_file_metadata(reader.text(_to_stream_path(spark, self.path)))

    def lines(self, raw_df: DataFrame) -> DataFrame:
        """Convert raw rows to log lines. Text files have a `line_no` only within a micro-batch."""
        if is_table(self.path):
            return raw_df
        return text_to_lines(with_line_order(raw_df), self.run_id)


@dataclass(frozen=True)
class KafkaFeed:
    """A source that streams Kafka topics as `topic_mails` rows, optionally for only one `lane`.

    Requires Spark's Kafka connector on the classpath.
    """

    servers: str
    topics: Sequence[str]
    run_id: int = 0
    lane: str | None = None

    def open(self, spark: SparkSession, max_records: int | None = None) -> DataFrame:
        records = (
            spark.readStream.format("kafka").options(**self.options(max_records)).load()
        )
        return self.to_mails(records)

    def options(self, max_records: int | None) -> dict[str, str]:
        """Return the Kafka source options."""
        rate_limit = {"maxOffsetsPerTrigger": str(max_records)} if max_records else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(
                t for t in self.topics if self.lane in (None, lane_of(t))
            ),
            "startingOffsets": "earliest",
            **rate_limit,
        }

    def to_mails(self, records: DataFrame) -> DataFrame:
        """Map Kafka records to mails, deriving `mail_id` from the topic, partition and offset."""
        return records.select(
            _mail_id(["topic", "partition"], "offset").alias("mail_id"),
            lit(self.run_id).cast("bigint").alias("run_id"),
            "topic",
            col("partition").alias("partition_no"),
            col("offset").alias("offset_no"),
            col("key").cast("string").alias("mail_key"),
            col("value").cast("string").alias("payload"),
            col("timestamp").alias("published_at"),
        )


def as_feed(source: str | Feed, table: str) -> Feed:
    """Build a feed from a location string, or return an existing feed unchanged.

    The location is a directory of the table's Parquet files, `produced:` followed by a producer
    job's output path, or `kafka://host:port/topic,topic`.
    """
    if not isinstance(source, str):
        return source
    if source.startswith(PRODUCED_PREFIX):
        return ProducedFeed(source.removeprefix(PRODUCED_PREFIX), table)
    if source.startswith(KAFKA_SCHEME):
        servers, _, topics = source.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaFeed(servers, topics.split(","))
    return FileFeed(source, table)


def feeds_by_lane(feed: Feed, lanes: Iterable[str]) -> dict[str, Feed]:
    """Map each lane that `feed` may contain to a feed with at least that lane's records.

    Each Kafka lane gets its own subscription, so one lane's backlog cannot fill the other lanes'
    micro-batches.
    """
    if not isinstance(feed, KafkaFeed):
        return dict.fromkeys(lanes, feed)
    return {
        lane: replace(feed, lane=lane)
        for lane in lanes
        if lane in map(lane_of, feed.topics)
    }


def as_log_feed(source: str | LogFeed) -> LogFeed:
    """Build a log feed from a path, or return an existing feed unchanged."""
    return LogFeed(source) if isinstance(source, str) else source


def file_stream_options(files_per_batch: int) -> dict[str, object]:
    """Return the options for streaming files recursively from a directory.

    `maxFileAge` is raised because by default Spark skips files that arrive a week late.
    """
    return {
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
    }


def _mail_id(group_keys: Sequence[Column | str], sequence_col: str) -> Column:
    """Build consecutive ids per group by adding `sequence_col` to a 62-bit hash of `group_keys`."""
    return shiftrightunsigned(xxhash64(*group_keys), 2) + col(sequence_col)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since file streams need a directory or glob."""
    return re.sub(r"([^/]+)$", r"{\1}", path) if files.is_file(spark, path) else path
