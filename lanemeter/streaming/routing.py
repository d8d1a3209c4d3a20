"""Write streaming mail records to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, unix_millis

from lanemeter.functions.lanes import LANES, is_in_lane
from lanemeter.operators.frames import union_all
from lanemeter.parsing.transports import union_transports
from lanemeter.plans.mails.partitions import PARTITION_KEYS
from lanemeter.session import new_scratch_path
from lanemeter.sinks.tables import Table
from lanemeter.sources.feeds import Feed, as_feed
from lanemeter.sources.tables import SCHEMAS, table_path
from lanemeter.streaming.runner import StreamingJob
from lanemeter.streaming.state import deduplicate_stream


def lane_routing_job(
    spark: SparkSession,
    topic_records: str | Feed,
    queue_records: str | Feed,
    output: str,
    follow: bool = False,
) -> StreamingJob:
    """Route full records from both transports to `lanes/<lane>`, one independent query per lane.

    The result has the mail count for each transport, run and lane.
    """
    topic_mails = as_feed(topic_records, "topic_mails").open(spark)
    queue_mails = as_feed(queue_records, "queue_mails").open(spark)

    def build_lane_stream(lane: str) -> DataFrame:
        mails = union_transports(
            topic_mails.filter(is_in_lane("topic", lane)),
            queue_mails.filter(is_in_lane("queue_name", lane)),
        ).withColumn("arrived_at", coalesce("published_at", "enqueued_at"))
        deduplicated_mails = deduplicate_stream(mails, ["transport", "mail_id"])
        return deduplicated_mails.withColumn("lane", lit(lane))

    streams = {lane: build_lane_stream(lane) for lane in LANES}

    def read_lane(lane: str) -> DataFrame:
        return spark.read.schema(streams[lane].schema).parquet(f"{output}/lanes/{lane}")

    def summarize_lanes() -> DataFrame:
        return (
            union_all(map(read_lane, LANES))
            .groupBy("transport", "run_id", "lane")
            .agg(
                count("*").alias("mails"),
                unix_millis(F.min("arrived_at")).alias("first_ms"),
                unix_millis(F.max("arrived_at")).alias("last_ms"),
            )
        )

    job = StreamingJob(spark, output, follow, summarize_lanes)
    for lane, stream in streams.items():
        job.to_parquet(lane, stream, f"{output}/lanes/{lane}")
    return job


def record_store_job(
    spark: SparkSession,
    records: str | Feed,
    output: str,
    follow: bool = False,
    *,
    on_stored: Callable[[int], None] | None = None,
) -> StreamingJob:
    """Write each topic mail to the `records` table exactly once, across failures and restarts.

    `on_stored` is called with the batch ID after the batch is written and before it is committed to
    the checkpoint. If it raises, the job fails and replays that batch on restart. The result has
    the row count and offset range of each partition.
    """
    table = Table(spark, f"{output}/records", SCHEMAS["topic_mails"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)
        if on_stored:
            on_stored(batch_id)

    def summarize_partitions() -> DataFrame:
        return (
            table.read()
            .groupBy(*PARTITION_KEYS)
            .agg(
                count("*").alias("stored_rows"),
                F.min("offset_no").alias("first_offset"),
                (F.max("offset_no") + 1).alias("next_offset"),
            )
        )

    stream = as_feed(records, "topic_mails").open(spark)
    mails = deduplicate_stream(stream, ["mail_id"])
    job = StreamingJob(spark, output, follow, summarize_partitions)
    return job.for_each_batch("records", mails, write_batch)


def stream_lane_routing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route mails from both transports into separate priority lanes as they arrive."""
    inputs = (table_path(data_dir, table) for table in ("topic_mails", "queue_mails"))
    return lane_routing_job(
        spark, *inputs, new_scratch_path(spark, "lane-routing")
    ).wait()
