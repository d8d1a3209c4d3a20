"""Publish the requested test workloads."""

from pyspark.sql import DataFrame, SparkSession

from lanemeter.plans.mails.workload import generate_queue_load, generate_topic_load
from lanemeter.session import new_scratch_path
from lanemeter.sinks.topics import publish_to_folders, publish_to_kafka
from lanemeter.sources.feeds import KAFKA_SCHEME
from lanemeter.sources.tables import read_with_schema, table_path


def topic_producer_job(
    spark: SparkSession, requests: str, destination: str, batch: int | None = None
) -> DataFrame:
    """Generate the requested topic mails and publish them to their topics as keyed JSON records.

    `destination` is either a directory, with one subdirectory per topic, or `kafka://host:port`.
    Directory writes are idempotent per `batch` number; without one, every run publishes again.
    """
    mails = generate_topic_load(read_with_schema(spark, requests, "publish_requests"))
    if destination.startswith(KAFKA_SCHEME):
        publish_to_kafka(mails, destination.removeprefix(KAFKA_SCHEME))
        return mails
    return publish_to_folders(mails, destination, "topic", batch)


def queue_producer_job(
    spark: SparkSession, requests: str, destination: str, batch: int | None = None
) -> DataFrame:
    """Enqueue the requested queue mails as typed records, in one subdirectory per queue.

    Writes are idempotent per `batch` number; without one, every run enqueues the workload again.
    """
    mails = generate_queue_load(read_with_schema(spark, requests, "publish_requests"))
    return publish_to_folders(mails, destination, "queue_name", batch)


def topic_producer_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requested test workloads to their topics as keyed JSON mails."""
    requests = table_path(data_dir, "publish_requests")
    return topic_producer_job(spark, requests, new_scratch_path(spark, "topics"))


def queue_producer_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the requested test workloads as typed mail records."""
    requests = table_path(data_dir, "publish_requests")
    return queue_producer_job(spark, requests, new_scratch_path(spark, "queues"))
