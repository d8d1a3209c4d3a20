"""Read deliveries from the log tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanemeter.parsing import consumer_log, queue_log
from lanemeter.sources.tables import read_table


def read_topic_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries logged by the topic consumers."""
    return consumer_log.deliveries(read_table(spark, data_dir, "consumer_log"))


def read_queue_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries logged by the queue workers."""
    return queue_log.deliveries(read_table(spark, data_dir, "queue_log"))
