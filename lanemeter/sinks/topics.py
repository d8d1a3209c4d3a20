"""Sinks for produced mails: one directory per topic or queue, or Kafka."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, sha2, url_encode, when

from lanemeter.operators.joins import semi_join_with_pushdown
from lanemeter.sinks.tables import Table

_LONGEST_FOLDER_NAME = 80


def publish_to_folders(
    mails: DataFrame, path: str, dest_col: str, batch: int | None
) -> DataFrame:
    """Write the mails partitioned by `dest_col` and return the stored rows.

    Not every string is a valid directory name, so values are URL-encoded, or hashed if too long.
    The original column is kept in the data files.
    """
    encoded = url_encode(dest_col)
    folder = when(length(encoded) <= _LONGEST_FOLDER_NAME, encoded).otherwise(
        sha2(dest_col, 256)
    )
    routed = mails.withColumn("destination", folder)
    return (
        Table.like(routed, path, ["destination"])
        .append(routed, batch)
        .drop("destination")
    )


def publish_new_mails(mails: DataFrame, path: str, dest_col: str) -> DataFrame:
    """Publish stored mails with `publish_to_folders`, skipping any `mail_id` already published."""
    published = Table(mails.sparkSession, path, "mail_id BIGINT")
    if published.numbers():
        existing_ids = semi_join_with_pushdown(
            published.read(), mails.select("mail_id")
        )
        mails = mails.join(existing_ids, "mail_id", "left_anti")
    return publish_to_folders(mails, path, dest_col, batch=None)


def to_kafka_records(mails: DataFrame) -> DataFrame:
    """Map topic mails to the columns expected by Spark's Kafka sink."""
    return mails.select(
        "topic", col("mail_key").alias("key"), col("payload").alias("value")
    )


def publish_to_kafka(mails: DataFrame, bootstrap_servers: str) -> None:
    """Send each mail to its topic with at-least-once delivery. Requires Spark's Kafka connector."""
    writer = to_kafka_records(mails).write.format("kafka").mode("append")
    writer.option("kafka.bootstrap.servers", bootstrap_servers).save()
