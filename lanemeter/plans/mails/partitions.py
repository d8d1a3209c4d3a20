"""Distribution of topic mails across partitions and consumer poll batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from lanemeter.config import TOPIC_LANES, TopicLane
from lanemeter.functions.lanes import PRIORITY_LANES, topic_lane
from lanemeter.functions.numbers import integer_divide
from lanemeter.functions.partitioning import key_hash
from lanemeter.operators.running import row_count, with_running_aggregates
from lanemeter.parsing.mails import deduplicate_mails
from lanemeter.parsing.payloads import decode_payloads, is_valid
from lanemeter.sources.tables import read_table

PARTITION_KEYS = ("run_id", "topic", "partition_no")


def poll_batches(
    records: DataFrame, lanes: Mapping[str, TopicLane] = TOPIC_LANES
) -> DataFrame:
    """Split each priority partition by its lane's batch size and compute the commit offsets."""
    decoded = decode_payloads(records.filter(topic_lane("topic").isin(*PRIORITY_LANES)))
    mails = deduplicate_mails(
        decoded, *PARTITION_KEYS, "offset_no", is_valid().alias("valid")
    )
    numbered = with_running_aggregates(
        mails,
        PARTITION_KEYS,
        ["offset_no", "mail_id"],
        {"ahead": row_count()},
        exclusive=True,
    )
    batch_size = coalesce(
        *(
            when(topic_lane("topic") == lane, lanes[lane].batch)
            for lane in PRIORITY_LANES
        )
    )
    return numbered.groupBy(
        *PARTITION_KEYS, integer_divide("ahead", batch_size).alias("batch_no")
    ).agg(
        count("*").alias("mails"),
        count_if("valid").alias("valid_mails"),
        F.min("offset_no").alias("first_offset"),
        (F.max("offset_no") + 1).alias("commit_offset"),
    )


def partition_load_observed(records: DataFrame) -> DataFrame:
    """Count mails, distinct keys and bytes per partition. A skew of 1 is the topic's mean load."""
    payload_size = zeroifnull(octet_length("payload")).alias("bytes")
    topic_window = Window.partitionBy("run_id", "topic")
    return (
        deduplicate_mails(records, *PARTITION_KEYS, "mail_key", payload_size)
        .groupBy(*PARTITION_KEYS)
        .agg(
            count("*").alias("mails"),
            count_distinct("mail_key").alias("distinct_keys"),
            F.sum("bytes").alias("payload_bytes"),
        )
        .withColumns(
            {
                "share": col("mails") / F.sum("mails").over(topic_window),
                "skew": col("mails") / avg("mails").over(topic_window),
            }
        )
    )


def partition_load_predicted(
    records: DataFrame, partition_counts: Sequence[int] = (4, 6, 8)
) -> DataFrame:
    """Predict keyed mail distribution per topic and partition count, including empty partitions."""
    group_keys = ["topic", "partition_count"]
    # Keys repeat across test loads, so aggregate first to hash each key only once per topic.
    key_counts = (
        deduplicate_mails(
            records.filter(col("mail_key").isNotNull()), "topic", "mail_key"
        )
        .groupBy("topic", "mail_key")
        .agg(count("*").alias("mails"))
        .withColumn("hash", key_hash(col("mail_key")))
        .withColumn("partition_count", explode(lit(list(partition_counts))))
    )
    partition_loads = (
        key_counts.groupBy(
            *group_keys,
            (col("hash") % col("partition_count")).cast("int").alias("place")
        )
        .agg(F.sum("mails").alias("mails"))
        .groupBy(*group_keys)
        .agg(
            map_from_entries(collect_list(struct("place", "mails"))).alias("loads"),
            F.sum("mails").alias("topic_mails"),
        )
    )
    all_partitions = explode(sequence(lit(0), col("partition_count") - 1))
    mail_count = zeroifnull(try_element_at("loads", "partition_no"))
    return partition_loads.withColumn("partition_no", all_partitions).select(
        *group_keys,
        "partition_no",
        mail_count.alias("mails"),
        (mail_count / col("topic_mails")).alias("share")
    )


def poll_batches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each partition's backlog into bounded batches and return the offsets to commit."""
    return poll_batches(read_table(spark, data_dir, "topic_mails"))


def partition_load_observed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition load and skew for each run and topic."""
    return partition_load_observed(read_table(spark, data_dir, "topic_mails"))


def partition_load_predicted_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each partition's load from the keys, for 4, 6 and 8 partitions."""
    return partition_load_predicted(read_table(spark, data_dir, "topic_mails"))
