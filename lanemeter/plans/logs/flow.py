"""Mail flow metrics over the course of a run. All functions take parsed topic deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode, when

from lanemeter.functions.lanes import HIGH, LOW
from lanemeter.functions.latency import mean_ms
from lanemeter.functions.numbers import SECOND_MS, exact_sum, integer_divide, ratio
from lanemeter.operators.inversions import count_inversions
from lanemeter.operators.running import with_running_aggregates, sum_of
from lanemeter.operators.sessions import assign_session_numbers, session_cell
from lanemeter.sources.deliveries import read_topic_deliveries


def consumer_throughput(deliveries: DataFrame) -> DataFrame:
    """Compute each consumer's mails per second from first to last send, and minimum latency."""
    duration_ms = F.max("sent_ms") - F.min("sent_ms")
    return deliveries.groupBy("run_id", "topic", "consumer").agg(
        count("*").alias("mails"),
        F.min("sent_ms").alias("first_sent_ms"),
        F.max("sent_ms").alias("last_sent_ms"),
        ratio(count("*") * SECOND_MS, duration_ms).alias("mails_per_s"),
        F.min("latency_ms").alias("min_latency_ms"),
    )


def backlog_timeline(deliveries: DataFrame) -> DataFrame:
    """Compute the backlog per run and lane after each second in which a mail was created or sent.

    Mails with negative latency due to clock skew are excluded.
    """
    exploded_events = posexplode(array("created_ms", "sent_ms")).alias(
        "is_send", "at_ms"
    )
    per_second = (
        deliveries.filter(col("latency_ms") >= 0)
        .select("run_id", "lane", exploded_events)
        .groupBy("run_id", "lane", integer_divide("at_ms", SECOND_MS).alias("epoch_s"))
        .agg(F.sum(1 - col("is_send")).alias("entered"), F.sum("is_send").alias("sent"))
    )
    net_change = col("entered") - col("sent")
    return with_running_aggregates(
        per_second, ["run_id", "lane"], ["epoch_s"], {"backlog": sum_of(net_change)}
    )


def load_waves(deliveries: DataFrame, max_gap_ms: int = 2000) -> DataFrame:
    """Sessionize each run's mails into load waves by creation time and compute drain times."""
    time_buckets = deliveries.groupBy(
        "run_id", session_cell("created_ms", max_gap_ms)
    ).agg(
        count("*").alias("mails"),
        count_if(col("lane") == HIGH).alias("high_mails"),
        F.min("created_ms").alias("first_ms"),
        F.max("created_ms").alias("last_ms"),
        F.max("sent_ms").alias("last_sent_ms"),
        exact_sum(col("latency_ms")).alias("sum_ms"),
    )
    return (
        assign_session_numbers(
            time_buckets.drop("cell"), ["run_id"], "first_ms", "last_ms", max_gap_ms
        )
        .groupBy("run_id", col("session_no").alias("wave_no"))
        .agg(
            F.sum("mails").alias("mails"),
            F.sum("high_mails").alias("high_mails"),
            F.min("first_ms").alias("first_created_ms"),
            F.max("last_ms").alias("last_created_ms"),
            (F.max("last_sent_ms") - F.max("last_ms")).alias("drain_ms"),
            F.sum("sum_ms").alias("sum_ms"),
        )
        .withColumn("avg_ms", mean_ms())
        .drop("sum_ms")
    )


def priority_inversions(deliveries: DataFrame) -> DataFrame:
    """Count how often a low-lane mail was created after but sent before a high-lane one, per run."""
    lane_counts = deliveries.groupBy("run_id", "created_ms", "sent_ms").agg(
        count_if(col("lane") == HIGH).alias("high"),
        count_if(col("lane") == LOW).alias("low"),
    )
    high_count = col("high")
    inversion_count = col("inversions")
    return (
        count_inversions(lane_counts, ["run_id"], "created_ms", "sent_ms", weight="low")
        .filter(high_count > 0)
        .groupBy("run_id")
        .agg(
            F.sum(high_count).alias("high_mails"),
            F.sum(when(inversion_count > 0, high_count).otherwise(0)).alias(
                "overtaken_mails"
            ),
            F.sum(high_count * inversion_count).alias("inversions"),
            F.max(inversion_count).alias("worst_overtakes"),
        )
    )


def consumer_throughput_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each consumer's throughput and minimum latency in every run."""
    return consumer_throughput(read_topic_deliveries(spark, data_dir))


def backlog_timeline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show second by second how each lane's backlog builds up and drains."""
    return backlog_timeline(read_topic_deliveries(spark, data_dir))


def load_waves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run into load waves and report each wave's drain time."""
    return load_waves(read_topic_deliveries(spark, data_dir))


def priority_inversions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often low-priority mails were sent ahead of older high-priority ones."""
    return priority_inversions(read_topic_deliveries(spark, data_dir))
