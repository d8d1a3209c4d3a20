"""Latency distribution metrics. All functions take parsed deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    least,
    length,
    lit,
    row_number,
    rpad,
    when,
    zeroifnull,
)

from lanemeter.functions.lanes import OTHER
from lanemeter.functions.latency import (
    mean_ms,
    latency_merge_aggregates,
    latency_aggregates,
)
from lanemeter.functions.numbers import ratio
from lanemeter.operators.clipping import sigma_clip
from lanemeter.operators.running import with_running_aggregates, sum_of
from lanemeter.parsing.transports import QUEUE, TOPIC, union_transports
from lanemeter.sources.deliveries import read_queue_deliveries, read_topic_deliveries

PERCENTILES = (50, 95, 99)

_LARGEST_BUCKET_BITS = 62


def latency_percentiles(deliveries: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles per run and lane from a latency histogram."""
    histogram = deliveries.groupBy("run_id", "lane", "latency_ms").agg(
        count("*").alias("mails")
    )
    ranked = with_running_aggregates(
        histogram,
        ["run_id", "lane"],
        ["latency_ms"],
        {"rank": sum_of("mails")},
        totals=True,
    )

    def percentile(percent: int) -> Column:
        meets_target_rank = col("rank") * 100 >= col("rank_total") * percent
        return F.min(when(meets_target_rank, col("latency_ms"))).alias(f"p{percent}_ms")

    return ranked.groupBy("run_id", "lane").agg(
        F.sum("mails").alias("mails"), *map(percentile, PERCENTILES)
    )


def latency_histogram(
    topic_deliveries: DataFrame, queue_deliveries: DataFrame
) -> DataFrame:
    """Build a power-of-two latency histogram with cumulative shares per transport and lane."""
    latency = col("latency_ms")
    bits = when(latency > 0, least(length(F.bin(latency)), lit(_LARGEST_BUCKET_BITS)))
    bucket_bound = call_function("shiftleft", lit(1).cast("bigint"), bits.otherwise(0))
    buckets = (
        union_transports(topic_deliveries, queue_deliveries)
        .groupBy("transport", "lane", bucket_bound.alias("below_ms"))
        .agg(count("*").alias("mails"))
    )
    lane_window = Window.partitionBy("transport", "lane")
    running_total = F.sum("mails").over(lane_window.orderBy("below_ms"))
    return buckets.withColumn(
        "cumulative_share", running_total / F.sum("mails").over(lane_window)
    )


def slowest_deliveries(deliveries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` slowest deliveries per run and lane.

    Spark also applies the limit map-side, so each task shuffles only its local top N per group.
    """
    rank_window = Window.partitionBy("run_id", "lane").orderBy(
        desc("latency_ms"), "log_file", "line_no"
    )
    return deliveries.select(
        "run_id",
        "lane",
        row_number().over(rank_window).alias("place"),
        "log_file",
        "line_no",
        "topic",
        "consumer",
        "recipient",
        "latency_ms",
    ).filter(col("place") <= top_n)


def steady_latency(
    deliveries: DataFrame, sigmas: int = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute latency per run and lane after sigma-clipping outliers such as stuck mails."""
    return sigma_clip(
        deliveries, ["run_id", "lane"], "latency_ms", sigmas, max_iterations
    ).toDF(
        "run_id",
        "lane",
        "mails",
        "rounds",
        "kept_mails",
        "steady_avg_ms",
        "steady_max_ms",
    )


def transport_comparison(
    topic_deliveries: DataFrame, queue_deliveries: DataFrame
) -> DataFrame:
    """Compare topic and queue latency per lane, bucketing run sizes by order of magnitude."""
    per_lane = (
        union_transports(topic_deliveries, queue_deliveries)
        .groupBy("transport", "run_id", "lane")
        .agg(*latency_aggregates())
    )
    run_size = F.sum("mails").over(Window.partitionBy("transport", "run_id"))
    power_of_ten = rpad(lit("1"), length(run_size.cast("string")), "0").cast("bigint")
    per_size_class = (
        per_lane.withColumn("size_class", power_of_ten)
        .filter(col("lane") != OTHER)
        .groupBy("size_class", "lane", "transport")
        .agg(*latency_merge_aggregates())
    )

    def build_transport_aggregates(transport: str) -> list[Column]:
        def pivot_metric(value: Column) -> Column:
            return F.max(when(col("transport") == transport, value))

        return [
            zeroifnull(pivot_metric(col("mails"))).alias(f"{transport}_mails"),
            pivot_metric(mean_ms()).alias(f"{transport}_avg_ms"),
            pivot_metric(col("max_ms")).alias(f"{transport}_max_ms"),
        ]

    return (
        per_size_class.groupBy("size_class", "lane")
        .agg(*build_transport_aggregates(TOPIC), *build_transport_aggregates(QUEUE))
        .withColumn("avg_ratio", ratio("queue_avg_ms", "topic_avg_ms"))
    )


def latency_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail latencies of each run and lane."""
    return latency_percentiles(read_topic_deliveries(spark, data_dir))


def latency_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the latency distribution of each transport and lane."""
    return latency_histogram(
        read_topic_deliveries(spark, data_dir), read_queue_deliveries(spark, data_dir)
    )


def slowest_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten slowest deliveries of each run and lane."""
    return slowest_deliveries(read_topic_deliveries(spark, data_dir))


def steady_latency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's typical latency per lane, excluding outliers."""
    return steady_latency(read_topic_deliveries(spark, data_dir))


def transport_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare topic and queue latency for runs of similar size."""
    return transport_comparison(
        read_topic_deliveries(spark, data_dir), read_queue_deliveries(spark, data_dir)
    )
