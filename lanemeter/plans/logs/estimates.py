"""Approximate metrics per lane and day using mergeable sketches, in one pass over the deliveries.

All-time metrics are computed by merging the daily sketches, which avoids a second pass.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from lanemeter.functions.numbers import DAY_MS, integer_divide
from lanemeter.plans.logs.latency import PERCENTILES
from lanemeter.sources.deliveries import read_topic_deliveries

ALL_DAYS = -1

# Sketch sizes. KLL rank error is at most about 0.07%; HLL count error is typically 0.6%.
_KLL_SIZE = 4096
_HLL_BITS = 15


def latency_percentiles_approx(deliveries: DataFrame) -> DataFrame:
    """Estimate percentiles per lane and `epoch_day`. Each estimate is an observed latency."""
    daily_sketches = _group_by_day(deliveries).agg(
        count("*").alias("mails"),
        kll_sketch_agg_bigint("latency_ms", _KLL_SIZE).alias("kll"),
    )
    merged_sketches = _group_with_all_days_rollup(daily_sketches).agg(
        F.sum("mails").alias("mails"),
        kll_merge_agg_bigint("kll", _KLL_SIZE).alias("kll"),
    )
    estimates = (
        kll_sketch_get_quantile_bigint("kll", lit(percent / 100)).alias(
            f"p{percent}_ms"
        )
        for percent in PERCENTILES
    )
    return merged_sketches.select("lane", "epoch_day", "mails", *estimates)


def distinct_mails_approx(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct mail and recipient counts per lane and `epoch_day`."""
    # Hashing combines several columns into one value and makes the sketch count empty strings too.
    key_hashes = {
        "distinct_mails": xxhash64("run_id", "topic", "recipient", "created_ms"),
        "distinct_recipients": xxhash64("recipient"),
    }
    daily_sketches = _group_by_day(deliveries).agg(
        count("*").alias("deliveries"),
        *(
            hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in key_hashes.items()
        ),
    )
    return _group_with_all_days_rollup(daily_sketches).agg(
        F.sum("deliveries").alias("deliveries"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in key_hashes),
    )


def _group_by_day(deliveries: DataFrame) -> GroupedData:
    return deliveries.groupBy(
        "lane", integer_divide("sent_ms", DAY_MS).alias("epoch_day")
    )


def _group_with_all_days_rollup(daily_sketches: DataFrame) -> GroupedData:
    rollup_key = explode(array("epoch_day", lit(ALL_DAYS)))
    return daily_sketches.withColumn("epoch_day", rollup_key).groupBy(
        "lane", "epoch_day"
    )


def latency_percentiles_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per lane, by day and over all time."""
    return latency_percentiles_approx(read_topic_deliveries(spark, data_dir))


def distinct_mails_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct mail and recipient counts per lane, by day and over all time."""
    return distinct_mails_approx(read_topic_deliveries(spark, data_dir))
