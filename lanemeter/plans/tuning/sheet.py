"""Validation checks for the manually maintained scenario sheet that need no measurements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lanemeter.functions.lanes import PRIORITY_LANES
from lanemeter.functions.numbers import clip_at_zero
from lanemeter.functions.settings import (
    SETTING_COLUMNS,
    SOCKET_BUDGET,
    SOCKET_LIMIT,
    SOCKET_WARNING,
    all_positive,
    lane_sockets,
    parse_quantity,
    format_settings,
)
from lanemeter.sources.tables import read_table

SCENARIO_KEYS = ("test_id", "scenario_no")
SCENARIO_LANE_KEYS = (*SCENARIO_KEYS, "lane")


def parse_scenarios(scenarios: DataFrame) -> DataFrame:
    """Parse the sheet's free-form fields into numbers and flag the rows that can be run."""
    is_usable = all_positive("num_mail", *SETTING_COLUMNS) & col("lane").isin(
        *PRIORITY_LANES
    )
    return scenarios.select(
        *SCENARIO_LANE_KEYS,
        format_settings().alias("settings"),
        is_usable.alias("usable"),
        parse_quantity("connect_timeout", "sec").alias("connect_s"),
        parse_quantity("request_timeout", "sec").alias("request_s"),
        parse_quantity("cpu_load", "%").alias("cpu_pct"),
        parse_quantity("memory_load", "%").alias("memory_pct"),
    )


def capacity_check(scenarios: DataFrame) -> DataFrame:
    """Compare each scenario's maximum concurrent sockets with the socket budget."""
    all_lanes_known = F.count(lane_sockets()) == F.count("*")
    sockets = col("sockets")
    verdict = (
        when(sockets.isNull(), "unknown")
        .when(sockets < SOCKET_BUDGET, "ok")
        .when(sockets < SOCKET_WARNING, "over_budget")
        .when(sockets < SOCKET_LIMIT, "near_limit")
        .otherwise("over_limit")
    )
    return (
        scenarios.groupBy(*SCENARIO_KEYS)
        .agg(
            F.count("*").alias("lanes"),
            when(all_lanes_known, F.sum(lane_sockets())).alias("sockets"),
        )
        .withColumns({"headroom": SOCKET_BUDGET - sockets, "verdict": verdict})
    )


def ratio_check(scenarios: DataFrame) -> DataFrame:
    """Compute each lane's deviation from a 1:1:1 ratio of partitions, consumers and threads."""
    partitions, consumers, threads = (
        col(name).cast("bigint") for name in SETTING_COLUMNS[:3]
    )

    def excess(count: Column, baseline: Column) -> Column:
        return clip_at_zero(count - baseline)

    return scenarios.select(
        *SCENARIO_LANE_KEYS,
        (F.abs(partitions - consumers) + F.abs(consumers - threads) == 0).alias(
            "one_to_one"
        ),
        excess(consumers, partitions).alias("spare_consumers"),
        excess(partitions, consumers).alias("extra_partitions"),
        excess(consumers, threads).alias("missing_threads"),
    )


def capacity_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scenario's consumers times batch size against the socket budget."""
    return capacity_check(read_table(spark, data_dir, "scenarios"))


def ratio_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for a 1:1:1 ratio of partitions, consumers and threads."""
    return ratio_check(read_table(spark, data_dir, "scenarios"))
