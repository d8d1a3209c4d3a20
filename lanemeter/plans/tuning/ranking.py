"""Rank tuning configurations. Means are compared exactly, so rounding cannot affect ties."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, row_number, struct, when

from lanemeter.functions.report_times import (
    mean_time,
    time_merge_aggregates,
    mean_time_sort_key,
)
from lanemeter.functions.settings import (
    SETTING_COLUMNS,
    all_not_null,
    lane_sockets,
    format_settings,
    setting_entries,
)
from lanemeter.operators.chains import resolve_chain_ends
from lanemeter.operators.joins import join_totals
from lanemeter.operators.skyline import skyline
from lanemeter.plans.tuning.results import (
    LOAD_COLUMNS,
    pivot_lanes,
    measured_rows,
    read_scenarios_and_reports,
)
from lanemeter.plans.tuning.sheet import SCENARIO_KEYS
from lanemeter.session import checkpointed

_MICROSECONDS_PER_BLOCK_BITS = 16


def best_scenarios(
    scenarios: DataFrame, reports: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each test's top scenarios by high-lane mean and max latency, then low-lane mean."""
    candidates = pivot_lanes(
        measured_rows(scenarios, reports),
        avg_s=col("mean_avg_s"),
        max_s=col("mean_max_s"),
        avg_order=mean_time_sort_key("avg_s"),
        max_order=mean_time_sort_key("max_s"),
        settings=format_settings(),
    )
    rank_window = Window.partitionBy("test_id").orderBy(
        "high.avg_order", "high.max_order", "low.avg_order", "scenario_no"
    )
    return candidates.select(
        "test_id",
        row_number().over(rank_window).alias("place"),
        "scenario_no",
        col("high.avg_s").alias("high_avg_s"),
        col("high.max_s").alias("high_max_s"),
        col("low.avg_s").alias("low_avg_s"),
        col("low.max_s").alias("low_max_s"),
        col("high.settings").alias("high_settings"),
        col("low.settings").alias("low_settings"),
    ).filter(col("place") <= top_n)


def scenario_frontier(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the Pareto frontier of both lane latencies and socket count, per mail count."""
    complete_scenarios = scenarios.filter(
        all_not_null("num_mail", "consumer_count", "batch_size")
    )
    lane_metrics = pivot_lanes(
        measured_rows(complete_scenarios, reports),
        mails=col("num_mail"),
        sockets=lane_sockets(),
        avg_s=col("mean_avg_s"),
        order=mean_time_sort_key("avg_s"),
    )
    candidates = checkpointed(
        lane_metrics.select(
            *SCENARIO_KEYS,
            (col("high.mails") + col("low.mails")).alias("mails"),
            (col("high.sockets") + col("low.sockets")).alias("sockets"),
            col("high.avg_s").alias("high_avg_s"),
            col("low.avg_s").alias("low_avg_s"),
            floor(col("high.avg_s") * 1e6).alias("high_us"),
            col("high.order").alias("high_order"),
            col("low.order").alias("low_order"),
        )
    )
    frontier = skyline(
        candidates,
        keys=["mails"],
        first=["high_us", "high_order"],
        second="low_order",
        third="sockets",
        block_bits=_MICROSECONDS_PER_BLOCK_BITS,
    )
    return candidates.join(frontier, frontier.columns, "left_semi").select(
        *SCENARIO_KEYS, "mails", "sockets", "high_avg_s", "low_avg_s"
    )


def tuning_descent(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Find each configuration's local optimum by greedily changing one setting at a time."""
    group_keys = ["lane", *LOAD_COLUMNS]
    configs = checkpointed(
        measured_rows(
            scenarios.filter(all_not_null(*LOAD_COLUMNS, *SETTING_COLUMNS)), reports
        )
        .groupBy(*group_keys, *SETTING_COLUMNS)
        .agg(*time_merge_aggregates())
        .select(
            *group_keys,
            format_settings().alias("settings"),
            mean_time("avg_s").alias("score_s"),
            mean_time_sort_key("avg_s").alias("score"),
            setting_entries().alias("axes"),
        )
    )
    axis_keys = [*group_keys, "setting", "others"]
    by_axis = configs.select(
        *group_keys, "settings", "score_s", "score", inline("axes")
    )
    axis_best = by_axis.groupBy(*axis_keys).agg(
        F.min(struct("score", "settings")).alias("leader")
    )
    best = F.min("leader")
    moves = (
        join_totals(by_axis, axis_best, axis_keys)
        .groupBy(*group_keys, "settings", "score_s", "score")
        .agg(when(best["score"] < col("score"), best["settings"]).alias("better"))
    )
    final_scores = configs.select(
        *group_keys, col("settings").alias("end"), col("score_s").alias("final_score_s")
    )
    return (
        resolve_chain_ends(moves.drop("score"), group_keys, "settings", "better")
        .join(final_scores, [*group_keys, "end"])
        .select(
            *group_keys,
            "settings",
            "score_s",
            col("steps").cast("int").alias("moves"),
            col("end").alias("final_settings"),
            "final_score_s",
        )
    )


def best_scenarios_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three scenarios per test, ranked by high-lane latency first."""
    return best_scenarios(*read_scenarios_and_reports(spark, data_dir))


def scenario_frontier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Pareto-optimal scenarios across both lane latencies and socket count."""
    return scenario_frontier(*read_scenarios_and_reports(spark, data_dir))


def tuning_descent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the best single-setting change to each configuration until none lowers latency."""
    return tuning_descent(*read_scenarios_and_reports(spark, data_dir))
