"""Single-factor effects, measured between otherwise identical scenarios of the same test."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    floor,
    greatest,
    inline,
    least,
    ln,
    when,
)

from lanemeter.functions.numbers import ratio
from lanemeter.functions.report_times import mean_time_sort_key
from lanemeter.functions.settings import SETTING_COLUMNS, all_not_null, setting_entries
from lanemeter.operators.joins import salted_join
from lanemeter.operators.running import with_running_aggregates, sum_of
from lanemeter.plans.tuning.results import (
    LOAD_COLUMNS,
    measured_rows,
    read_scenarios_and_reports,
)
from lanemeter.session import checkpointed

_STEPS_PER_LOG_UNIT = 2**20


def burst_versus_sequential(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare burst and sequential scenarios that have the same mail count and settings.

    Returns one row per pair. The burst side of the join is salted to spread frequently repeated
    configurations across tasks.
    """
    join_keys = ["test_id", "lane", "num_mail", *SETTING_COLUMNS]
    measurements = checkpointed(
        measured_rows(
            scenarios.filter(all_not_null(*LOAD_COLUMNS, *SETTING_COLUMNS)), reports
        ).select(*join_keys, "load_mode", "scenario_no", "mean_avg_s", "mean_max_s")
    )
    burst_df, sequential_df = (
        measurements.filter(col("load_mode") == mode)
        .drop("load_mode")
        .toDF(*join_keys, f"{mode}_no", f"{mode}_avg_s", f"{mode}_max_s")
        for mode in ("burst", "sequential")
    )
    return salted_join(burst_df, sequential_df, join_keys, ["burst_no"]).select(
        "test_id",
        "lane",
        "burst_no",
        "sequential_no",
        "burst_avg_s",
        "sequential_avg_s",
        ratio("burst_avg_s", "sequential_avg_s").alias("avg_ratio"),
        ratio("burst_max_s", "sequential_max_s").alias("max_ratio"),
    )


def setting_effects(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Measure the effect of each single-setting change on lane latency across all tests.

    The metrics cover all scenario pairs that differ only by that change, without materializing the
    pairs. Scenarios on both sides of a change are ranked by latency. A running count then gives the
    number of faster pairs, and each side's sum of log latencies gives the geometric mean ratio.
    """
    group_keys = ["test_id", "lane", *LOAD_COLUMNS, "setting", "others"]
    change_keys = ["from_value", "to_value"]
    measurements = checkpointed(
        measured_rows(
            scenarios.filter(all_not_null(*LOAD_COLUMNS, *SETTING_COLUMNS)), reports
        )
        .filter(col("mean_avg_s") > 0)
        .select("*", inline(setting_entries()))
        .select(
            *group_keys,
            "value",
            mean_time_sort_key("avg_s").alias("time"),
            ln("mean_avg_s").alias("log"),
        )
    )
    setting_values = measurements.select(
        *group_keys, col("value").alias("other_value")
    ).distinct()
    side_stats = (
        salted_join(measurements, setting_values, group_keys, ["value", "time"])
        .filter(col("value") != col("other_value"))
        .groupBy(
            *group_keys,
            least("value", "other_value").alias("from_value"),
            greatest("value", "other_value").alias("to_value"),
            (col("value") > col("other_value")).alias("is_raised"),
            "time",
        )
        .agg(
            count("*").alias("rows"),
            F.sum("log").alias("log"),
            floor(F.min("log") * _STEPS_PER_LOG_UNIT).alias("position"),
        )
    )

    def when_side(is_raised: bool, value: Column) -> Column:
        return when(col("is_raised") == is_raised, value)

    scenario_count = col("rows")
    log_sum = col("log")
    ranked = with_running_aggregates(
        side_stats,
        [*group_keys, *change_keys],
        ["position", "time", "is_raised"],
        {"faster_raised": sum_of(when_side(True, scenario_count))},
    )
    from_count = F.sum(when_side(False, scenario_count))
    to_count = F.sum(when_side(True, scenario_count))
    log_ratio_sum = from_count * F.sum(when_side(True, log_sum)) - to_count * F.sum(
        when_side(False, log_sum)
    )
    per_group = ranked.groupBy(*group_keys, *change_keys).agg(
        (from_count * to_count).alias("pairs"),
        F.sum(when_side(False, scenario_count * col("faster_raised"))).alias(
            "faster_pairs"
        ),
        log_ratio_sum.alias("log_ratios"),
    )
    return per_group.groupBy("lane", "setting", *change_keys).agg(
        F.sum("pairs").alias("pairs"),
        count_distinct("test_id").alias("tests"),
        F.sum("faster_pairs").alias("faster_pairs"),
        exp(F.sum("log_ratios") / F.sum("pairs")).alias("mean_ratio"),
    )


def burst_versus_sequential_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare burst and sequential sending of the same load with identical settings."""
    return burst_versus_sequential(*read_scenarios_and_reports(spark, data_dir))


def setting_effects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the effect of single-setting changes on lane latency across all tests."""
    return setting_effects(*read_scenarios_and_reports(spark, data_dir))
