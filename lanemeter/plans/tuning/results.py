"""Join scenarios to their results.

A scenario row matches the archived consumer rows with the same test and lane and a report number
within its range. Reports are pre-aggregated to one row per lane or topic before the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    first,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from lanemeter.functions.lanes import PRIORITY_LANES, topic_lane
from lanemeter.functions.numbers import clip_at_zero
from lanemeter.functions.report_times import (
    mean_time,
    time_merge_aggregates,
    time_aggregates,
)
from lanemeter.functions.settings import SETTING_COLUMNS, format_settings
from lanemeter.operators.range_join import range_join, range_partial_aggregates
from lanemeter.plans.tuning.sheet import SCENARIO_KEYS, SCENARIO_LANE_KEYS
from lanemeter.sources.tables import read_tables

LOAD_COLUMNS = ("num_mail", "load_mode")

_REPORT_RANGE_COLUMNS = ("first_report", "last_report", "report_no")


def read_scenarios_and_reports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the scenario sheet and the archived consumer reports from `data_dir`."""
    return read_tables(spark, data_dir, "scenarios", "consumer_reports")


def results_by_report(
    scenarios: DataFrame, reports: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join each scenario row to its time totals, grouped by report and `extra_keys`."""
    totals = _report_totals(reports, *extra_keys)
    return range_join(scenarios, totals, ["test_id", "lane"], *_REPORT_RANGE_COLUMNS)


def measured_rows(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the load, settings, time totals and means of each scenario row that has results."""
    aggs = [
        F.sum("reports").alias("reports"),
        F.sum("mails").alias("mails"),
        F.max("worst_s").alias("worst_s"),
        *time_merge_aggregates(),
    ]
    totals = _report_totals(reports).withColumn("reports", lit(1))
    return (
        range_partial_aggregates(
            scenarios, totals, ["test_id", "lane"], *_REPORT_RANGE_COLUMNS, aggs
        )
        .groupBy(*SCENARIO_LANE_KEYS, *LOAD_COLUMNS, *SETTING_COLUMNS)
        .agg(*aggs)
        .select("*", mean_time("avg_s"), mean_time("max_s"))
    )


def _report_totals(reports: DataFrame, *extra_keys: str) -> DataFrame:
    return reports.groupBy(
        "test_id", "report_no", topic_lane("topic").alias("lane"), *extra_keys
    ).agg(
        *time_aggregates(),
        F.sum("total_mails").alias("mails"),
        F.max("max_s").alias("worst_s"),
    )


def pivot_lanes(results: DataFrame, **metrics: Column) -> DataFrame:
    """Pivot metrics into `high` and `low` structs, one row per scenario measured in both lanes."""
    metrics_struct = struct(*(metric.alias(name) for name, metric in metrics.items()))
    lane_columns = (
        first(when(col("lane") == lane, metrics_struct), ignorenulls=True).alias(lane)
        for lane in PRIORITY_LANES
    )
    return (
        results.groupBy(*SCENARIO_KEYS)
        .agg(*lane_columns)
        .dropna(subset=list(PRIORITY_LANES))
    )


def scenario_results(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Return every scenario row's settings with its measured latency, if any."""
    results = measured_rows(scenarios, reports).drop(*LOAD_COLUMNS, *SETTING_COLUMNS)
    return scenarios.join(results, list(SCENARIO_LANE_KEYS), "left").select(
        *SCENARIO_LANE_KEYS,
        "num_mail",
        format_settings().alias("settings"),
        zeroifnull("reports").alias("reports"),
        zeroifnull("mails").alias("mails"),
        "mean_avg_s",
        "mean_max_s",
        "worst_s",
    )


def idle_consumers(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the configured consumers missing from each report, per lane."""
    active_by_lane = (
        reports.groupBy("test_id", "report_no", topic_lane("topic").alias("lane"))
        .agg(count_distinct("consumer").alias("seen"))
        .groupBy("test_id", "report_no")
        .agg(
            map_from_entries(collect_list(struct("lane", "seen"))).alias("seen_by_lane")
        )
    )
    active_count = zeroifnull(try_element_at("seen_by_lane", "lane"))
    return range_join(
        scenarios, active_by_lane, ["test_id"], *_REPORT_RANGE_COLUMNS
    ).select(
        *SCENARIO_LANE_KEYS,
        "report_no",
        col("consumer_count").alias("configured"),
        active_count.alias("seen"),
        clip_at_zero(col("consumer_count") - active_count).alias("idle"),
    )


def scenario_results_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scenario's settings to its measured latency."""
    return scenario_results(*read_scenarios_and_reports(spark, data_dir))


def idle_consumers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the configured consumers that handled no mail in each report."""
    return idle_consumers(*read_scenarios_and_reports(spark, data_dir))
