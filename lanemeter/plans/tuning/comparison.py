"""Compare each scenario with its baseline: `scenario_no - 1` in the same test."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count_if,
    explode,
    lit,
    struct,
    try_add,
    when,
)

from lanemeter.functions.numbers import mean_seconds, percent_change, ratio
from lanemeter.functions.report_times import (
    mean_time,
    mean_time_sort_key,
    time_aggregates,
)
from lanemeter.operators.running import max_of, row_count, with_running_aggregates
from lanemeter.plans.tuning.results import read_scenarios_and_reports, results_by_report
from lanemeter.plans.tuning.sheet import SCENARIO_KEYS

_SERIES_KEYS = [*SCENARIO_KEYS, "topic"]


def compare_scenarios(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the percent change in mean `avg_s` and mean `max_s` per topic; negative is faster."""
    arms = _as_candidate_and_baseline(results_by_report(scenarios, reports, "topic"))
    return (
        arms.groupBy(*_SERIES_KEYS)
        .agg(*_percent_change_aggs())
        .dropna(subset=["base_avg_s", "cand_avg_s"])
    )


def compare_reports(
    reports: DataFrame, baseline: Sequence[int], candidate: Sequence[int]
) -> DataFrame:
    """Compare latency between two lists of report numbers, without a scenario sheet.

    Includes each side's report count per test and topic. Means are null for a side with no reports.
    """
    baseline_flags = array(
        when(col("report_no").isin(*baseline), True),
        when(col("report_no").isin(*candidate), False),
    )
    arms = (
        reports.withColumn("is_base", explode(array_compact(baseline_flags)))
        .groupBy("test_id", "topic", "is_base", "report_no")
        .agg(*time_aggregates())
    )
    return arms.groupBy("test_id", "topic").agg(
        count_if("is_base").alias("base_reports"),
        count_if(~col("is_base")).alias("cand_reports"),
        *_percent_change_aggs(),
    )


def warmup_trend(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute each topic's latency change between consecutive repetitions of a scenario."""
    latencies = results_by_report(scenarios, reports, "topic").select(
        *_SERIES_KEYS, "report_no", mean_time("avg_s").alias("avg_s")
    )
    running_aggs = {
        "earlier": row_count(),
        "previous": max_of(struct("report_no", "avg_s")),
    }
    current_avg = col("avg_s")
    previous_avg = col("previous.avg_s")
    return with_running_aggregates(
        latencies, _SERIES_KEYS, ["report_no"], running_aggs, exclusive=True
    ).select(
        *_SERIES_KEYS,
        "report_no",
        (col("earlier") + 1).cast("int").alias("repetition"),
        "avg_s",
        (current_avg - previous_avg).alias("delta_s"),
        percent_change(previous_avg, current_avg).alias("change_pct"),
    )


def compare_scenarios_paired(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare candidate and baseline runs paired by repetition number to control for warm-up."""
    latency = struct(
        mean_time_sort_key("avg_s").alias("exact"), mean_time("avg_s").alias("seconds")
    )
    latencies = results_by_report(scenarios, reports, "topic").select(
        *_SERIES_KEYS, "report_no", latency.alias("time")
    )
    repetitions = with_running_aggregates(
        latencies, _SERIES_KEYS, ["report_no"], {"repetition": row_count()}
    )
    is_base = col("is_base")
    return (
        _as_candidate_and_baseline(repetitions)
        .groupBy(*_SERIES_KEYS, "repetition")
        .agg(
            F.max(when(is_base, col("time"))).alias("base"),
            F.max(when(~is_base, col("time"))).alias("cand"),
        )
        .filter((col("base.seconds") > 0) & col("cand").isNotNull())
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("pairs"),
            count_if(col("cand.exact") < col("base.exact")).alias("faster_pairs"),
            avg(ratio("cand.seconds", "base.seconds")).alias("mean_ratio"),
        )
    )


def _as_candidate_and_baseline(df: DataFrame) -> DataFrame:
    """Emit each row twice: as a candidate and as the baseline for the next scenario number."""
    target_scenario_no = try_add("scenario_no", col("is_base").cast("int"))
    exploded = df.withColumn("is_base", explode(lit([False, True])))
    return exploded.withColumn("scenario_no", target_scenario_no)


def _percent_change_aggs() -> list[Column]:
    """Return aggregates for baseline and candidate means (by `is_base`) and the percent change."""
    is_base = col("is_base")

    def arm_mean(metric: str, in_arm: Column) -> Column:
        total, count = (
            F.sum(when(in_arm, col(name))) for name in (f"sum_{metric}_s", "points")
        )
        return mean_seconds(total, count)

    aggs = []
    for metric in ("avg", "max"):
        baseline = arm_mean(metric, is_base)
        candidate = arm_mean(metric, ~is_base)
        aggs += [
            baseline.alias(f"base_{metric}_s"),
            candidate.alias(f"cand_{metric}_s"),
            percent_change(baseline, candidate).alias(f"{metric}_change_pct"),
        ]
    return aggs


def compare_scenarios_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scenario's latency per topic with that of its baseline."""
    return compare_scenarios(*read_scenarios_and_reports(spark, data_dir))


def warmup_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether latency decreases between consecutive repetitions of a scenario."""
    return warmup_trend(*read_scenarios_and_reports(spark, data_dir))


def compare_scenarios_paired_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scenarios paired by repetition number to control for warm-up."""
    return compare_scenarios_paired(*read_scenarios_and_reports(spark, data_dir))
