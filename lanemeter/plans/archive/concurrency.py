"""Queue worker concurrency analyses based on archived subject reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct, try_multiply, when

from lanemeter.functions.numbers import ratio
from lanemeter.functions.report_times import unweighted_mean
from lanemeter.functions.settings import UNKNOWN, upper_bound
from lanemeter.operators.bootstrap import bootstrap_mean
from lanemeter.plans.archive.consumers import REPORT
from lanemeter.sources.tables import read_table

# Mail subject that the load tests use for each lane.
LANE_SUBJECTS = {"high": "VIP", "low": "STANDARD"}


def two_lane_reports(reports: DataFrame) -> DataFrame:
    """Pivot reports with exactly one distinct row per lane into `high` and `low` structs."""
    row = struct("concurrency", "total_mails", "avg_s", "max_s", "total_errors")

    def unique_row_or_null(subject: str) -> Column:
        subject_row = when(col("subject") == subject, row)
        return when(F.min(subject_row) == F.max(subject_row), F.min(subject_row))

    return (
        reports.filter(col("subject").isin(*LANE_SUBJECTS.values()))
        .groupBy(*REPORT)
        .agg(
            *(
                unique_row_or_null(subject).alias(lane)
                for lane, subject in LANE_SUBJECTS.items()
            )
        )
        .dropna(subset=list(LANE_SUBJECTS))
    )


def best_concurrency(reports: DataFrame) -> DataFrame:
    """Select the concurrency range pair with the lowest high-lane latency per test and load."""
    candidate = struct(
        col("high.avg_s").alias("high_avg_s"),
        col("high.max_s").alias("high_max_s"),
        col("low.avg_s").alias("low_avg_s"),
        "report_no",
        col("high.concurrency").alias("high_concurrency"),
        col("low.concurrency").alias("low_concurrency"),
    )
    load_cols = (
        col(f"{lane}.total_mails").alias(f"{lane}_mails") for lane in LANE_SUBJECTS
    )
    return (
        two_lane_reports(reports)
        .groupBy("test_id", *load_cols)
        .agg(F.min(candidate).alias("best"), count("*").alias("candidates"))
        .select(
            "test_id",
            "high_mails",
            "low_mails",
            "best.report_no",
            "best.high_concurrency",
            "best.low_concurrency",
            "best.high_avg_s",
            "best.high_max_s",
            "best.low_avg_s",
            "candidates",
        )
    )


def lane_interference(reports: DataFrame) -> DataFrame:
    """Compute high-lane latency at each low-lane concurrency, relative to the best case."""
    means = (
        two_lane_reports(reports)
        .groupBy(
            col("high.concurrency").alias("high_concurrency"),
            col("high.total_mails").alias("high_mails"),
            col("low.concurrency").alias("low_concurrency"),
        )
        .agg(
            count("*").alias("reports"),
            unweighted_mean("high.avg_s").alias("high_avg_s"),
            unweighted_mean("low.avg_s").alias("low_avg_s"),
        )
    )
    min_latency = F.min("high_avg_s").over(
        Window.partitionBy("high_concurrency", "high_mails")
    )
    return means.withColumn(
        "slowdown", when(min_latency > 0, ratio("high_avg_s", min_latency))
    )


def traffic_scaling(reports: DataFrame, factor: int = 10) -> DataFrame:
    """Compute each subject's slowdown when the same test scales mail volume by `factor`."""
    setup_keys = ["test_id", "subject", "concurrency"]
    load_levels = (
        reports.filter((col("concurrency") != UNKNOWN) & (col("total_mails") > 0))
        .groupBy(*setup_keys, "total_mails")
        .agg(
            unweighted_mean("avg_s").alias("avg_s"),
            unweighted_mean("max_s").alias("max_s"),
        )
    )
    base = load_levels.toDF(
        *setup_keys, "base_mails", "base_avg_s", "base_max_s"
    ).withColumn("stress_mails", try_multiply("base_mails", lit(factor)))
    stress = load_levels.toDF(
        *setup_keys, "stress_mails", "stress_avg_s", "stress_max_s"
    )
    return base.join(stress, [*setup_keys, "stress_mails"]).select(
        *setup_keys,
        "base_mails",
        "base_avg_s",
        "stress_avg_s",
        ratio("stress_avg_s", "base_avg_s").alias("avg_ratio"),
        ratio("stress_max_s", "base_max_s").alias("max_ratio"),
    )


def concurrency_returns(reports: DataFrame) -> DataFrame:
    """Compute the speedup per increase in worker count. An efficiency of 1 is linear scaling."""
    means = (
        reports.groupBy(
            "subject", "total_mails", upper_bound("concurrency").alias("workers")
        )
        .agg(count("*").alias("points"), unweighted_mean("avg_s").alias("mean_s"))
        .filter(col("workers") > 0)
    )
    workers_window = Window.partitionBy("subject", "total_mails").orderBy("workers")
    previous_workers = lag("workers").over(workers_window)
    speedup = ratio(lag("mean_s").over(workers_window), "mean_s")
    return means.withColumns(
        {
            "previous_workers": previous_workers,
            "speedup": speedup,
            "efficiency": speedup * previous_workers / col("workers"),
        }
    )


def concurrency_confidence_bands(
    reports: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Return mean latency and its bootstrap confidence interval per concurrency and subject."""
    group_keys = ["concurrency", "subject"]
    means = reports.groupBy(*group_keys).agg(
        count("*").alias("points"), unweighted_mean("avg_s").alias("mean_s")
    )
    scaled_reports = reports.withColumn(
        "hundredths", (col("avg_s") * 100).cast("bigint")
    )
    bands = bootstrap_mean(scaled_reports, group_keys, "hundredths", confidence).select(
        *group_keys,
        (col("low") / 100).alias("low_s"),
        (col("high") / 100).alias("high_s"),
    )
    return means.join(bands, group_keys)


def best_concurrency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each queue test's best pair of concurrency ranges at each load."""
    return best_concurrency(read_table(spark, data_dir, "subject_reports"))


def lane_interference_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how low-priority queue concurrency affects high-priority queue latency."""
    return lane_interference(read_table(spark, data_dir, "subject_reports"))


def traffic_scaling_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how queue latency grows at ten times the mail volume with the same settings."""
    return traffic_scaling(read_table(spark, data_dir, "subject_reports"))


def concurrency_returns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where adding queue workers yields diminishing returns."""
    return concurrency_returns(read_table(spark, data_dir, "subject_reports"))


def concurrency_confidence_bands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95 percent bootstrap confidence interval for each concurrency curve point."""
    return concurrency_confidence_bands(read_table(spark, data_dir, "subject_reports"))
