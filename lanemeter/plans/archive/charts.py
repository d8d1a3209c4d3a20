"""Chart datasets built from the typed rows of report files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit

from lanemeter.functions.lanes import subject_label, consumer_label
from lanemeter.functions.report_times import unweighted_mean
from lanemeter.functions.settings import lower_bound, upper_bound
from lanemeter.operators.running import row_count, with_running_aggregates
from lanemeter.session import checkpointed

_UPPER_BOUND_SENTINEL = 10**9


def consumer_panels(rows: DataFrame) -> DataFrame:
    """Return max and mean latency by topic and mail volume by consumer, per file and report."""
    report_keys = ["file_id", "report_no"]
    grouped = (
        rows.withColumn("label", consumer_label("topic", "consumer"))
        .groupingSets(
            [[*report_keys, "topic"], [*report_keys, "label"]],
            *report_keys,
            "topic",
            "label"
        )
        .agg(
            F.max("max_s").cast("double").alias("max_time"),
            unweighted_mean("avg_s").alias("avg_time"),
            avg("total_mails").alias("total_mails"),
        )
    )
    return (
        grouped.unpivot([*report_keys, "topic", "label"], None, "panel", "figure")
        .filter((col("panel") == "total_mails") == col("topic").isNull())
        .select(
            *report_keys, "panel", coalesce("topic", "label").alias("series"), "figure"
        )
    )


def subject_bars(rows: DataFrame) -> DataFrame:
    """Average latency, mail volume and concurrency bounds per file, report and subject."""
    subject = subject_label(col("subject")).alias("subject")
    return rows.groupBy("file_id", "report_no", subject).agg(
        unweighted_mean("max_s").alias("max_s"),
        unweighted_mean("avg_s").alias("avg_s"),
        avg("total_mails").alias("total_mails"),
        avg(lower_bound("concurrency")).alias("min_conc"),
        avg(upper_bound("concurrency")).alias("max_conc"),
    )


def concurrency_curves(rows: DataFrame) -> DataFrame:
    """Return mean latencies by subject and concurrency range across all files.

    `axis_no` orders the concurrency ranges by lower bound on an axis shared by all subjects.
    """
    points = checkpointed(
        rows.groupBy("concurrency", "subject").agg(
            count("*").alias("points"),
            count_distinct("file_id").alias("source_files"),
            unweighted_mean("avg_s").alias("mean_avg_s"),
            unweighted_mean("max_s").alias("mean_max_s"),
        )
    )
    position = coalesce(lower_bound("concurrency"), lit(_UPPER_BOUND_SENTINEL))
    ticks = points.select("concurrency", position.alias("position")).distinct()
    axis = with_running_aggregates(
        ticks, [], ["position", "concurrency"], {"axis_no": row_count()}
    )
    return points.join(axis, "concurrency").select(
        "concurrency",
        "subject",
        lower_bound("concurrency").alias("sort_key"),
        col("axis_no").cast("int"),
        "points",
        "source_files",
        "mean_avg_s",
        "mean_max_s",
    )
