"""Per-run reports by consumer, priority and subject.

Each report scans its log once. Deliveries, errors and settings are computed in the same map-side
aggregation, so downstream stages process only a few rows per file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from lanemeter.functions.lanes import OTHER, PRIORITY_LANES, subject_lane, topic_lane
from lanemeter.functions.latency import (
    LATENCY_STATS_SCHEMA,
    latency_merge_aggregates,
    report_latency_columns,
    latency_aggregates,
)
from lanemeter.functions.numbers import floor_to_multiple, ratio
from lanemeter.functions.settings import UNKNOWN, lower_bound, upper_bound
from lanemeter.operators.joins import broadcast_if_small
from lanemeter.operators.running import max_of, with_running_aggregates, sum_of
from lanemeter.parsing import consumer_log, queue_log
from lanemeter.parsing.transports import union_transports
from lanemeter.session import checkpointed
from lanemeter.sources.tables import read_table, read_tables

_LINES_PER_BLOCK = 4096

SUBJECT_STATS_KEYS = ("run_id", "log_file", "subject", "setting_lane", "concurrency")
SUBJECT_STATS_SCHEMA = f"""
    run_id BIGINT, log_file STRING, subject STRING, setting_lane STRING, concurrency STRING,
    {LATENCY_STATS_SCHEMA}, error_lines BIGINT, first_line DECIMAL(38,0), last_line DECIMAL(38,0)"""


def consumer_report(lines: DataFrame) -> DataFrame:
    """Report volume and latency per consumer, with run-level mail and error line totals.

    `row_no` orders consumers by first appearance in the run's log.
    """
    return consumer_report_from_stats(aggregate_consumer_stats(lines))


def priority_report(lines: DataFrame) -> DataFrame:
    """Report mean and max latency over individual deliveries for each run's high and low lanes."""
    deliveries = consumer_log.deliveries(lines)
    return _priority_rows(
        deliveries.groupBy("run_id", "lane").agg(*latency_aggregates())
    )


def aggregate_consumer_stats(lines: DataFrame) -> DataFrame:
    """Aggregate a consumer log into the stats used by the consumer and priority reports.

    Returns one row per run and consumer, plus one per run for non-delivery lines.
    """
    return (
        consumer_log.parse(lines)
        .groupBy("run_id", "log_file", "topic", "consumer")
        .agg(*_line_stats_aggs())
        .groupBy("run_id", "topic", "consumer")
        .agg(*_cross_file_aggs())
    )


def consumer_report_from_stats(stats: DataFrame) -> DataFrame:
    """Build the consumer report from the output of `aggregate_consumer_stats`."""
    run_window = Window.partitionBy("run_id")
    # Sort the non-delivery group last so that filtering it out leaves no gap in `row_no`.
    first_seen_window = run_window.orderBy(col("mails") == 0, "first_seen")
    return stats.select(
        "run_id",
        "topic",
        "consumer",
        col("mails").alias("total_mails"),
        *report_latency_columns(),
        F.sum("mails").over(run_window).alias("grand_total_mails"),
        F.sum("error_lines").over(run_window).alias("total_errors"),
        row_number().over(first_seen_window).alias("row_no"),
    ).filter(col("total_mails") > 0)


def priority_report_from_stats(stats: DataFrame) -> DataFrame:
    """Build the priority report from the output of `aggregate_consumer_stats`."""
    lane = topic_lane("topic").alias("lane")
    return _priority_rows(
        stats.groupBy("run_id", lane).agg(*latency_merge_aggregates())
    )


def subject_report(lines: DataFrame) -> DataFrame:
    """Report volume and lag per subject, with its lane's last logged concurrency in the run.

    `row_no` orders subjects by first appearance in the run's log.
    """
    return subject_report_from_totals(
        compute_subject_totals(aggregate_subject_stats(lines))
    )


def aggregate_subject_stats(lines: DataFrame) -> DataFrame:
    """Aggregate a batch of queue log lines into partial stats for the subject report."""
    parsed = queue_log.with_settings(queue_log.parse(lines))
    return parsed.groupBy(*SUBJECT_STATS_KEYS).agg(*_line_stats_aggs())


def subject_stats_merge_aggs() -> list[Column]:
    """Return aggregates that merge `aggregate_subject_stats` rows with the same key."""
    return [
        *latency_merge_aggregates(),
        F.sum("error_lines").alias("error_lines"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    ]


def compute_subject_totals(stats: DataFrame) -> DataFrame:
    """Merge and checkpoint the `aggregate_subject_stats` output for complete runs.

    Returns one row per run and subject, plus one per run for non-delivery lines.
    """
    per_subject = stats.groupBy("run_id", "subject").agg(
        *_cross_file_aggs(),
        *(_last_setting(lane).alias(lane) for lane in PRIORITY_LANES),
    )
    return checkpointed(per_subject.select("*", "first_seen.*").drop("first_seen"))


def subject_report_from_totals(totals: DataFrame) -> DataFrame:
    """Build the subject report from the output of `compute_subject_totals`.

    Subjects are free text and can be unique per mail, so avoid shuffling a whole run to one task.
    """
    running_aggs = {
        "row_no": sum_of((col("mails") > 0).cast("int")),
        "errors": sum_of("error_lines"),
        **{f"last_{lane}": max_of(lane) for lane in PRIORITY_LANES},
    }
    order_cols = ["log_file", "first_line"]
    numbered = with_running_aggregates(
        totals, ["run_id"], order_cols, running_aggs, position="first_line", totals=True
    )
    settings = {lane: col(f"last_{lane}_total") for lane in PRIORITY_LANES}
    return (
        numbered.filter(col("mails") > 0)
        .withColumns(settings)
        .select(
            "run_id",
            "subject",
            _concurrency_of_subject(),
            *report_latency_columns(),
            col("mails").alias("total_mails"),
            col("errors_total").alias("total_errors"),
            col("row_no").cast("int"),
        )
    )


def subject_report_asof(lines: DataFrame) -> DataFrame:
    """Report lag by subject and the concurrency in effect when each mail was logged.

    A log that spans restarts contains multiple settings. Each applies from its line onwards, within
    the same file. An initial scan locates the setting lines so that the deliveries between them can
    be aggregated map-side.
    """
    block_keys = ["run_id", "log_file", "block"]
    line_no = col("line_no")
    lines_with_block = lines.withColumn(
        "block", floor_to_multiple(line_no, _LINES_PER_BLOCK)
    )
    settings = queue_log.with_settings(lines_with_block).filter(
        col("setting_lane").isNotNull()
    )
    boundaries = checkpointed(
        settings.groupBy(*block_keys).agg(collect_set(line_no).alias("cuts"))
    )
    boundary_count = boundaries.agg(zeroifnull(F.sum(size("cuts")))).first()[0]
    segment_start = coalesce(
        array_max(F.filter("cuts", lambda boundary: boundary <= line_no)), "block"
    )
    segments = (
        queue_log.with_settings(queue_log.parse(lines_with_block))
        .join(broadcast_if_small(boundaries, boundary_count), block_keys, "left")
        .withColumns(
            {"since": segment_start, "sets_nothing": col("setting_lane").isNull()}
        )
        .groupBy(*SUBJECT_STATS_KEYS, "since", "sets_nothing")
        .agg(*latency_aggregates())
    )
    setting = struct("since", "concurrency")
    with_active_settings = with_running_aggregates(
        segments,
        ["run_id", "log_file"],
        ["since", "sets_nothing"],
        {
            lane: max_of(when(col("setting_lane") == lane, setting))
            for lane in PRIORITY_LANES
        },
    )
    return (
        with_active_settings.groupBy("run_id", "subject", _concurrency_of_subject())
        .agg(*latency_merge_aggregates())
        .filter(col("mails") > 0)
        .withColumn("total_mails", col("mails"))
        .select(
            "run_id", "subject", "concurrency", "total_mails", *report_latency_columns()
        )
    )


def latest_lane_settings(lines: DataFrame) -> DataFrame:
    """Return the last logged concurrency per queue run and lane, and whether it changed."""
    per_file = (
        queue_log.with_settings(lines)
        .groupBy("run_id", "log_file", "setting_lane", "concurrency")
        .agg(count("*").alias("lines"), F.max("line_no").alias("last_line"))
    )

    def summarize_lane(lane: str) -> Column:
        in_lane = col("setting_lane") == lane
        concurrency = when(in_lane, col("concurrency"))
        return struct(
            lit(lane).alias("lane"),
            coalesce(_last_setting(lane)["concurrency"], lit(UNKNOWN)).alias(
                "concurrency"
            ),
            zeroifnull(F.sum(when(in_lane, col("lines")))).alias("setting_lines"),
            (~F.min(concurrency).eqNullSafe(F.max(concurrency))).alias("changed"),
        )

    per_run = per_file.groupBy("run_id").agg(
        array(*map(summarize_lane, PRIORITY_LANES)).alias("lanes")
    )
    return per_run.select("run_id", inline("lanes")).select(
        "run_id",
        "lane",
        "concurrency",
        lower_bound("concurrency").alias("min_conc"),
        upper_bound("concurrency").alias("max_conc"),
        "setting_lines",
        "changed",
    )


def run_summary(consumer_lines: DataFrame, queue_lines: DataFrame) -> DataFrame:
    """Count lines, deliveries and error lines per run, including runs with no deliveries."""
    return (
        union_transports(
            consumer_log.parse(consumer_lines), queue_log.parse(queue_lines)
        )
        .groupBy("transport", "run_id", "log_file")
        .agg(count("*").alias("lines"), *_line_stats_aggs())
        .groupBy("transport", "run_id")
        .agg(
            F.sum("lines").alias("total_lines"),
            count("*").alias("log_files"),
            F.sum("mails").alias("mails"),
            F.sum("error_lines").alias("error_lines"),
        )
        .withColumn(
            "error_rate", ratio("error_lines", col("error_lines") + col("mails"))
        )
    )


def _line_stats_aggs() -> list[Column]:
    return [
        *latency_aggregates(),
        count_if("is_error").alias("error_lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    ]


def _cross_file_aggs() -> list[Column]:
    return [
        *latency_merge_aggregates(),
        F.sum("error_lines").alias("error_lines"),
        F.min(struct("log_file", "first_line")).alias("first_seen"),
    ]


def _priority_rows(per_lane: DataFrame) -> DataFrame:
    priority = col("lane").alias("priority")
    return per_lane.filter(col("lane") != OTHER).select(
        "run_id", priority, *report_latency_columns()
    )


def _last_setting(lane: str) -> Column:
    setting = struct("log_file", "last_line", "concurrency")
    return F.max(when(col("setting_lane") == lane, setting))


def _concurrency_of_subject() -> Column:
    """Select the concurrency from the `high` or `low` column based on the subject's lane."""
    lane = subject_lane("subject")
    settings = (when(lane == name, col(name)["concurrency"]) for name in PRIORITY_LANES)
    return coalesce(*settings, lit(UNKNOWN)).alias("concurrency")


def subject_report_asof_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report queue lag by the concurrency in effect when each mail was logged."""
    return subject_report_asof(read_table(spark, data_dir, "queue_log"))


def lane_settings_last_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each queue run's last concurrency per lane, and whether it changed."""
    return latest_lane_settings(read_table(spark, data_dir, "queue_log"))


def run_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, deliveries and error lines of every logged run."""
    return run_summary(*read_tables(spark, data_dir, "consumer_log", "queue_log"))
