"""Sessionization and settings drift detection for topic consumers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    desc,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from lanemeter.functions.lanes import DESTINATION_SUFFIX
from lanemeter.operators.frames import evaluate_once
from lanemeter.operators.running import BLOCK_BITS, min_of, with_running_aggregates
from lanemeter.parsing import consumer_log
from lanemeter.session import checkpointed
from lanemeter.sources.tables import read_table, read_tables

_FILE_KEYS = ["run_id", "log_file"]
_CONSUMER_KEYS = [*_FILE_KEYS, "topic", "consumer"]

# Event types in their sort order within a line. This order makes a session ignore any delivery
# or shutdown on its own start line.
_DELIVERY, _SHUTDOWN, _START = range(3)


def consumer_sessions(lines: DataFrame) -> DataFrame:
    """Build consumer sessions, each from a start line to a restart, shutdown or end of file.

    A lookahead tags each start and delivery event with the line that ends its session.
    Grouping by that line avoids a range join.
    """
    line_no = col("line_no")
    is_start = col("kind") == _START
    next_shutdown = min_of(when(col("kind") == _SHUTDOWN, line_no))
    next_start = min_of(when(is_start, line_no))
    lookahead = {"order": ["line_no", "kind"], "exclusive": True, "descending": True}
    events = checkpointed(_merge_deliveries(_extract_events(lines)))
    events = with_running_aggregates(
        events, _FILE_KEYS, measures={"shutdown": next_shutdown}, **lookahead
    )
    events = with_running_aggregates(
        events, _CONSUMER_KEYS, measures={"restart": next_start}, **lookahead
    )

    end_line = least("restart", "shutdown")
    end_reason = when(end_line.isNull(), "open").when(
        end_line == col("restart"), "restarted"
    )
    in_session = end_line.isNull() | (line_no < end_line)
    session_keys = ["ending", "end_line_no"]
    return (
        events.withColumns(
            {"ending": end_reason.otherwise("graceful"), "end_line_no": end_line}
        )
        .groupBy(*_CONSUMER_KEYS, *session_keys)
        .agg(
            F.max(when(is_start, line_no)).alias("line_no"),
            F.sum(when(in_session, col("mails"))).alias("mails"),
            F.max(when(in_session, col("max_ms"))).alias("max_latency_ms"),
        )
        .filter(line_no.isNotNull())
        .select(
            *_FILE_KEYS,
            "line_no",
            "topic",
            "consumer",
            *session_keys,
            "mails",
            "max_latency_ms"
        )
    )


def _extract_events(lines: DataFrame) -> DataFrame:
    """Return one row per delivery, shutdown or start; a concatenated line can contain all three."""
    parsed = evaluate_once(
        consumer_log.parse(lines), start=consumer_log.parse_consumer_start()
    )
    placeholder = lit("")
    delivery = when(col("latency_ms").isNotNull(), struct("topic", "consumer"))
    shutdown = when(
        col("line_text").contains(consumer_log.SHUTDOWN_MARKER),
        struct(placeholder.alias("topic"), placeholder.alias("consumer")),
    )
    start = when(col("start").isNotNull(), struct("start.topic", "start.consumer"))
    exploded_events = posexplode(array(delivery, shutdown, start)).alias("kind", "who")
    latency = when(col("kind") == _DELIVERY, col("latency_ms"))
    return (
        parsed.select(*_FILE_KEYS, "line_no", "latency_ms", exploded_events)
        .filter(col("who").isNotNull())
        .select(*_FILE_KEYS, "line_no", "kind", "who.*", latency.alias("latency_ms"))
    )


def _merge_deliveries(events: DataFrame) -> DataFrame:
    """Aggregate each consumer's deliveries between starts or shutdowns into `mails` and `max_ms`.

    Pre-aggregating within blocks of lines reduces the input to the cross-block lookahead.
    """
    block_keys = [*_FILE_KEYS, "block"]
    desc_window = Window.partitionBy(*block_keys).orderBy(desc("line_no"))
    boundary = F.min(when(col("kind") != _DELIVERY, col("line_no"))).over(desc_window)
    return (
        events.withColumn("block", shiftright("line_no", BLOCK_BITS))
        .withColumn("boundary", boundary)
        .withColumn("on_boundary", col("boundary") == col("line_no"))
        .groupBy(*block_keys, "boundary", "on_boundary", "kind", "topic", "consumer")
        .agg(
            F.max("line_no").alias("line_no"),
            count("latency_ms").alias("mails"),
            F.max("latency_ms").alias("max_ms"),
        )
        .select(*_CONSUMER_KEYS, "line_no", "kind", "mails", "max_ms")
    )


def detect_settings_drift(
    lines: DataFrame, runs: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Compare consumer startup settings against the scenario for each run and lane."""
    startup_settings = (
        evaluate_once(lines, start=consumer_log.parse_consumer_start())
        .filter(col("start").isNotNull())
        .select("run_id", "start.*")
        .groupBy("run_id", "topic")
        .agg(
            count_distinct("consumer").alias("consumers"),
            array(F.min("batch"), F.max("batch")).alias("batches"),
            array(F.min("wait_ms"), F.max("wait_ms")).alias("waits"),
        )
    )
    in_lane = col("topic") == concat("lane", lit(DESTINATION_SUFFIX))

    def has_drift(min_max_col: str, expected_col: str) -> Column:
        is_mismatch = in_lane & (col(min_max_col) != array(expected_col, expected_col))
        return when(col(expected_col).isNotNull(), bool_or(is_mismatch))

    started_consumers = F.sum(when(in_lane, col("consumers")).otherwise(0))
    return (
        startup_settings.join(runs, "run_id")
        .join(scenarios, ["test_id", "scenario_no"])
        .groupBy("run_id", "lane", "consumer_count", "batch_size", "poll_ms")
        .agg(
            started_consumers.alias("started_consumers"),
            (started_consumers != col("consumer_count")).alias("consumers_differ"),
            has_drift("batches", "batch_size").alias("batch_differs"),
            has_drift("waits", "poll_ms").alias("wait_differs"),
        )
        .drop("consumer_count", "batch_size", "poll_ms")
    )


def consumer_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List consumer sessions, distinguishing graceful shutdowns from restarts and kills."""
    return consumer_sessions(read_table(spark, data_dir, "consumer_log"))


def settings_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose consumer startup settings differ from their scenario."""
    return detect_settings_drift(
        *read_tables(spark, data_dir, "consumer_log", "test_runs", "scenarios")
    )
