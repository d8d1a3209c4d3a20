"""Write the outcomes of recorded send attempts as text logs.

Writes are idempotent per `batch` number. With `tag_runs`, each line is prefixed with its run ID so
that the report jobs can distinguish runs that share a log.
"""

from pyspark.sql import DataFrame, SparkSession

from lanemeter.plans.mails.requests import consumer_log_lines, queue_log_lines
from lanemeter.session import staged, new_scratch_path
from lanemeter.sinks.logs import append_log
from lanemeter.sources.tables import read_with_schema, table_path


def consumer_log_job(
    spark: SparkSession,
    records: str,
    attempts: str,
    log: str,
    batch: int = 0,
    tag_runs: bool = False,
) -> DataFrame:
    """Append a line for each topic send attempt to a consumer log."""
    input_dfs = read_with_schema(spark, records, "topic_mails"), read_with_schema(
        spark, attempts, "send_attempts"
    )
    lines = staged(consumer_log_lines(*input_dfs))
    append_log(lines, log, batch, tag_runs)
    return lines


def queue_log_job(
    spark: SparkSession,
    records: str,
    attempts: str,
    log: str,
    batch: int = 0,
    tag_runs: bool = False,
) -> DataFrame:
    """Append the lines for each queue send attempt to a queue log."""
    input_dfs = read_with_schema(spark, records, "queue_mails"), read_with_schema(
        spark, attempts, "send_attempts"
    )
    lines = staged(queue_log_lines(*input_dfs))
    append_log(lines, log, batch, tag_runs)
    return lines.drop("run_id")


def consumer_log_write_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outcome of every topic send attempt as a consumer log line."""
    input_paths = (
        table_path(data_dir, table) for table in ("topic_mails", "send_attempts")
    )
    return consumer_log_job(
        spark, *input_paths, new_scratch_path(spark, "consumer-log")
    )


def queue_log_write_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outcome of every queue send attempt as queue log lines."""
    input_paths = (
        table_path(data_dir, table) for table in ("queue_mails", "send_attempts")
    )
    return queue_log_job(spark, *input_paths, new_scratch_path(spark, "queue-log"))
