"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

LOG_LINES_SCHEMA = "run_id BIGINT, log_file STRING, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "consumer_log": LOG_LINES_SCHEMA,
    "queue_log": LOG_LINES_SCHEMA,
    "topic_mails": """
        mail_id BIGINT, run_id BIGINT, topic STRING, partition_no INT, offset_no BIGINT,
        mail_key STRING, payload STRING, published_at TIMESTAMP""",
    "queue_mails": """
        mail_id BIGINT, run_id BIGINT, queue_name STRING, sender STRING, recipient STRING,
        subject STRING, body STRING, created_at TIMESTAMP, enqueued_at TIMESTAMP""",
    "send_attempts": """
        mail_id BIGINT, attempt_no BIGINT, run_id BIGINT, consumer_no INT, batch_no BIGINT,
        started_at TIMESTAMP, finished_at TIMESTAMP, http_status INT, response_body STRING,
        error_text STRING""",
    "consumer_reports": """
        test_id BIGINT, report_no BIGINT, topic STRING, consumer STRING, total_mails BIGINT,
        avg_s DECIMAL(12,2), max_s DECIMAL(12,2), grand_total_mails BIGINT, total_errors BIGINT""",
    "subject_reports": """
        test_id BIGINT, report_no BIGINT, subject STRING, concurrency STRING,
        avg_s DECIMAL(12,2), max_s DECIMAL(12,2), total_mails BIGINT, total_errors BIGINT""",
    "report_files": """
        file_id BIGINT, test_id BIGINT, file_name STRING, uploaded_at TIMESTAMP,
        file_text STRING""",
    "scenarios": """
        test_id BIGINT, scenario_no BIGINT, lane STRING, first_report BIGINT, last_report BIGINT,
        num_mail BIGINT, load_mode STRING, partition_count INT, consumer_count INT,
        thread_count INT, batch_size INT, poll_ms INT, connect_timeout STRING,
        request_timeout STRING, replication INT, cpu_load STRING, memory_load STRING""",
    "test_runs": """
        run_id BIGINT, test_id BIGINT, scenario_no BIGINT, transport STRING,
        started_at TIMESTAMP""",
    "publish_requests": """
        request_id BIGINT, transport STRING, topic STRING, subject STRING, mail_count INT,
        requested_at TIMESTAMP""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in `data_dir`, which may be a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def is_table(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than raw text files."""
    return location.rstrip("/").endswith(".parquet")


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read `path` using the declared schema of `table_name`.

    Paths ending in `.csv`, such as manually maintained sheets, are read as CSV and all others as
    Parquet. A CSV header must match the table's columns; values that fail to parse become null.
    """
    reader = spark.read.schema(SCHEMAS[table_name])
    if path.rstrip("/").endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, escape='"')
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from `data_dir`."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
