"""Log parsing helpers shared by the topic and queue transports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from lanemeter.functions.text import first_match
from lanemeter.operators.frames import union_all

TOPIC, QUEUE = "topic", "queue"

# Captures the timestamp and log level at the start of a log entry.
ENTRY_PREFIX_PATTERN = r"\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) ([A-Z]+) "


def union_transports(topic_df: DataFrame, queue_df: DataFrame) -> DataFrame:
    """Union topic and queue rows, adding a `transport` column that identifies the source."""
    return union_all(
        df.withColumn("transport", lit(transport))
        for transport, df in ((TOPIC, topic_df), (QUEUE, queue_df))
    )


def entry_time() -> Column:
    """Extract the raw timestamp string, or null if the line does not start a log entry."""
    return first_match("line_text", ENTRY_PREFIX_PATTERN, 1)


def entry_level() -> Column:
    """Extract the log level, or null if the line does not start a log entry."""
    return first_match("line_text", ENTRY_PREFIX_PATTERN, 2)
