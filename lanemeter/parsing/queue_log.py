"""Parse queue worker logs: deliveries, concurrency settings and errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, regexp_extract, when

from lanemeter.functions.lanes import subject_lane
from lanemeter.functions.text import SPACE, extract_field_value, first_match
from lanemeter.operators.frames import evaluate_once
from lanemeter.parsing.messages import DIGITS, WORD, LogMessagePattern

# Patterns for messages with data. Matching is case-insensitive and uses the first match in a line.
DELIVERY_MESSAGE = LogMessagePattern(
    pattern=rf"(?is)Subject:([^|]+)\|.*?Lag:{SPACE}*(\d+)ms",
    usual=rf"(?i:Subject:) {WORD} \| HTTP: 200 OK \| Lag: {DIGITS}(?=ms)",
)
SETTING_PATTERN = (
    rf"(?is)Starting{SPACE}+(High|Low)Consumers.*?Concurrency range:{SPACE}*([\d-]+)"
)


def is_error() -> Column:
    """Return whether a line is an error line. A delivery line can also be an error line."""
    return col("line_text").rlike("(?i)error")


def extract_labelled_field(label: str) -> Column:
    """Extract the trimmed text between the first `label:` and the next pipe; null if no match."""
    return extract_field_value(first_match("line_text", rf"(?i){label}:[^|]*(?=\|)"))


def with_settings(lines: DataFrame) -> DataFrame:
    """Add `setting_lane` and `concurrency`, which are null for lines without a setting.

    A setting is valid only if its lane is exactly `High` or `Low` (case-sensitive).
    """
    line = col("line_text")
    contains_lane = line.contains("High") | line.contains("Low")
    raw_lane = when(contains_lane, regexp_extract(line, SETTING_PATTERN, 1))
    with_raw_lane = evaluate_once(lines, _spelling=raw_lane)
    is_setting = col("_spelling").isin("High", "Low")
    return with_raw_lane.select(
        *lines.columns,
        when(is_setting, lower("_spelling")).alias("setting_lane"),
        when(is_setting, regexp_extract("line_text", SETTING_PATTERN, 2)).alias(
            "concurrency"
        ),
    )


def parse(lines: DataFrame) -> DataFrame:
    """Add the delivery fields `subject`, `lane` and `latency_ms`, plus `is_error`, to every line.

    The delivery fields are null unless the line has a non-negative lag that fits in a BIGINT.
    """
    subject = col("fields")[0]
    latency = col("fields")[1].try_cast("bigint")
    return DELIVERY_MESSAGE.extract(lines).select(
        *lines.columns,
        when(latency.isNotNull(), subject).alias("subject"),
        when(latency.isNotNull(), subject_lane(subject)).alias("lane"),
        latency.alias("latency_ms"),
        is_error().alias("is_error"),
    )


def deliveries(lines: DataFrame) -> DataFrame:
    """Return only the delivery lines, with the columns added by `parse`."""
    return parse(lines).filter(col("latency_ms").isNotNull())
