"""Mergeable latency statistics: `mails`, `sum_ms` and `max_ms`.

Statistics for any two sets of deliveries merge exactly, so every report supports map-side
aggregation, multi-stage rollups and incremental updates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lanemeter.functions.numbers import exact_sum, printed_seconds, ratio

LATENCY_STATS_SCHEMA = "mails BIGINT, sum_ms DECIMAL(38,0), max_ms BIGINT"


def latency_aggregates() -> list[Column]:
    """Return count, sum and max aggregates over a group's non-null `latency_ms` values."""
    latency = col("latency_ms")
    return [
        count(latency).alias("mails"),
        exact_sum(latency).alias("sum_ms"),
        F.max(latency).alias("max_ms"),
    ]


def latency_merge_aggregates() -> list[Column]:
    """Return aggregates that merge a group's partial latency statistics."""
    return [
        F.sum("mails").alias("mails"),
        F.sum("sum_ms").alias("sum_ms"),
        F.max("max_ms").alias("max_ms"),
    ]


def mean_ms() -> Column:
    """Compute the unrounded mean from the latency statistics, as `avg_ms`."""
    return ratio("sum_ms", "mails").alias("avg_ms")


def report_latency_columns() -> list[Column]:
    """Return the mean and max latency in seconds, rounded for reports, as `avg_s` and `max_s`."""
    return [
        printed_seconds(mean_ms()).alias("avg_s"),
        printed_seconds(col("max_ms")).alias("max_s"),
    ]
