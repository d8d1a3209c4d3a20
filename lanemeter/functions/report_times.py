"""Unweighted means of the rounded times in report rows, derived from exact sums and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lanemeter.functions.numbers import mean_sort_key, mean_seconds


def time_aggregates() -> list[Column]:
    """Return aggregates for the report row count (`points`) and the sums of `avg_s` and `max_s`."""
    return [
        count("*").alias("points"),
        F.sum("avg_s").alias("sum_avg_s"),
        F.sum("max_s").alias("sum_max_s"),
    ]


def time_merge_aggregates() -> list[Column]:
    """Return aggregates that merge partial results from `time_aggregates`."""
    return [F.sum(name).alias(name) for name in ("points", "sum_avg_s", "sum_max_s")]


def mean_time(time_col: str) -> Column:
    """Compute the mean of `avg_s` or `max_s` from its totals, as `mean_avg_s` or `mean_max_s`."""
    return mean_seconds(col(f"sum_{time_col}"), col("points")).alias(f"mean_{time_col}")


def mean_time_sort_key(time_col: str) -> Column:
    """Return an exact sort key for the mean of `avg_s` or `max_s`."""
    return mean_sort_key(col(f"sum_{time_col}"), col("points"))


def unweighted_mean(time_col: str) -> Column:
    """Return a single-stage aggregate for the mean of a report time column."""
    return mean_seconds(F.sum(time_col), count(time_col))
