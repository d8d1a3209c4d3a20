"""Detect sustained latency shifts in long runs.

Deliveries are aggregated to one median per lane and hour, which is robust to stuck mails. A lane's
baseline is the median of its hourly values and its noise is their median absolute deviation (MAD),
both on a log scale. A rolling median then removes single-hour spikes but preserves step changes.
All stages after the hourly aggregation process at most 24 rows per lane and day.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    get,
    greatest,
    lag,
    lit,
    ln,
    median,
    percentile,
    rint,
    shiftright,
    size,
    sort_array,
    sqrt,
    unix_millis,
    when,
)

from lanemeter.functions.numbers import DAY_MS, HOUR_MS, floor_to_multiple
from lanemeter.parsing.transports import union_transports, entry_time
from lanemeter.sources.deliveries import read_queue_deliveries, read_topic_deliveries

_SERIES_KEYS = ["transport", "run_id", "lane"]
_MAD_TO_SIGMA = 1.4826
# Ratio of the median's standard error to the mean's, for normally distributed values.
_MEDIAN_STD_ERROR_FACTOR = math.sqrt(math.pi / 2)
_SMOOTHING_RADIUS = 2
_BINS_PER_LOG_UNIT = 50

NORMAL = "normal"
SLOWER = "slower"
FASTER = "faster"


def latencies_with_send_time(
    topic_deliveries: DataFrame, queue_deliveries: DataFrame
) -> DataFrame:
    """Union topic and queue deliveries, deriving `sent_ms` for queue rows from the logged time."""
    utc_timestamp = concat(entry_time(), lit("Z")).try_cast("timestamp")
    queue_deliveries = queue_deliveries.withColumn(
        "sent_ms", unix_millis(utc_timestamp)
    )
    deliveries = union_transports(topic_deliveries, queue_deliveries)
    return deliveries.select(*_SERIES_KEYS, "sent_ms", "latency_ms")


def detect_latency_shifts(
    latencies: DataFrame,
    min_run_ms: int = DAY_MS,
    min_hours: int = 4,
    min_factor: float = 1.3,
    sigmas: float = 1.5,
    false_alarm_rate: float = 0.01,
) -> DataFrame:
    """Segment each lane of a long run into normal periods and sustained slower or faster ones.

    Args:
        latencies: Output of `latencies_with_send_time`. Negative latencies are caused by clock
            skew and are dropped.
        min_run_ms: Minimum time a lane must have been sending to establish a baseline.
        min_hours: Minimum number of hours with deliveries in a shift. Idle hours do not end it.
        min_factor: Minimum change factor that counts as a shift, however low the lane's noise.
        sigmas: Minimum deviation of the smoothed level from the baseline, in units of hourly noise.
        false_alarm_rate: Upper bound on the probability of detecting any shift in a lane whose
            hours are in random order, assuming approximately normal noise.

    Returns:
        One row per `period` with its `direction`, `start_ms`, `end_ms`, `hours` and `mails`
        counts, the lane's baseline `normal_ms`, the period's `typical_ms`, and their ratio `factor`.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    level = col("level")
    baseline = col("normal")
    neighbours = col("nearby")
    noise = _MAD_TO_SIGMA * median(F.abs(level - baseline)).over(series_window)
    rolling_window = series_window.orderBy("hour").rowsBetween(
        -_SMOOTHING_RADIUS, _SMOOTHING_RADIUS
    )
    hourly_stats = (
        _hourly_log_medians(latencies)
        .withColumn(
            "span_ms",
            F.max("end_ms").over(series_window) - F.min("start_ms").over(series_window),
        )
        .filter(col("span_ms") >= min_run_ms)
        .withColumn("normal", median(level).over(series_window))
        .withColumn("noise", noise)
        .withColumn(
            "margin", greatest(sigmas * col("noise"), lit(math.log(min_factor)))
        )
        .withColumn("all_hours", count("*").over(series_window))
        .withColumn("nearby", sort_array(collect_list(level).over(rolling_window)))
    )

    # For an even-sized window, both middle values must lie beyond the margin.
    lower_median = get(neighbours, shiftright(size(neighbours) - 1, 1))
    upper_median = get(neighbours, shiftright(size(neighbours), 1))
    candidate_direction = (
        when(lower_median - baseline > col("margin"), SLOWER)
        .when(baseline - upper_median > col("margin"), FASTER)
        .otherwise(NORMAL)
    )
    segment_window = Window.partitionBy(*_SERIES_KEYS, "stretch")
    hours = count("*").over(segment_window)
    deviation = F.abs(median(level).over(segment_window) - baseline)
    # Multiple-testing correction: split the rate across all lengths, starts and both directions.
    alpha = (
        false_alarm_rate * min_hours / (hours * (hours + 1)) / (2 * col("all_hours"))
    )
    critical_value = (
        _MEDIAN_STD_ERROR_FACTOR * col("noise") * sqrt(-2 * ln(alpha) / hours)
    )
    is_sustained_shift = (hours >= min_hours) & (deviation > critical_value)
    return (
        hourly_stats.withColumn("leaning", candidate_direction)
        .withColumn("stretch", _segment_number("leaning"))
        .withColumn(
            "direction", when(is_sustained_shift, col("leaning")).otherwise(NORMAL)
        )
        .withColumn("period", _segment_number("direction"))
        .groupBy(*_SERIES_KEYS, "period", "direction")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            count("*").alias("hours"),
            F.sum("mails").alias("mails"),
            exp(F.max(baseline)).alias("normal_ms"),
            exp(median(level)).alias("typical_ms"),
        )
        .withColumn("factor", col("typical_ms") / col("normal_ms"))
    )


def _hourly_log_medians(latencies: DataFrame) -> DataFrame:
    """Compute the median log latency per hour from a histogram with 2% wide bins."""
    bin_index = rint(ln(greatest("latency_ms", lit(1))) * _BINS_PER_LOG_UNIT).alias(
        "step"
    )
    return (
        latencies.filter(col("latency_ms") >= 0)
        .groupBy(
            *_SERIES_KEYS,
            floor_to_multiple("sent_ms", HOUR_MS).alias("hour"),
            bin_index
        )
        .agg(
            count("*").alias("mails"),
            F.min("sent_ms").alias("start_ms"),
            F.max("sent_ms").alias("end_ms"),
        )
        .groupBy(*_SERIES_KEYS, "hour")
        .agg(
            F.sum("mails").alias("mails"),
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            (percentile("step", 0.5, col("mails")) / _BINS_PER_LOG_UNIT).alias("level"),
        )
        .filter(col("start_ms").isNotNull())
    )


def _segment_number(column: str) -> Column:
    """Number each lane's segments of consecutive equal values in time order, starting at 1."""
    window = Window.partitionBy(*_SERIES_KEYS).orderBy("hour")
    return count_if(~col(column).eqNullSafe(lag(column).over(window))).over(window)


def latency_shift_detection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each long run's baseline latency and flag the periods in which it shifted."""
    deliveries = read_topic_deliveries(spark, data_dir), read_queue_deliveries(
        spark, data_dir
    )
    return detect_latency_shifts(latencies_with_send_time(*deliveries))
