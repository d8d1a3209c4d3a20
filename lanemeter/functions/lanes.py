"""Map topics, queues and subjects to priority lanes and chart labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    substr,
    substring,
    substring_index,
    upper,
    when,
)

HIGH, LOW, OTHER = "high", "low", "other"
PRIORITY_LANES = (HIGH, LOW)
LANES = (HIGH, LOW, OTHER)

# Appended to a lane name to form its topic or queue name.
DESTINATION_SUFFIX = "-priority-mails"


def topic_lane(name: Column | str) -> Column:
    """Return the lane for a topic or queue name using a case-insensitive prefix match."""
    lowered = lower(name)
    return (
        when(lowered.startswith(HIGH), HIGH)
        .when(lowered.startswith(LOW), LOW)
        .otherwise(OTHER)
    )


def lane_of(name: str) -> str:
    """Return the lane for a Python string, using the same rules as `topic_lane`."""
    return next(
        (lane for lane in PRIORITY_LANES if name.lower().startswith(lane)), OTHER
    )


def is_in_lane(name: str, lane: str) -> Column:
    """Return whether the topic or queue in column `name` belongs to the lane.

    The prefix filter is logically redundant, but it can be pushed down to Parquet, where
    column statistics allow the files of other lanes to be skipped.
    """
    starts_with = col(name).startswith
    if lane == OTHER:
        prefix_filter = ~starts_with(HIGH) & ~starts_with(LOW)
    else:
        prefix_filter = starts_with(lane[0]) | starts_with(lane[0].upper())
    return prefix_filter & (topic_lane(name) == lane)


def subject_lane(subject: Column | str) -> Column:
    """Return a subject's lane by case-insensitive substring match: VIP is high, STANDARD is low."""
    lowered = lower(subject)
    return (
        when(lowered.contains("vip"), HIGH)
        .when(lowered.contains("standard"), LOW)
        .otherwise(OTHER)
    )


def consumer_label(topic: Column | str, consumer: Column | str) -> Column:
    """Return a consumer's chart legend label, such as `High: 3`."""
    prefix = substring_index(topic, "-", 1)
    return concat(
        upper(substring(prefix, 1, 1)),
        lower(substr(prefix, lit(2))),
        lit(": "),
        consumer,
    )


def subject_label(subject: Column) -> Column:
    """Return a subject's chart legend label, abbreviating STANDARD to STD."""
    return when(subject == "STANDARD", "STD").otherwise(subject)
