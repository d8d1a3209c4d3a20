"""Gap-based sessionization for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lanemeter.functions.numbers import floor_to_multiple
from lanemeter.operators.running import max_of, with_running_aggregates, sum_of

_CELLS_PER_BLOCK_BITS = 12


def session_cell(event_time: Column | str, max_gap: int) -> Column:
    """Return a time bucket key such that events in a bucket are at most `max_gap` apart.

    Events in the same bucket always share a session, so they can be pre-aggregated before sorting.
    """
    return floor_to_multiple(event_time, max_gap + 1).alias("cell")


def assign_session_numbers(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: int
) -> DataFrame:
    """Add `session_no`, numbered from 1 within each group.

    An interval opens a new session if it starts more than `max_gap` after all earlier intervals
    have ended. Intervals may overlap, so stored sessions can be merged with new events.
    """
    block_bits = max_gap.bit_length() + _CELLS_PER_BLOCK_BITS
    with_max_end = with_running_aggregates(
        intervals,
        keys,
        [start],
        {"_reach": max_of(end)},
        exclusive=True,
        block_bits=block_bits,
    )
    continues_session = coalesce(col(start) - max_gap <= col("_reach"), lit(False))
    # Among intervals with the same start, the one that opens the session must sort first.
    sessionized = with_running_aggregates(
        with_max_end.withColumn("_continues", continues_session).drop("_reach"),
        keys,
        [start, "_continues"],
        {"session_no": sum_of((~col("_continues")).cast("int"))},
        block_bits=block_bits,
    )
    return sessionized.drop("_continues")
