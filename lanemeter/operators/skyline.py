"""Skyline (Pareto frontier) computation over three cost dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    when,
)

from lanemeter.operators.running import min_of, with_running_aggregates
from lanemeter.session import checkpointed

_SIGN_BIT = 63


def skyline(
    points: DataFrame,
    keys: Sequence[str],
    first: Sequence[str],
    second: str,
    third: str,
    block_bits: int,
) -> DataFrame:
    """Return the distinct non-dominated points of each group.

    A point is dominated if another is less than or equal to it in all three costs. `first` is an
    `order` as in `with_running_aggregates`, `second` is any sortable column and `third` is a
    BIGINT. None may be null.

    With two costs, a point is dominated if its second cost is at least the running minimum over
    the preceding points, ordered by the first. The third cost is reduced to that case bit by bit:
    two different values share a prefix up to a bit where the lower has 0 and the higher has 1. Each
    point is therefore compared in one prefix group per bit, where points with 0 can dominate those
    with 1, and in one group with equal third cost. The work scales with the number of points rather
    than pairs, regardless of the size of the skyline.
    """
    point_cols = [*keys, *first, second, third]
    distinct = points.select(*point_cols).distinct()
    candidates = checkpointed(_prune_dominated(distinct, [*keys, third], first, second))
    cost = col(third)
    highest_bit = candidates.agg(F.max(length(F.bin(cost)) - 1)).scalar()
    exploded = (
        candidates.withColumn("_highest_bit", highest_bit)
        .select(*point_cols, explode(sequence(lit(-1), "_highest_bit")).alias("_bit"))
        .withColumn("_prefix", _prefix(cost, col("_bit")))
    )

    is_tie_group = col("_bit") < 0
    bit_is_set = bit_get(cost, greatest("_bit", lit(0))) == 1
    is_higher = bit_is_set != (col("_bit") == _SIGN_BIT)
    with_running_min = with_running_aggregates(
        exploded,
        [*keys, "_bit", "_prefix"],
        [*first, second, third],
        {"_best": min_of(when(is_tie_group | ~is_higher, col(second)))},
        exclusive=True,
        block_bits=block_bits,
    )
    is_dominated = (is_tie_group | is_higher) & (col("_best") <= col(second))
    counts = with_running_min.groupBy(*point_cols).agg(
        count_if(is_dominated).alias("_defeats")
    )
    return counts.filter(col("_defeats") == 0).drop("_defeats")


def _prune_dominated(
    points: DataFrame, group_cols: Sequence[str], first: Sequence[str], second: str
) -> DataFrame:
    """Drop points dominated within a hash bucket of their group, which removes most points."""
    num_buckets = points.sparkSession.sparkContext.defaultParallelism
    bucket = pmod(F.hash(*points.columns), lit(num_buckets))
    window = Window.partitionBy(*group_cols, bucket).orderBy(*first, second)
    running_min = F.min(second).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_candidate = coalesce(col(second) < running_min, lit(True))
    return (
        points.withColumn("_unbeaten", is_candidate)
        .filter("_unbeaten")
        .drop("_unbeaten")
    )


def _prefix(value: Column, bit: Column) -> Column:
    """Return the bits of `value` above position `bit`."""
    return when(bit == _SIGN_BIT, 0).otherwise(
        call_function("shiftright", value, bit + 1)
    )
