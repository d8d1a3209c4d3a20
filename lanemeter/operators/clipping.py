"""Sigma clipping: iteratively remove outliers using exact arithmetic.

A group's retained values always form an interval, so clipping operates on a histogram. It stays
distributed, and each pass is one map-side aggregation over the groups that have not converged.
"""

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pandas_udf, shiftright, struct

from lanemeter.functions.numbers import ratio
from lanemeter.operators.frames import union_all
from lanemeter.operators.joins import broadcast_if_small
from lanemeter.session import checkpointed


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: int, max_passes: int
) -> DataFrame:
    """Sigma-clip a BIGINT column per group until convergence, for at most `max_passes` passes.

    Each pass drops values strictly more than `sigmas` population standard deviations from the
    mean. The result has the group's `size`, the number of `passes` that dropped values, and the
    count (`kept`), `mean` and maximum (`highest`) of the remaining values.
    """
    keys = list(keys)
    histogram = checkpointed(
        df.groupBy(*keys, col(value_col).alias("value")).agg(
            F.count("*").alias("times")
        )
    )

    @pandas_udf("low BIGINT, high BIGINT")
    def compute_next_bounds(moments: pd.DataFrame) -> pd.DataFrame:
        intervals = []
        for m in moments.itertuples():
            sum_squares = (int(m.upper) << 64) + (int(m.mixed) << 33) + int(m.lower)
            low, high = _clip_bounds(m.kept, int(m.total), sum_squares, sigmas)
            intervals.append((max(low, m.lowest), min(high, m.highest)))
        return pd.DataFrame(intervals, columns=["low", "high"])

    finished, remaining = [], histogram
    for passes in range(max_passes + 1):
        state = checkpointed(
            remaining.groupBy(*keys)
            .agg(_moments().alias("moments"))
            .select(*keys, "moments.*", compute_next_bounds("moments").alias("next"))
            .withColumns({"passes": lit(passes), "mean": ratio("total", "kept")})
        )
        has_outliers = (col("next.low") > col("lowest")) | (
            col("next.high") < col("highest")
        )
        should_continue = has_outliers & lit(passes < max_passes)
        finished.append(state.where(~should_continue))
        intervals = state.where(should_continue).select(*keys, "next.*")
        interval_count = intervals.count()
        if not interval_count:
            break
        remaining = histogram.join(
            broadcast_if_small(intervals, interval_count), keys
        ).where(col("value").between(col("low"), col("high")))
    sizes = histogram.groupBy(*keys).agg(F.sum("times").alias("size"))
    clipped = union_all(finished).join(sizes, keys)
    return clipped.select(*keys, "size", "passes", "kept", "mean", "highest")


def _clip_bounds(
    count: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the inclusive integer bounds of the values to retain.

    A value v is retained if (count * v - total)^2 <= sigmas^2 * (count * sum_squares - total^2).
    """
    scaled_radius = math.isqrt(sigmas**2 * (count * sum_squares - total**2))
    return -((scaled_radius - total) // count), (total + scaled_radius) // count


def _moments() -> Column:
    """Aggregate a histogram's moments, squaring in 32-bit halves to avoid decimal overflow."""
    value = col("value")
    high_bits = shiftright(value, 32).cast("decimal(10,0)")
    low_bits = value.bitwiseAND(0xFFFFFFFF).cast("decimal(10,0)")
    frequency = col("times").cast("decimal(16,0)")
    return struct(
        F.sum("times").alias("kept"),
        F.sum(frequency * value).alias("total"),
        F.sum(frequency * high_bits * high_bits).alias("upper"),
        F.sum(frequency * high_bits * low_bits).alias("mixed"),
        F.sum(frequency * low_bits * low_bits).alias("lower"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
