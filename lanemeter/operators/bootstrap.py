"""Bootstrap confidence intervals for group means, without collecting a group into one task.

Sampling n values with replacement is equivalent to allocating the n draws across the slices of
the group's histogram and then sampling within each slice. The first step needs only the slice
sizes; the second needs only one slice.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    pandas_udf,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from lanemeter.session import checkpointed

_VALUES_PER_SLICE_BITS = 12


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the percentile confidence interval (`low`, `high`) for the mean of a BIGINT column.

    Sampling is determined by the keys, the data and `seed`, so the result does not depend on
    partitioning or task retries.
    """

    @pandas_udf("array<array<bigint>>")
    def allocate_draws(sizes: pd.Series, seeds: pd.Series) -> pd.Series:
        allocations = [
            list(_create_rng(s).multinomial(n.sum(), n / n.sum(), resamples).T.copy())
            for n, s in zip(sizes, seeds)
        ]
        return pd.Series(allocations)

    @pandas_udf("array<double>")
    def resample_sums(
        values: pd.Series, counts: pd.Series, allocations: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        sums = [
            (_create_rng(s).multinomial(allocation, c / c.sum()) * v.astype(float)).sum(
                axis=1
            )
            for v, c, allocation, s in zip(values, counts, allocations, seeds)
        ]
        return pd.Series(sums)

    slices = checkpointed(
        df.groupBy(*keys, col(value_col).alias("value"))
        .agg(count("*").alias("times"))
        .groupBy(*keys, shiftright("value", _VALUES_PER_SLICE_BITS).alias("slice"))
        .agg(
            F.sum("times").alias("size"),
            sort_array(collect_list(struct("value", "times"))).alias("bars"),
        )
    )
    allocations = (
        slices.groupBy(*keys)
        .agg(
            F.sum("size").alias("draws"),
            sort_array(collect_list(struct("slice", "size"))).alias("slices"),
        )
        .select(
            *keys,
            "draws",
            col("slices.slice").alias("slice"),
            allocate_draws("slices.size", xxhash64(*keys, lit(seed))).alias("hand"),
        )
        .select(*keys, "draws", inline(arrays_zip("slice", "hand")))
    )
    sums = resample_sums(
        "bars.value", "bars.times", "hand", xxhash64(*keys, "slice", lit(seed))
    )
    totals = aggregate(
        collect_list("sums"),
        array_repeat(lit(0.0), resamples),
        lambda acc, slice_sums: zip_with(acc, slice_sums, lambda a, b: a + b),
    )
    # Spark would plan the join and its partitions from the small input, ignoring resampling cost.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    tail_rank = max(1, round(resamples * (1 - confidence) / 2))
    return (
        slices.repartition(num_partitions, *keys, "slice")
        .join(allocations.hint("merge"), [*keys, "slice"])
        .select(*keys, "draws", sums.alias("sums"))
        .groupBy(*keys, "draws")
        .agg(sort_array(totals).alias("totals"))
        .select(
            *keys,
            (element_at("totals", tail_rank) / col("draws")).alias("low"),
            (element_at("totals", -tail_rank) / col("draws")).alias("high"),
        )
    )


def _create_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(int(seed) % 2**64)
