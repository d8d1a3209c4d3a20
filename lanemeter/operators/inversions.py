"""Count each point's inversions: the points after it in one ordering and before it in another.

No pairs are materialized. Points are range-partitioned into a grid of roughly equal-sized columns
and rows. Anything to the lower right of a point is then in the same column, in the same row and a
later column, or in a cell entirely below and to the right. The first two cases are counted within
a task, and the third is solved recursively on the much smaller table of cells.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from lanemeter.operators.joins import broadcast_if_small
from lanemeter.session import checkpointed

POINTS_PER_TASK = 500_000


def count_inversions(
    points: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    weight: str,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Add `inversions`: the total weight of the group's points with greater `x` and smaller `y`.

    Requires non-null numeric columns and at least one key. Duplicate points must already be merged
    into one row.
    """
    points = checkpointed(points.withColumn("inversions", lit(0).cast("bigint")))
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    return _count_on_grid(
        points, keys, x, y, weight, points_per_task, fewest_strips=parallelism
    )


def _count_on_grid(
    points: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    weight: str,
    points_per_task: int,
    fewest_strips: int = 1,
) -> DataFrame:
    num_points = points.count()
    target_partitions = max(fewest_strips, math.ceil(num_points / points_per_task))
    # Cap the cell count at a quarter of the point count so that the recursion terminates.
    num_partitions = max(1, min(target_partitions, math.isqrt(num_points) // 2))

    by_x, by_y = [*keys, x, y], [*keys, y, x]
    grid_columns = _count_within_tasks(
        points.repartitionByRange(num_partitions, *by_x), by_x, by_y, weight
    )
    if num_partitions == 1:
        return grid_columns

    # Range boundaries are sampled, so checkpoint each partitioning before using it downstream.
    grid_columns = checkpointed(
        grid_columns.withColumn("_column", spark_partition_id())
    )
    grid_rows = _count_within_tasks(
        grid_columns.repartitionByRange(num_partitions, *by_y),
        ["_column", *by_y],
        by_y,
        weight,
    )
    grid_points = checkpointed(grid_rows.withColumn("_row", spark_partition_id()))

    cells = grid_points.groupBy(col("_column").alias("x"), col("_row").alias("y")).agg(
        F.sum(weight).alias("weight"), lit(0).cast("bigint").alias("inversions")
    )
    cell_inversions = checkpointed(
        _count_on_grid(checkpointed(cells), [], "x", "y", "weight", points_per_task)
        .select("x", "y", "inversions")
        .toDF("_column", "_row", "_beyond")
    )
    return (
        grid_points.join(broadcast_if_small(cell_inversions), ["_column", "_row"])
        .withColumn("inversions", col("inversions") + col("_beyond"))
        .select(*points.columns)
    )


def _count_within_tasks(
    df: DataFrame, first_order: Sequence[str], second_order: Sequence[str], weight: str
) -> DataFrame:
    def add_inversions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdfs = list(batches)
        if pdfs:
            partition = pd.concat(pdfs, ignore_index=True)
            ranks = np.argsort(
                np.lexsort([partition[name] for name in reversed(second_order)])
            )
            partition["inversions"] += _weighted_inversion_counts(
                ranks, partition[weight].to_numpy()
            )
            yield partition

    return df.sortWithinPartitions(*first_order).mapInPandas(add_inversions, df.schema)


def _weighted_inversion_counts(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each position in a permutation, sum the weights of later positions with a lower rank.

    Processes one bit at a time, counting each pair at the highest bit in which its ranks differ.
    """
    size = len(ranks)
    result = np.zeros(size, dtype=np.int64)
    for bit in range((size - 1).bit_length()):
        order = np.argsort(ranks >> (bit + 1), kind="stable")
        grouped = ranks[order]
        is_upper = (grouped >> bit) & 1
        lower_cumsum = np.cumsum(weights[order] * (1 - is_upper))
        group_end = np.minimum(grouped | ((2 << bit) - 1), size - 1)
        result[order] += (lower_cumsum[group_end] - lower_cumsum) * is_upper
    return result
