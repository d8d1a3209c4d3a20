"""Point-in-interval range joins on integers, implemented as equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    least,
    length,
    lit,
    sequence,
    shiftright,
    try_subtract,
)

_BITS_PER_LEVEL = 4
_WIDEST_LEVEL = 60


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    low: str,
    high: str,
    point: str,
) -> DataFrame:
    """Inner join on equal `keys` and `low <= point <= high`.

    Joining on the keys alone would produce a Cartesian product per key. Instead, each range is
    covered by at most 17 grid cells, whose size is a power of 16 chosen from the range's width.
    Each point is looked up once per cell size in use, of which there are at most 16.
    """
    grid_ranges = _with_grid_level(ranges, low, high)
    range_cells = grid_ranges.withColumn(
        "_cell", explode(sequence(_cell(low), _cell(high)))
    )
    point_cells = (
        points.withColumn("_levels", grid_ranges.agg(collect_set("_level")).scalar())
        .withColumn("_level", explode_outer("_levels"))
        .withColumn("_cell", _cell(point))
    )
    # Force a sort-merge join: Spark's size estimates ignore explode, so auto-broadcast is unsafe.
    return (
        range_cells.hint("merge")
        .join(point_cells, [*keys, "_level", "_cell"])
        .filter(col(point).between(col(low), col(high)))
        .drop("_levels", "_level", "_cell")
    )


def range_partial_aggregates(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    low: str,
    high: str,
    point: str,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Split each range into aligned grid cells and compute `agg_exprs` over each cell's points.

    Merging a range's partial aggregates gives its totals without joining it to every point. A range
    has at most 30 cells per power of 16, regardless of its point count or of overlapping ranges.
    """

    def explode_levels(max_level: Column) -> Column:
        return explode(sequence(lit(0), max_level, lit(_BITS_PER_LEVEL)))

    def is_in_range(cell: Column, level: Column) -> Column:
        cell_start = call_function("shiftleft", cell, level)
        low_mask = bitwise_not(
            call_function("shiftleft", lit(-1).cast("bigint"), level)
        )
        return (cell_start >= col(low)) & (cell_start.bitwiseOR(low_mask) <= col(high))

    grid_ranges = _with_grid_level(ranges, low, high).withColumnRenamed(
        "_level", "_top"
    )
    cell, level = col("_cell"), col("_level")
    margin = least(try_subtract(_cell(high), _cell(low)), lit(1 << _BITS_PER_LEVEL))
    boundary_cells = array_union(
        sequence(_cell(low), _cell(low) + margin),
        sequence(_cell(high) - margin, _cell(high)),
    )
    parent_in_range = is_in_range(
        shiftright(cell, _BITS_PER_LEVEL), level + _BITS_PER_LEVEL
    )
    range_cells = (
        grid_ranges.withColumn("_level", explode_levels(col("_top")))
        .withColumn("_cell", explode(boundary_cells))
        .filter(is_in_range(cell, level) & ((level == col("_top")) | ~parent_in_range))
    )
    cell_aggs = (
        points.withColumn("_top", grid_ranges.agg(F.max("_top")).scalar())
        .withColumn("_level", explode_levels(col("_top")))
        .groupBy(*keys, "_level", _cell(point).alias("_cell"))
        .agg(*agg_exprs)
    )
    joined = range_cells.hint("merge").join(cell_aggs, [*keys, "_level", "_cell"])
    return joined.drop("_top", "_level", "_cell")


def _with_grid_level(ranges: DataFrame, low: str, high: str) -> DataFrame:
    width_digits = length(F.hex(try_subtract(high, low)))
    level = coalesce((width_digits - 1) * _BITS_PER_LEVEL, lit(_WIDEST_LEVEL))
    return ranges.filter(col(low) <= col(high)).withColumn("_level", level)


def _cell(col_name: str) -> Column:
    return call_function("shiftright", col(col_name).cast("bigint"), col("_level"))
