"""Running aggregates over groups of any size.

A window sends a whole group to one task, and a single run or log file can hold a third of all
rows. Here each group is cut into blocks of neighbouring positions. The window runs within a
block, and what the earlier blocks contribute is worked out from one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from lanemeter.functions.numbers import integer_divide

BLOCK_BITS = 14


@dataclass(frozen=True, eq=False)
class Measure:
    """A value with an associative way to aggregate it, over rows and over two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> Measure:
    """The sum so far; 0 before the first row."""
    return Measure(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def row_count() -> Measure:
    """The number of rows so far."""
    return sum_of(lit(1))


def max_of(value: Column | str) -> Measure:
    """The largest non-null value so far. With a `(position, value)` struct, the latest value."""
    return Measure(value, F.max, greatest)


def min_of(value: Column | str) -> Measure:
    """The smallest non-null value so far."""
    return Measure(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    *,
    position: str | None = None,
    exclusive: bool = False,
    descending: bool = False,
    totals: bool = False,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add each measure, aggregated over the rows of the group up to the current one.

    Args:
        rows: The input. Pass only columns that are needed afterwards; it is then computed once.
        keys: The columns that name a group. They must not be null.
        order: The order within a group.
        measures: The columns to add, by name.
        position: The column of `order`, by default its first, along which groups are cut. It is
            a whole number; neither it nor the columns before it may be null.
        exclusive: Leave the current row out of its own result.
        descending: Go from the last row to the first.
        totals: Also add `<name>_total`, the measure over the whole group.
        block_bits: A block spans `2 ** block_bits` positions.
    """
    direction = desc if descending else asc
    position = position or order[0]
    block_order = [*order[: order.index(position)], "_block"]
    block = [*keys, *block_order]
    spread = (
        rows.withColumn("_block", integer_divide(position, 2**block_bits))
        .filter(" AND ".join(f"`{name}` IS NOT NULL" for name in block))
        .repartition(*block)
    )

    # The summaries and the rows share one shuffle only if both read the same columns and apply
    # the same filters. The fingerprint sees to the first, the null check above to the second.
    summaries = spread.groupBy(*block).agg(
        F.max(xxhash64(*rows.columns)).alias("_fingerprint"),
        *(m.aggregate(m.value).alias(name) for name, m in measures.items()),
    )
    blocks = Window.partitionBy(*keys).orderBy(
        *map(direction, block_order), "_fingerprint"
    )
    earlier_blocks = blocks.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carried = {
        f"_carried_{n}": m.aggregate(n).over(earlier_blocks)
        for n, m in measures.items()
    }
    overall = {
        f"{n}_total": m.aggregate(n).over(all_blocks)
        for n, m in measures.items()
        if totals
    }
    carries = summaries.withColumns(carried | overall).select(
        *block, *carried, *overall
    )

    within_block = (
        Window.partitionBy(*block)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )
    local = {n: m.aggregate(m.value).over(within_block) for n, m in measures.items()}
    combined = {n: m.combine(col(f"_carried_{n}"), col(n)) for n, m in measures.items()}
    joined = spread.withColumns(local).join(carries, block)
    return joined.withColumns(combined).select(*rows.columns, *measures, *overall)
