"""Join helpers that choose a strategy from row counts and handle skewed keys."""

import heapq
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.types import IntegralType

BROADCAST_ROWS = 200_000
_NUM_SALTS = 64
_NUM_BUCKETS = 1024
_MAX_PUSHDOWN_RANGES = 8


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most `BROADCAST_ROWS` rows."""
    row_count = rows.count() if row_count is None else row_count
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing skew join optimization.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffles.
    An aggregate is already partitioned by its keys and would not be shuffled again, so it is
    rebalanced first.
    """
    return rows.join(totals.hint("rebalance"), list(keys), how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join with salting, so that each join key is distributed across many tasks.

    `left` should be materialized and is salted by a hash of `salt_cols`. `right` is replicated for
    each salt in use.
    """
    salted = left.withColumn("_salt", pmod(F.hash(*salt_cols), lit(_NUM_SALTS)))
    key_salts = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    replicated = join_totals(right, key_salts, keys).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(replicated.repartition(*keys, "_salt"), [*keys, "_salt"]).drop(
        "_salt"
    )


def semi_join_with_pushdown(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Left semi join `rows` on all columns of `wanted`, which should be cheap to read.

    A few range predicates covering the integer keys are pushed down to the scan, which can then
    skip most files even if one key is an outlier.
    """
    int_cols = [
        field.name
        for field in wanted.schema
        if isinstance(field.dataType, IntegralType)
    ]
    count, *col_bounds = wanted.agg(
        F.count("*"), *(array(F.min(name), F.max(name)) for name in int_cols)
    ).first()
    if not count:
        return rows.filter(lit(False))
    for name, bounds in zip(int_cols, col_bounds):
        ranges = _covering_ranges(wanted, name, *bounds)
        rows = rows.filter(
            reduce(or_, (col(name).between(low, high) for low, high in ranges))
        )
    matched = rows.join(broadcast_if_small(wanted, count), wanted.columns, "left_semi")
    return matched.select(*rows.columns)


def _covering_ranges(
    wanted: DataFrame, name: str, low: int, high: int
) -> list[tuple[int, int]]:
    """Return ranges that cover a column's values, split at the largest gaps."""
    if low == high:
        return [(low, high)]
    bucket = shiftright(
        col(name).cast("bigint"), ((high - low) // _NUM_BUCKETS).bit_length()
    )
    bounds = (
        wanted.groupBy(bucket.alias("_bucket")).agg(F.min(name), F.max(name)).dropna()
    )
    _, lows, highs = zip(*sorted(bounds.take(_NUM_BUCKETS + 1)))
    splits = heapq.nlargest(
        _MAX_PUSHDOWN_RANGES - 1, range(1, len(lows)), lambda i: lows[i] - highs[i - 1]
    )
    return [
        (lows[a], highs[b - 1]) for a, b in pairwise([0, *sorted(splits), len(lows)])
    ]
