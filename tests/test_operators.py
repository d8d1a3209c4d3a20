"""Compare generic operators with brute-force results, using low thresholds to cover every code path."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from lanemeter.operators import joins
from lanemeter.operators.bootstrap import bootstrap_mean
from lanemeter.operators.chains import resolve_chain_ends
from lanemeter.operators.clipping import sigma_clip
from lanemeter.operators.copies import deduplicate_within_batches
from lanemeter.operators.inversions import count_inversions
from lanemeter.operators.range_join import range_join, range_partial_aggregates
from lanemeter.operators.regression import least_squares, logistic_curve
from lanemeter.operators.ridge import fit_two_way_effects
from lanemeter.operators.running import (
    max_of,
    row_count,
    with_running_aggregates,
    sum_of,
)
from lanemeter.operators.sessions import assign_session_numbers
from lanemeter.operators.skyline import skyline
from lanemeter.session import configured
from tests import brute_force
from tests.support import assert_close, make_df, collect_sorted_rows

LONGEST, SHORTEST = 2**63 - 1, -(2**63)


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("exclusive", [False, True])
def test_running_aggregates_carry_across_blocks(spark, dice, exclusive, descending):
    data = [
        (
            dice.choice("aab"),
            dice.randrange(-40, 40),
            i,
            dice.choice([None, *range(-5, 9)]),
        )
        for i in range(150)
    ]
    data += [
        ("a", LONGEST, 150, 1),
        ("a", SHORTEST, 151, None),
        ("alone", 0, 152, None),
    ]
    result = with_running_aggregates(
        make_df(spark, "key STRING, position BIGINT, tie INT, value INT", data),
        ["key"],
        ["position", "tie"],
        {"rows": row_count(), "sum": sum_of("value"), "max": max_of("value")},
        exclusive=exclusive,
        descending=descending,
        totals=True,
        block_bits=2,
    )
    expected = []
    for group in brute_force.group_rows(sorted(data, reverse=descending), 1).values():
        for frame_size, (_, tiebreaker, _) in enumerate(group, start=not exclusive):
            frame_values = [
                value for _, _, value in group[:frame_size] if value is not None
            ]
            expected.append(
                (
                    tiebreaker,
                    frame_size,
                    sum(frame_values),
                    max(frame_values, default=None),
                    len(group),
                )
            )
    assert collect_sorted_rows(
        result, "tie", "rows", "sum", "max", "rows_total"
    ) == sorted(expected)


def test_running_aggregates_support_leading_string_sort_key(spark, dice):
    data = sorted({(dice.choice("aBé"), dice.randrange(-20, 20)) for _ in range(80)})
    df = make_df(spark, "file STRING, line BIGINT", data)
    result = with_running_aggregates(
        df, [], ["file", "line"], {"n": row_count()}, position="line", block_bits=2
    )
    assert collect_sorted_rows(result) == [
        (*row, row_number) for row_number, row in enumerate(data, start=1)
    ]


def test_running_aggregates_distribute_large_group_across_tasks(spark):
    df = spark.range(40_000).withColumn("key", lit("hot"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_running_aggregates(
            df, ["key"], ["id"], {"n": row_count()}, block_bits=8
        )
        partition_sizes = collect_sorted_rows(
            numbered_df.groupBy(spark_partition_id()).agg(count_if(col("n") > 0))
        )
    assert max(size for _, size in partition_sizes) < 10_000


def test_join_totals_uses_skew_join_for_hot_key(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    joined_df = joins.join_totals(df, df.groupBy("key").count(), ["key"])
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 20_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, skew_join_conf):
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_sessions_merge_overlapping_intervals_across_blocks(spark, dice):
    starts = list(accumulate(dice.choice([0, 1, 3, 4, 9000]) for _ in range(200)))
    intervals = [
        (1, start, start + dice.choice([0, 0, 0, 2, 20_000])) for start in starts
    ]
    df = make_df(spark, "key INT, a BIGINT, b BIGINT", intervals)
    result = assign_session_numbers(df, ["key"], "a", "b", 3)
    expected, max_end, session_no = [], -math.inf, 0
    for key, start, end in intervals:
        session_no = session_no + (start - max_end > 3)
        max_end = max(max_end, end)
        expected.append((key, start, end, session_no))
    assert session_no > 5
    assert collect_sorted_rows(result) == sorted(expected)


def test_range_join_handles_ranges_of_every_width(spark, dice):
    def random_long() -> int:
        return dice.choice([-1, 1]) * dice.getrandbits(dice.choice([3, 5, 9, 30, 63]))

    ranges = [(dice.randrange(2), random_long(), random_long()) for _ in range(80)]
    ranges += [(0, SHORTEST, LONGEST), (0, 5, 5), (0, 0, 15), (0, 0, 16), (0, None, 9)]
    points = [(dice.randrange(3), random_long()) for _ in range(80)]
    points += [(0, value) for value in (SHORTEST, LONGEST, 5, 5, 15, 16, 17)]
    result = range_join(
        make_df(spark, "key INT, low BIGINT, high BIGINT", ranges),
        make_df(spark, "key INT, point BIGINT", points),
        ["key"],
        "low",
        "high",
        "point",
    )
    assert collect_sorted_rows(result) == sorted(
        (key, low, high, point)
        for key, low, high in ranges
        for point_key, point in points
        if key == point_key and low is not None and low <= point <= high
    )


def test_range_partial_aggregates_sum_to_totals_with_bounded_row_count(spark, dice):
    def random_long() -> int:
        return dice.choice([-1, 1]) * dice.getrandbits(
            dice.choice([3, 5, 9, 11, 30, 63])
        )

    ranges = {(0, random_long(), random_long()) for _ in range(150)}
    ranges |= {
        (0, SHORTEST, LONGEST),
        (0, LONGEST - 1, LONGEST),
        (0, 5, 5),
        (0, 0, 15),
        (0, 0, 16),
    }
    points = [
        SHORTEST,
        LONGEST,
        *range(-1500, 1500),
        *(random_long() for _ in range(100)),
    ]
    partials_df = range_partial_aggregates(
        make_df(spark, "key INT, low BIGINT, high BIGINT", ranges),
        make_df(spark, "key INT, point BIGINT", [(0, point) for point in points]),
        ["key"],
        "low",
        "high",
        "point",
        [F.count("*").alias("points")],
    )
    actual = collect_sorted_rows(
        partials_df.groupBy("low", "high").agg(F.sum("points"), F.count("*"))
    )
    expected = [
        (low, high, sum(low <= p <= high for p in points))
        for _, low, high in sorted(ranges)
    ]
    assert [row[:3] for row in actual] == [row for row in expected if row[2]]
    assert max(row[3] for row in actual) < 100


@pytest.mark.parametrize("points_per_task", [10_000, 40])
def test_count_inversions_matches_pairwise_count(spark, dice, points_per_task):
    keys = [0, 0, 0, 1, 2]
    coords = {
        (dice.choice(keys), dice.randrange(25), dice.randrange(25)) for _ in range(600)
    }
    coords |= {(4, 0, 1), (4, 1, 0), (4, 1, 1)}
    coords |= {(0, LONGEST, LONGEST - 1), (0, LONGEST - 1, LONGEST), (3, 0, 0)}
    points = [(*coord, dice.randrange(4)) for coord in sorted(coords)]
    df = make_df(spark, "key INT, x BIGINT, y BIGINT, weight BIGINT", points)
    assert collect_sorted_rows(
        count_inversions(df, ["key"], "x", "y", "weight", points_per_task)
    ) == [
        (
            key,
            x,
            y,
            weight,
            sum(w for k, a, b, w in points if k == key and a > x and b < y),
        )
        for key, x, y, weight in points
    ]


def test_skyline_returns_exactly_the_non_dominated_points(spark, dice):
    points = []
    for _ in range(400):
        a, b = dice.randrange(12), dice.randrange(12)
        points.append((dice.randrange(2), a, b, 9 - a - b + dice.randrange(3)))
    points += [(0, -1, -1, LONGEST), (0, 99, 99, SHORTEST), (2, 1, 1, 1), (2, 1, 1, 1)]
    df = make_df(spark, "key INT, a BIGINT, b INT, c BIGINT", points)

    def is_dominated(point: tuple) -> bool:
        candidates = (
            other for other in points if other != point and other[0] == point[0]
        )
        return any(all(o <= p for o, p in zip(other, point)) for other in candidates)

    expected = sorted({point for point in points if not is_dominated(point)})
    assert (
        collect_sorted_rows(skyline(df, ["key"], ["a"], "b", "c", block_bits=1))
        == expected
    )


def test_resolve_chain_ends_returns_terminal_node_and_step_count(spark):
    edges = [("long", n, n - 1 if n else None) for n in range(40)]
    edges += [("star", n, 0 if n else None) for n in range(5)]
    df = make_df(spark, "key STRING, node INT, next INT", edges)
    result = resolve_chain_ends(df, ["key"], "node", "next")
    assert collect_sorted_rows(result, "key", "node", "end", "steps") == [
        (key, node, 0, node if key == "long" else min(node, 1))
        for key, node, _ in edges
    ]


def test_sigma_clipping_is_exact(spark, dice):
    groups = {
        "equal": [5] * 30,
        "exactly three sigmas": [0] * 9 + [10],
        "exactly three sigmas both ways": [-1, 1] + [0] * 16,
        "just beyond": [0] * 10 + [10],
        "more than ten passes": [0] * 20 + [10**power for power in range(1, 16)],
        "huge": [-LONGEST, LONGEST] + [dice.randrange(-9, 99) for _ in range(60)],
        "huge and close": [LONGEST] * 20 + [LONGEST - 1] * 2 + [LONGEST - 90],
        "heavy tail": [int(dice.paretovariate(1.2) * 100) for _ in range(300)],
    }
    df = make_df(
        spark, "key STRING, v BIGINT", [(k, v) for k, vs in groups.items() for v in vs]
    )
    assert_close(
        collect_sorted_rows(sigma_clip(df, ["key"], "v", 3, 10)),
        sorted(
            (key, *brute_force.compute_sigma_clipped_stats(values))
            for key, values in groups.items()
        ),
    )


def test_two_way_effects_match_dense_ridge_solution(spark, dice):
    data = [
        ("a", dice.randrange(5), dice.choice("pqrs"), dice.gauss(1, 2))
        for _ in range(30)
    ]
    data += [("a", 9, "apart", 4.0), ("single", 1, "p", 2.5)]
    df = make_df(spark, "lane STRING, test BIGINT, setting STRING, y DOUBLE", data)
    result = fit_two_way_effects(df, ["lane"], "test", "setting", "y")
    counts = Counter((lane, setting) for lane, _, setting, _ in data)
    expected = [
        (lane, setting, counts[lane, setting], float(estimate))
        for (lane,), group in brute_force.group_rows(data, 1).items()
        for setting, estimate in brute_force.fit_ridge(group).items()
    ]
    assert_close(collect_sorted_rows(result), sorted(expected))


def test_least_squares_returns_minimum_norm_solution(spark, dice):
    xs = [dice.random() for _ in range(20)]
    data = [("twins", 1.0, x, x, 3.0, 2 * x + dice.random()) for x in xs]
    data += [("too few", 1.0, 2.0, 3.0, 4.0, 5.0)]
    df = make_df(
        spark, "key STRING, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, y DOUBLE", data
    )
    for key, count, coefficients in least_squares(
        df, ["key"], list("abcd"), "y"
    ).collect():
        matrix = np.array(brute_force.group_rows(data, 1)[key,])
        assert count == len(matrix)
        assert coefficients == pytest.approx(
            np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0]
        )


def fit_logistic(spark, counts):
    return logistic_curve(
        make_df(spark, "x BIGINT, n BIGINT, k BIGINT", counts), "x", "n", "k"
    )


def test_logistic_curve_passes_through_two_observed_rates(spark):
    intercept, slope = fit_logistic(spark, [(0, 10, 1), (700, 10, 5)])
    assert (intercept, slope) == pytest.approx(
        (math.log(1 / 9), math.log(9) / 700), rel=1e-10
    )


def test_logistic_curve_converges_with_extreme_outlier(spark):
    counts = [(1, 10**6, 1), (2, 1000, 500), (3, 10, 9), (50_000, 1, 1)]
    intercept, slope = fit_logistic(spark, counts)
    residuals = [
        (x, k - n / (1 + math.exp(-intercept - slope * x))) for x, n, k in counts
    ]
    assert sum(r for _, r in residuals) == pytest.approx(0, abs=1e-6)
    assert sum(x * r for x, r in residuals) == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize(
    "counts",
    [
        [],
        [(1, 5, 0), (2, 5, 0)],
        [(1, 5, 2)],
        [(1, 5, 0), (2, 5, 5)],
        [(1, 5, 5), (2, 5, 3), (3, 5, 0)],
    ],
)
def test_logistic_curve_returns_none_without_class_overlap(spark, counts):
    assert fit_logistic(spark, counts) is None


def test_bootstrap_intervals_do_not_depend_on_partitioning(spark, dice):
    data = [("wide", dice.randrange(-50_000, 50_000)) for _ in range(200)] + [
        ("flat", 7)
    ] * 9
    df = make_df(spark, "key STRING, v BIGINT", data)
    intervals = collect_sorted_rows(bootstrap_mean(df.coalesce(1), ["key"], "v"))
    assert intervals[0] == ("flat", 7.0, 7.0)
    repartitioned_df = df.repartition(7).sortWithinPartitions("v")
    assert intervals == collect_sorted_rows(
        bootstrap_mean(repartitioned_df, ["key"], "v")
    )


@pytest.mark.parametrize("limit", [1, 1000])
def test_semi_join_with_pushdown_is_exact_with_and_without_broadcast(
    spark, dice, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    values = [SHORTEST, LONGEST, *range(-300, 300)]
    df = make_df(spark, "id BIGINT", [(value,) for value in [None, *values]])
    for keys in ([], [2, 5], dice.sample(values, 40), values[:50]):
        keys_df = make_df(spark, "id BIGINT", [(value,) for value in [None, *keys]])
        assert collect_sorted_rows(joins.semi_join_with_pushdown(df, keys_df)) == [
            (value,) for value in sorted(keys)
        ]


def test_deduplication_keeps_one_row_per_key_and_all_null_key_rows(spark):
    keys = [("a", 1), ("b", 1), ("a", 2)]
    null_keys = [("a", None), ("a", None), (None, 1)]
    df = make_df(spark, "kind STRING, id BIGINT", keys * 3 + null_keys).coalesce(1)
    assert Counter(
        collect_sorted_rows(deduplicate_within_batches(df, ["kind", "id"]))
    ) == Counter(keys + null_keys)
