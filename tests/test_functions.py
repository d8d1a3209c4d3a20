"""Tests comparing column expressions with plain Python implementations and known values."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from urllib.parse import parse_qsl

import pytest
import regex
from pyspark.sql.functions import col, lit

from lanemeter.functions import lanes, numbers, sending, settings, text
from lanemeter.functions.log_format import log_time
from lanemeter.functions.partitioning import key_hash
from tests.brute_force import murmur2
from tests.support import make_df


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values and collects the results."""

    def evaluate(column_fn, values, sql_type="STRING"):
        df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_printed_seconds_rounds_binary_float_value(apply):
    assert apply(
        numbers.printed_seconds, [345, 125, 2675, 375, 10197, None], "BIGINT"
    ) == [
        0.34,
        0.12,
        2.67,
        0.38,
        10.2,
        None,
    ]


def test_printed_seconds_matches_python_formatting(apply):
    rng = random.Random(1)
    values = [
        *range(-3000, 30_000, 5),
        *(rng.getrandbits(bits) for bits in [*range(20, 64)] * 20),
    ]
    expected = [float(f"{float(value) / 1000:.2f}") for value in values]
    assert apply(numbers.printed_seconds, values, "BIGINT") == expected


def test_mean_sort_key_orders_means_beyond_double_precision(spark):
    large_count = 10**8
    rows = [
        (Decimal(9999 * n) + Decimal("0.01"), n) for n in (large_count, large_count + 1)
    ]
    rows += [
        (Decimal("0.30"), 3),
        (Decimal("0.10"), 1),
        (Decimal("-0.01"), 3),
        (Decimal(0), 7),
    ]
    df = make_df(spark, "total DECIMAL(32,2), count BIGINT", rows)
    total, count = col("total"), col("count")
    result = df.select(
        numbers.mean_sort_key(total, count), numbers.mean_seconds(total, count)
    )
    keys, double_means = zip(*result.collect())
    exact_means = [Fraction(t) / n for t, n in rows]
    assert double_means[0] == double_means[1] and double_means[2] == double_means[3]
    assert [a < b for a in keys for b in keys] == [
        a < b for a in exact_means for b in exact_means
    ]


def test_whitespace_matches_unicode_property(apply):
    characters = [chr(code) for code in range(1, 0x3100)]
    expected = [bool(regex.match(r"\p{White_Space}", c)) for c in characters]
    assert apply(lambda c: text.trimmed(c) == "", characters) == expected
    assert apply(lambda c: c.rlike(text.SPACE), characters) == expected


def test_lane_matching_is_case_insensitive_for_ascii_only(apply):
    topics = {
        "HIGH-x": "high",
        "Low": "low",
        "a-high": "other",
        "hİgh": "other",
        "": "other",
    }
    subjects = {
        "a vip STANDARD": "high",
        "Standard": "low",
        "vıp": "other",
        "ſtandard": "other",
    }
    assert apply(lanes.topic_lane, topics) == list(topics.values())
    assert list(map(lanes.lane_of, topics)) == list(topics.values())
    assert apply(lanes.subject_lane, subjects) == list(subjects.values())


@pytest.mark.parametrize("lane", lanes.LANES)
def test_lane_filter_matches_all_case_variants(apply, lane):
    topics = ["high", "hIGH", "High", "hot", "low-x", "lOw", "LOW", "late", "a-low", ""]
    matches = apply(lambda _: lanes.is_in_lane("value", lane), topics)
    assert matches == [lanes.lane_of(topic) == lane for topic in topics]


def test_consumer_label_capitalizes_only_first_letter(apply):
    labels = {
        "HIGH-canary": "High: 0",
        "high volume-trial": "High volume: 0",
        "": ": 0",
    }
    assert apply(lambda c: lanes.consumer_label(c, lit("0")), labels) == list(
        labels.values()
    )


def test_concurrency_bounds(apply):
    ranges = ["5-10", "8", "-4", "5-", "2-4-6", "Unknown", "1234567890-1", "5 -6\n"]
    assert apply(settings.lower_bound, ranges) == [5, 8, None, 5, 2, None, None, None]
    assert apply(settings.upper_bound, ranges) == [10, None, 4, None, 4, None, 1, None]


def test_form_body_encoding_round_trips(apply):
    def build_body(value):
        return sending.form_body(lit("a@b"), lit(None), lit("~*-._ "), value)

    values = ["", "a&b=c+d%20", "größer 📬\r\n\0", "x" * 100_000]
    bodies = apply(build_body, values)
    assert bodies[0] == "from=a%40b&to=&subject=%7E*-._+&text="
    assert [
        dict(parse_qsl(b, keep_blank_values=True))["text"] for b in bodies
    ] == values


def test_log_time_uses_utc_during_dst_transition(apply):
    assert apply(log_time, [1772937000999, -1], "BIGINT") == [
        "2026-03-08 02:30:00",
        "1969-12-31 23:59:59",
    ]


def test_key_hash_matches_reference_murmur2(apply):
    keys = [
        "",
        "鍵",
        "schlüssel-📬",
        *("abcdefghijk"[:n] for n in range(1, 12)),
        "ÿ" * 5000,
    ]
    assert apply(key_hash, keys) == [murmur2(key.encode()) for key in keys]


@pytest.mark.parametrize(
    ("keys", "loads"),
    [(1000, [243, 260, 273, 224]), (10_000, [2444, 2444, 2471, 2641])],
)
def test_key_hash_matches_distribution_observed_on_four_partitions(apply, keys, loads):
    hashes = apply(key_hash, [f"key-{i}" for i in range(keys)])
    assert sorted(Counter(value % 4 for value in hashes).values()) == sorted(loads)
