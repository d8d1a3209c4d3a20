"""Tests for queries with no SQL equivalent, using brute-force references or held-out accuracy."""

import itertools
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, ln, pmod, var_pop

from lanemeter import catalog
from lanemeter.functions.numbers import DAY_MS, HOUR_MS
from lanemeter.functions.settings import SETTING_COLUMNS, all_positive
from lanemeter.models.latency import (
    latency_model_job,
    load_latency_model,
    predict_latency,
)
from lanemeter.models.rate_limits import rate_limit_model_job
from lanemeter.models.recommendation import (
    predict_latency_seconds,
    fit_response_surface,
    settings_recommendation,
)
from lanemeter.models.shifts import detect_latency_shifts, latencies_with_send_time
from lanemeter.parsing import consumer_log, queue_log
from lanemeter.plans.logs.estimates import (
    distinct_mails_approx,
    latency_percentiles_approx,
)
from lanemeter.plans.tuning.results import measured_rows, read_scenarios_and_reports
from lanemeter.session import checkpointed
from lanemeter.sources.deliveries import read_queue_deliveries, read_topic_deliveries
from lanemeter.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import assert_close, make_df, collect_sorted_rows, run_sql


def query(spark, name: str, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(catalog.queries()[name](spark, data_dir))


def select(
    columns: str, source: str, data_dir: str, where: str = "true"
) -> list[tuple]:
    relation = f"({catalog.sql(source)})" if catalog.has_sql(source) else source
    return collect_sorted_rows(
        run_sql(f"SELECT {columns} FROM {relation} WHERE {where}", data_dir)
    )


def group_by_lane_and_day(columns: str, data_dir: str) -> dict[tuple, list]:
    day_expr = "unnest([sent_ms // 86400000, -1]) AS day"
    return brute_force.group_rows(
        select(f"lane, {day_expr}, {columns}", "topic_deliveries", data_dir), 2
    )


def test_steady_latency(spark, data_dir):
    latencies = select("run_id, lane, latency_ms", "topic_deliveries", data_dir)
    groups = brute_force.group_rows(latencies, 2)
    expected = sorted(
        (*key, *brute_force.compute_sigma_clipped_stats(values))
        for key, values in groups.items()
    )
    assert_close(query(spark, "steady_latency", data_dir), expected)


def test_partition_load_predicted(spark, data_dir):
    columns = "DISTINCT topic, mail_key, mail_id"
    topics = brute_force.group_rows(
        select(columns, "topic_mails", data_dir, "mail_key NOT NULL"), 1
    )
    expected = []
    for ((topic,), keys), num_partitions in itertools.product(
        topics.items(), (4, 6, 8)
    ):
        loads = Counter(
            brute_force.murmur2(key.encode()) % num_partitions for key, _ in keys
        )
        expected += [
            (topic, num_partitions, p, loads[p], loads[p] / len(keys))
            for p in range(num_partitions)
        ]
    assert_close(query(spark, "partition_load_predicted", data_dir), sorted(expected))


def test_approximate_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = group_by_lane_and_day("latency_ms", data_dir)
    result = query(spark, "latency_percentiles_approx", data_dir)
    assert [row[:3] for row in result] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for lane, day, mail_count, *estimates in result:
        sorted_latencies = sorted(groups[lane, day])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(sorted_latencies, estimate) + 1,
                bisect_right(sorted_latencies, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * mail_count) for rank in ranks)
                <= 0.005 * mail_count + 1
            )


def test_approximate_distinct_counts(spark, data_dir):
    groups = group_by_lane_and_day("recipient, run_id, topic, created_ms", data_dir)
    result = query(spark, "distinct_mails_approx", data_dir)
    assert [row[:3] for row in result] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for lane, day, _, mail_count, recipient_count in result:
        deliveries = groups[lane, day]
        assert mail_count == pytest.approx(len(set(deliveries)), rel=0.05, abs=2)
        assert recipient_count == pytest.approx(
            len({d[0] for d in deliveries}), rel=0.05, abs=2
        )


def test_sketches_stay_accurate_on_large_input(spark):
    num_rows = 1_000_000
    deliveries_df = spark.range(num_rows, numPartitions=16).selectExpr(
        "'low' AS lane",
        "1L AS run_id",
        "'t' AS topic",
        "string(id % 200003) AS recipient",
        "id AS created_ms",
        f"id % 7 * {DAY_MS} AS sent_ms",
        "id AS latency_ms",
    )
    is_rollup = col("epoch_day") == -1
    percentiles = latency_percentiles_approx(deliveries_df).where(is_rollup).first()[3:]
    assert percentiles == pytest.approx(
        [0.5 * num_rows, 0.95 * num_rows, 0.99 * num_rows], abs=0.002 * num_rows
    )
    counts = distinct_mails_approx(deliveries_df).where(is_rollup).first()[3:]
    assert counts == pytest.approx([num_rows, 200_003], rel=0.03)


def test_confidence_bands_match_bootstrap_with_more_resamples(spark, data_dir):
    rows = select("concurrency, subject, avg_s::DOUBLE", "subject_reports", data_dir)
    groups = brute_force.group_rows(rows, 2)
    result = query(spark, "concurrency_confidence_bands", data_dir)
    assert [row[:3] for row in result] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    rng = np.random.default_rng(1)
    for concurrency, subject, sample_size, mean, lower, upper in result:
        values = groups[concurrency, subject]
        means = rng.choice(values, (20_000, sample_size)).mean(axis=1)
        bounds = np.quantile(means, [0.005, 0.06, 0.94, 0.995])
        assert mean == pytest.approx(np.mean(values))
        assert bounds[0] - 1e-9 <= lower <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= upper <= bounds[3] + 1e-9


def test_setting_ratings(spark, data_dir):
    valid_filter = "mean_avg_s > 0 AND settings NOT NULL"
    rows = select(
        "lane, test_id, settings, ln(mean_avg_s)",
        "measured_rows",
        data_dir,
        valid_filter,
    )
    counts = Counter((lane, settings) for lane, _, settings, _ in rows)
    expected = [
        (lane, settings, counts[lane, settings], math.exp(log_rating))
        for (lane,), group in brute_force.group_rows(rows, 1).items()
        for settings, log_rating in brute_force.fit_ridge(group).items()
    ]
    assert_close(query(spark, "setting_ratings", data_dir), sorted(expected))


def test_latency_model_fit_and_persistence(spark, data_dir, tmp_path):
    key_columns = "lane, test_id, scenario_no"
    numeric_columns = ("num_mail", *SETTING_COLUMNS)
    is_burst = "load_mode IS NOT DISTINCT FROM 'burst'"
    features = ", ".join([*(f"ln({name})" for name in numeric_columns), is_burst])
    positive_filter = " AND ".join(f"{name} > 0" for name in numeric_columns)
    rows = select(
        f"{key_columns}, 1, {features}", "scenarios", data_dir, positive_filter
    )
    measured = {
        row[:3]: row[3]
        for row in select(f"{key_columns}, mean_avg_s", "measured_rows", data_dir)
    }
    expected = []
    for lane in ("high", "low"):
        lane_rows = [row for row in rows if row[0] == lane]
        training_rows = [row for row in lane_rows if measured.get(row[:3], 0) > 0]
        targets = np.log([measured[row[:3]] for row in training_rows])
        coefficients = np.linalg.lstsq(
            np.array([row[3:] for row in training_rows], float), targets
        )[0]
        for row in lane_rows:
            expected.append(
                (
                    *row[1:3],
                    lane,
                    measured.get(row[:3]),
                    math.exp(coefficients @ row[3:]),
                )
            )

    input_paths = (
        table_path(data_dir, table) for table in ("scenarios", "consumer_reports")
    )
    result = latency_model_job(spark, *input_paths, str(tmp_path))
    assert_close(collect_sorted_rows(result), sorted(expected), tolerance=1e-8)

    saved_model = load_latency_model(spark, str(tmp_path))
    rescored_df = predict_latency(read_table(spark, data_dir, "scenarios"), saved_model)
    assert collect_sorted_rows(rescored_df, "predicted_s") == collect_sorted_rows(
        result, "predicted_s"
    )


def test_rate_limit_model_fit_and_persistence(spark, data_dir, tmp_path):
    columns = "run_id, started_ms, finished_ms, coalesce(http_status, 0)"
    attempts, rate_limited = Counter(), Counter()
    for run_rows in brute_force.group_rows(
        select(columns, "decoded_attempts", data_dir), 1
    ).values():
        starts, ends, statuses = np.array(run_rows).T
        for start, status in zip(starts, statuses):
            in_flight = int(((starts <= start) & (ends > start)).sum())
            attempts[in_flight] += 1
            rate_limited[in_flight] += int(status == 429)

    attempts_path = table_path(data_dir, "send_attempts")
    result = collect_sorted_rows(
        rate_limit_model_job(spark, attempts_path, str(tmp_path))
    )
    assert [row[:3] for row in result] == [
        (x, attempts[x], rate_limited[x]) for x in sorted(attempts)
    ]

    # At the maximum-likelihood fit, both the raw and the load-weighted residuals sum to zero.
    load, attempt_counts, limited_counts, probability = np.array(result).T
    assert (attempt_counts * probability).sum() == pytest.approx(
        limited_counts.sum(), rel=1e-9
    )
    assert (attempt_counts * probability) @ load == pytest.approx(
        limited_counts @ load, rel=1e-9
    )
    saved_model = spark.read.parquet(str(tmp_path)).first()
    assert probability == pytest.approx(
        1 / (1 + np.exp(-saved_model.intercept - saved_model.slope * load))
    )


def simulate_latency(settings: tuple[int, ...]) -> float:
    """Return a synthetic latency minimized by high parallelism, batch size 60 and short waits."""
    partitions, consumers, threads, batch_size, wait = settings
    batch_penalty = math.exp(0.3 * math.log(batch_size / 60) ** 2)
    return 40 / min(partitions, consumers, threads) * batch_penalty * wait**0.1


def test_recommendations_are_untested_within_socket_limit_and_low_latency(spark):
    rng = random.Random(3)
    param_grid = [(2, 4, 6, 8)] * 3 + [(5, 25, 50, 100, 200), (5, 50, 500)]
    scenarios, reports, tested_pairs = [], [], set()
    for test_id in range(40):
        machine_factor = math.exp(rng.gauss(0, 1))
        for scenario_no in range(5):
            pair = tuple(tuple(map(rng.choice, param_grid)) for _ in range(2))
            tested_pairs.add(pair)
            for lane, settings in zip(("high", "low"), pair):
                latency = (
                    machine_factor * simulate_latency(settings) * rng.uniform(0.9, 1.1)
                )
                seconds = Decimal(f"{latency:.2f}")
                scenarios.append(
                    (
                        test_id,
                        scenario_no,
                        lane,
                        scenario_no,
                        scenario_no,
                        1000,
                        "burst",
                        *settings,
                    )
                )
                reports.append(
                    (test_id, scenario_no, lane, "0", 10, seconds, seconds, 20)
                )

    result = settings_recommendation(
        make_df(spark, "scenarios", scenarios),
        make_df(spark, "consumer_reports", reports),
    ).collect()
    pairs = [
        tuple(tuple(map(int, text.split("/"))) for text in row[1:3]) for row in result
    ]
    assert [row.place for row in result] == list(range(1, 11))
    assert len(set(pairs) - tested_pairs) == 10
    assert all(
        row.sockets == sum(s[1] * s[3] for s in p) < 800
        for row, p in zip(result, pairs)
    )

    p10_latency = np.quantile([simulate_latency(high) for high, _ in tested_pairs], 0.1)
    assert all(simulate_latency(high) < p10_latency for high, _ in pairs)
    prediction_ratios = [
        row.expected_high_s / simulate_latency(high)
        for row, (high, _) in zip(result, pairs)
    ]
    assert max(prediction_ratios) / min(prediction_ratios) < 1.05


def test_response_surface_outperforms_per_test_mean_on_held_out_tests(spark, data_root):
    measured_df = checkpointed(
        measured_rows(
            *read_scenarios_and_reports(spark, str(data_root / "sf0.1"))
        ).where(all_positive("num_mail", "mean_avg_s", *SETTING_COLUMNS))
    )
    is_held_out = pmod(F.hash("test_id"), lit(4)) == 0
    prediction = predict_latency_seconds(
        fit_response_surface(measured_df.where(~is_held_out)),
        "high",
        array(*SETTING_COLUMNS),
    )
    held_out_df = measured_df.where(is_held_out & (col("lane") == "high"))
    squared_errors_df = held_out_df.groupBy("test_id", "num_mail", "load_mode").agg(
        count("*") * var_pop(ln("mean_avg_s")),
        count("*") * var_pop(ln(col("mean_avg_s") / prediction)),
    )
    baseline_error, model_error = np.array(
        [row[3:] for row in squared_errors_df.collect()]
    ).sum(axis=0)
    assert model_error < 0.5 * baseline_error


def test_sample_recommendations_have_untested_high_lane_settings(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    recommended = {row[1] for row in query(spark, "settings_recommendation", data_dir)}
    measured_df = measured_rows(*read_scenarios_and_reports(spark, data_dir)).where(
        "lane = 'high'"
    )
    tested = {
        "/".join(map(str, row))
        for row in collect_sorted_rows(measured_df, *SETTING_COLUMNS)
    }
    assert len(recommended - tested) == 10


def test_detects_shifts_in_sample_with_few_false_positives_after_permutation(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    num_permutations = 20
    periods = query(spark, "latency_shift_detection", data_dir)
    assert any(row[4] != "normal" for row in periods)

    deliveries = read_topic_deliveries(spark, data_dir), read_queue_deliveries(
        spark, data_dir
    )
    latencies_df = latencies_with_send_time(*deliveries)
    long_runs = (
        latencies_df.where(col("run_id").isin({row[1] for row in periods}))
        .dropna()
        .toPandas()
    )
    lane_groups = long_runs.groupby(["transport", "run_id", "lane"])
    rng = np.random.default_rng(0)
    permuted_runs = pd.concat(
        long_runs.assign(
            run_id=long_runs.run_id * num_permutations + n,
            latency_ms=lane_groups.latency_ms.transform(rng.permutation),
        )
        for n in range(num_permutations)
    )
    result = detect_latency_shifts(
        spark.createDataFrame(pa.Table.from_pandas(permuted_runs))
    )
    assert (
        result.where("direction != 'normal'").count()
        <= 0.01 * num_permutations * lane_groups.ngroups
    )


def test_detects_sustained_shifts_and_ignores_transient_spikes(spark):
    rng = random.Random(5)

    def generate_run(run_id: int, hours: int, factors: dict[int, float]) -> list[tuple]:
        levels = [
            200 * rng.lognormvariate(0, 0.1) * factors.get(h, 1) for h in range(hours)
        ]
        delay_factors = [1] * 20 + [900]
        return [
            (
                "topic",
                run_id,
                "low",
                hour * HOUR_MS + i,
                round(level * rng.choice(delay_factors)),
            )
            for hour, level in enumerate(levels)
            for i in range(15)
        ]

    latencies = [
        *generate_run(
            1,
            300,
            dict.fromkeys(range(100, 130), 2) | dict.fromkeys(range(290, 300), 0.4),
        ),
        *generate_run(
            2, 300, {50: 30, 120: 9, 121: 9} | dict.fromkeys(range(200, 220), -1)
        ),
        *generate_run(3, 20, dict.fromkeys(range(5, 12), 3)),
        ("queue", 4, "low", None, 5),
    ]
    schema = "transport STRING, run_id BIGINT, lane STRING, sent_ms BIGINT, latency_ms BIGINT"
    periods_df = detect_latency_shifts(make_df(spark, schema, latencies))
    assert collect_sorted_rows(
        periods_df, "run_id", "period", "direction", "start_ms", "hours"
    ) == [
        (1, 1, "normal", 0, 100),
        (1, 2, "slower", 100 * HOUR_MS, 30),
        (1, 3, "normal", 130 * HOUR_MS, 160),
        (1, 4, "faster", 290 * HOUR_MS, 10),
        (2, 1, "normal", 0, 280),
    ]
    factors = [
        factor
        for *_, factor in collect_sorted_rows(periods_df, "run_id", "period", "factor")
    ]
    assert factors == pytest.approx([1, 2, 1, 0.4, 1], rel=0.1)


def test_queue_send_time_is_parsed_from_log_timestamp_as_utc(spark):
    # Synthetic log lines; the second has an invalid date.
    lines = [
        (1, "a", 1, "2026-03-08 02:30:00 INFO  - | Subject: VIP | Lag: 7ms"),
        (1, "a", 2, "2026-13-45 02:30:00 INFO  - | Subject: VIP | Lag: 8ms"),
    ]
    log_df = make_df(spark, "queue_log", lines)
    latencies_df = latencies_with_send_time(
        consumer_log.deliveries(log_df), queue_log.deliveries(log_df)
    )
    assert collect_sorted_rows(latencies_df, "sent_ms", "latency_ms") == [
        (1772937000000, 7),
        (None, 8),
    ]
