"""Tests on small inputs with hand-calculated expected results. All rows are synthetic."""

from decimal import Decimal

from lanemeter.jobs.loads import priority_reports_load_job
from lanemeter.parsing.report_rows import PRIORITY
from lanemeter.plans.logs.errors import queue_error_breakdown
from lanemeter.plans.logs.reports import subject_report
from lanemeter.plans.mails.bottlenecks import latency_breakdown, poll_utilization
from tests.awkward_tables import HIGH_TOPIC, LOW_TOPIC, at
from tests.support import make_df, collect_sorted_rows, write_parquet

PAYLOAD = '{"to": "a@x.test", "subject": "s", "body": "b"}'


def queue_log(spark, lines: list[str]):
    return make_df(
        spark, "queue_log", [(1, "a", n, line) for n, line in enumerate(lines)]
    )


def topic_mails(spark, count: int):
    rows = [(n, 1, HIGH_TOPIC, 0, n, None, PAYLOAD, at(0)) for n in range(count)]
    return make_df(spark, "topic_mails", rows)


def test_subject_report_aggregates_vip_and_standard_mails(spark):
    lags = {"STANDARD": [10_197, 5113, *[5120] * 98], "VIP": [345, 266, *[264] * 8]}
    assert [sum(subject_lags) for subject_lags in lags.values()] == [517_070, 2723]
    lines = [
        f"| Subject: {subject} | Lag: {lag}ms"
        for subject in lags
        for lag in lags[subject]
    ]
    lines += ["Starting HighConsumers. Concurrency range: 5-10"]
    lines += ["Starting LowConsumers. Concurrency range: 1-2"]
    assert collect_sorted_rows(subject_report(queue_log(spark, lines))) == [
        (1, "STANDARD", "1-2", 5.17, 10.2, 100, 0, 1),
        (1, "VIP", "5-10", 0.27, 0.34, 10, 0, 2),
    ]


def test_latency_is_split_into_wait_retry_and_send_time(spark):
    queue_mails = make_df(
        spark, "queue_mails", [(9, 2, LOW_TOPIC, None, None, None, None, None, at(5))]
    )
    attempts = [
        (0, 1, 1, 0, 0, at(100), at(110), 200),
        (1, 1, 1, 0, 0, at(300), at(310), 500),
        (1, 2, 1, 0, 1, at(700), at(730), 200),
        (1, 3, 1, 0, 2, at(900), at(990), 200),
        (2, 1, 1, 0, 0, at(100), at(110), 429),
        (9, 1, 2, 0, None, at(25), at(28), 200),
    ]
    attempts_df = make_df(spark, "send_attempts", attempts)
    assert collect_sorted_rows(
        latency_breakdown(topic_mails(spark, 3), queue_mails, attempts_df)
    ) == [
        ("queue", 2, "low", 1, 20.0, 0.0, 3.0, 23.0),
        ("topic", 1, "high", 2, 200.0, 200.0, 20.0, 420.0),
    ]


def test_poll_utilization_is_mean_poll_size_over_batch_size(spark):
    attempts = [(n, 1, 1, 0, n // 4, at(0), at(1), 200) for n in range(6)]
    scenario = {"test_id": 7, "scenario_no": 1, "lane": "high", "batch_size": 4}
    result = poll_utilization(
        topic_mails(spark, 6),
        make_df(spark, "send_attempts", attempts),
        make_df(spark, "test_runs", [(1, 7, 1, "topic", at(0))]),
        make_df(spark, "scenarios", [scenario]),
    )
    assert collect_sorted_rows(result) == [(1, "high", 4, 2, 1, 3.0, 4, 0.75)]


def test_one_rejected_send_counts_as_three_error_lines(spark):
    lines = [
        "2026-03-01 10:00:00 ERROR - Error, Mail Provider failed. Status: 429 | Body: slow down",
        "2026-03-01 10:00:00 ERROR - [Error VIP] Could not send email to a@x.test. Will retry.",
        "java.lang.RuntimeException: provider error",
        "2026-03-01 10:00:01 INFO  - | Subject: Error report | HTTP: 200 OK | Lag: 5ms",
        "2026-03-01 10:00:02 INFO  - | Subject: VIP | HTTP: 200 OK | Lag: 5ms",
    ]
    causes = ["delivered", "retry", "stack_trace", "status_429"]
    result = queue_error_breakdown(queue_log(spark, lines))
    assert collect_sorted_rows(result) == [(1, cause, 1, 0.25) for cause in causes]


def test_priority_report_load_excludes_malformed_row(spark, tmp_path):
    text = f"{PRIORITY.header}\n0,high,3.60,9.39\n0,low,n/a,1\n0,low,26.77,64.12\n"
    reports_path = write_parquet(
        tmp_path / "in.parquet", "report_files", [(5, 7, "x", at(0), text)]
    )
    loaded_df = priority_reports_load_job(
        spark, [reports_path], str(tmp_path / "a"), str(tmp_path / "b")
    )
    assert collect_sorted_rows(loaded_df, "line_no", "priority", "avg_s", "max_s") == [
        (2, "high", Decimal("3.60"), Decimal("9.39")),
        (4, "low", Decimal("26.77"), Decimal("64.12")),
    ]
