"""Tests for batch job output and rerun behaviour. All log lines are synthetic."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, input_file_name

from lanemeter import catalog
from lanemeter.conflicts import ConflictError
from lanemeter.jobs.archive import (
    ReportArchive,
    report_archive_merge_job,
    report_history_append_job,
)
from lanemeter.jobs.daily import daily_latency_job
from lanemeter.jobs.dashboards import concurrency_analysis_job, consumer_dashboard_job
from lanemeter.jobs.delivery_logs import consumer_log_job, queue_log_job
from lanemeter.jobs.load_tests import topic_benchmark_job
from lanemeter.jobs.loads import (
    consumer_deliveries_job,
    consumer_reports_load_job,
    queue_deliveries_job,
    scenarios_load_job,
)
from lanemeter.jobs.producers import topic_producer_job
from lanemeter.jobs.reports import (
    consumer_report_job,
    priority_report_job,
    subject_report_job,
    topic_reports_job,
)
from lanemeter.parsing.report_rows import CONSUMER, PRIORITY, SUBJECT
from lanemeter.plans.logs.reports import subject_report
from lanemeter.plans.tuning.comparison import compare_reports
from lanemeter.sources.report_files import explode_upload_lines
from lanemeter.sources.tables import read_table, table_path
from tests.awkward_tables import at
from tests.brute_force import group_rows
from tests.support import (
    Interrupted,
    assert_tables_equal,
    dying_after_write,
    make_df,
    collect_sorted_rows,
    run_sql,
    read_output_lines,
    write_parquet,
)


def make_delivery_line(
    topic: str, consumer: int, latency_ms: int, created_ms: int = 1000
) -> str:
    return (
        f"2026-03-01 10:00:00 INFO  mail.relay.Sender - Topic: {topic} | Consumer: {consumer}"
        f" | Sent to: a@x.test | Created: {created_ms} | Sent: {created_ms + latency_ms}"
    )


def write_log(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_subfolders(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir() if path.is_dir())


@pytest.mark.parametrize(
    ("job", "table", "name"),
    [
        (consumer_report_job, "consumer_log", "consumer_report_job"),
        (priority_report_job, "consumer_log", "priority_report_job"),
        (subject_report_job, "queue_log", "subject_report_job"),
        (consumer_deliveries_job, "consumer_log", "consumer_deliveries_load"),
        (queue_deliveries_job, "queue_log", "queue_deliveries_load"),
    ],
)
def test_text_file_input_matches_table_input(
    spark, data_root, tmp_path, job, table, name
):
    data_dir = data_root / "sf0.001"
    lines_by_file = group_rows(
        collect_sorted_rows(run_sql(f"FROM {table}", data_dir)), 2
    )
    for (run_id, log_file), lines in lines_by_file.items():
        lines_by_number = dict(lines)
        log_lines = [
            lines_by_number.get(line_no, "")
            for line_no in range(1, max(lines_by_number) + 1)
        ]
        write_log(tmp_path / "logs" / f"run_id={run_id}" / log_file, log_lines)
    result = job(spark, str(tmp_path / "logs"), str(tmp_path / "output"))
    assert_tables_equal(result, run_sql(catalog.sql(name), data_dir))


def test_report_number_increments_for_logs_without_run_id(spark, tmp_path):
    lines = [
        make_delivery_line("low", 0, 2675),
        make_delivery_line('high,"x"', 3, 345),
        "ERROR",
        make_delivery_line(" ", 1, -4),
    ]
    log_path = write_log(tmp_path / "mail.log", lines)
    report_dir = tmp_path / "report"
    rows = [
        "low,0,1,2.67,2.67,3,1",
        '"high,""x""",3,1,0.34,0.34,3,1',
        ",1,1,0.00,0.00,3,1",
    ]
    first_report = [CONSUMER.header, *(f"0,{row}" for row in rows)]

    consumer_report_job(spark, log_path, str(report_dir))
    consumer_report_job(spark, log_path, str(report_dir), run_id=0)
    assert read_output_lines(report_dir, "*.csv") == first_report

    consumer_report_job(spark, log_path, str(report_dir))
    assert read_output_lines(report_dir, "*.csv") == [
        *first_report,
        CONSUMER.header,
        *(f"1,{row}" for row in rows),
    ]

    panels_df = consumer_dashboard_job(
        spark, [str(report_dir)], str(tmp_path / "charts")
    )
    assert (1, "total_mails", 'High,"x": 3', 1.0) in collect_sorted_rows(
        panels_df.drop("file_id")
    )
    assert len(list_subfolders(tmp_path / "charts" / "part=0")) == 3


def test_priority_report_weights_by_mail_count_and_sorts_high_first(spark, tmp_path):
    lines = [
        make_delivery_line("low", 0, 10),
        *[make_delivery_line("high", 0, 1000)] * 3,
        make_delivery_line("HIGH-x", 1, 5000),
    ]
    log_path = write_log(
        tmp_path / "mail.log", [*lines, make_delivery_line("mid", 0, 9)]
    )
    priority_report_job(spark, log_path, str(tmp_path / "report"), run_id=4)
    output_lines = read_output_lines(tmp_path / "report", "*.csv")
    assert output_lines == [PRIORITY.header, "4,high,2.00,5.00", "4,low,0.01,0.01"]


def test_topic_reports_share_report_number_after_interruption(spark, tmp_path):
    lines = [
        *[make_delivery_line("high", 0, 1000)] * 3,
        make_delivery_line("HIGH-x", 1, 5000),
        "ERROR",
    ]
    job_args = (
        write_log(tmp_path / "mail.log", lines),
        str(tmp_path / "a"),
        str(tmp_path / "b"),
    )
    with dying_after_write("b/part=0"), pytest.raises(Interrupted):
        topic_reports_job(spark, *job_args)
    assert collect_sorted_rows(topic_reports_job(spark, *job_args)) == [
        (0, "high", 2.0, 5.0)
    ]
    assert read_output_lines(tmp_path, "*.csv") == [
        CONSUMER.header,
        "0,high,0,3,1.00,1.00,4,1",
        "0,HIGH-x,1,1,5.00,5.00,4,1",
        PRIORITY.header,
        "0,high,2.00,5.00",
    ]


def test_subject_report_does_not_require_output_path(spark, awkward_dir):
    report_df = subject_report(read_table(spark, awkward_dir, "queue_log"))
    assert_tables_equal(
        report_df, run_sql(catalog.sql("subject_report_job"), awkward_dir)
    )


def test_subject_report_uses_last_setting_in_line_order(spark, tmp_path):
    lines = [
        "2026-03-01 10:00:09 INFO  - Starting HighConsumers. Concurrency range: 9-9",
        "| Subject: VIP | HTTP: 200 OK | Lag: 345ms",
        "| Subject: STANDARD | HTTP: 200 OK | Lag: 10197ms",
        "2026-03-01 10:00:01 INFO  - Starting HighConsumers. Concurrency range: 5-10",
        "starting highconsumers. Concurrency range: 7-7, no error",
    ]
    subject_report_job(
        spark, write_log(tmp_path / "mail.log", lines), str(tmp_path / "report")
    )
    assert read_output_lines(tmp_path / "report", "*.csv") == [
        SUBJECT.header,
        "0,VIP,5-10,0.34,0.34,1,1",
        "0,STANDARD,Unknown,10.20,10.20,1,1",
    ]


@pytest.mark.parametrize(
    "job", [consumer_report_job, priority_report_job, subject_report_job]
)
def test_missing_log_raises_and_writes_no_output(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="absent.log"):
        job(spark, str(tmp_path / "absent.log"), str(tmp_path / "report"))
    assert list(tmp_path.iterdir()) == []


def test_no_deliveries_logs_message_and_writes_header_only(spark, tmp_path, caplog):
    subject_report_job(
        spark, write_log(tmp_path / "mail.log", ["error"]), str(tmp_path / "report")
    )
    assert "no deliveries" in caplog.text
    assert read_output_lines(tmp_path / "report", "*.csv") == [SUBJECT.header]


def test_reloading_log_appends_only_new_lines(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    lines = [make_delivery_line("high", 0, 5), "", make_delivery_line("high", 0, 5)]
    log_path = write_log(tmp_path / "mail.log", lines)
    consumer_deliveries_job(spark, log_path, table_dir)
    assert collect_sorted_rows(
        consumer_deliveries_job(spark, log_path, table_dir), "line_no"
    ) == [(1,), (3,)]
    write_log(tmp_path / "mail.log", [*lines, make_delivery_line("low", 0, 5)])
    assert collect_sorted_rows(
        consumer_deliveries_job(spark, log_path, table_dir), "line_no"
    ) == [(1,), (3,), (4,)]


def test_invalid_report_rows_are_quarantined_once(spark, awkward_dir, tmp_path):
    upload_paths = [table_path(awkward_dir, "report_files")]
    quarantine_dir = str(tmp_path / "quarantine")
    for _ in range(2):
        loaded_df = consumer_reports_load_job(
            spark, upload_paths, str(tmp_path / "rows"), quarantine_dir
        )
    assert_tables_equal(
        loaded_df, run_sql(catalog.sql("consumer_reports_load"), awkward_dir)
    )
    invalid_lines_sql = f"FROM ({catalog.sql('report_file_lines')}) WHERE kind = 'consumer' AND NOT good"
    expected = collect_sorted_rows(
        run_sql(invalid_lines_sql, awkward_dir), "file_id", "line_no"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(quarantine_dir), "file_id", "line_no")
        == expected
        != []
    )


def test_unusable_scenarios_are_written_separately(spark, awkward_dir, tmp_path):
    scenarios_path = table_path(awkward_dir, "scenarios")
    unusable_dir = str(tmp_path / "unusable")
    scenarios_df = scenarios_load_job(
        spark, scenarios_path, str(tmp_path / "rows"), unusable_dir
    )
    assert_tables_equal(
        spark.read.parquet(unusable_dir).drop("part"), scenarios_df.filter("NOT usable")
    )


def test_concurrency_curves_are_written_in_axis_order(spark, tmp_path):
    rows_a = [
        "0,VIP,10-20,0.45,0.60,9,0",
        "0,VIP,Unknown,1,1,9,0",
        "0,VIP,5-10,1.19,1.96,9,0",
    ]
    rows_b = ["0,VIP,5-10,1.09,1.77,9,0", "0,X,5-8,2,2,9,0"]
    report_paths = [
        write_log(tmp_path / "a.csv", [SUBJECT.header, *rows_a]),
        write_log(tmp_path / "b.csv", [SUBJECT.header, *rows_b]),
    ]
    concurrency_analysis_job(spark, report_paths, str(tmp_path / "curves"))
    curves = pq.read_table(tmp_path / "curves" / "part=0").to_pydict()
    assert curves["concurrency"] == ["5-10", "5-8", "10-20", "Unknown"]
    assert curves["axis_no"] == [1, 2, 3, 4]
    assert curves["mean_avg_s"] == [1.14, 2, 0.45, 1]


def test_producer_splits_large_request_across_tasks_and_partitions_by_topic(
    spark, tmp_path
):
    requests = [
        (1, "topic", "high-mails", None, 250_001, at(0)),
        (2, "topic", "a/b", None, 1, at(0)),
    ]
    requests.append((3, "topic", "é" * 300, None, 1, at(0)))
    requests_path = write_parquet(
        tmp_path / "requests.parquet", "publish_requests", requests
    )
    for _ in range(2):
        mails_df = topic_producer_job(
            spark, requests_path, str(tmp_path / "topics"), batch=0
        )
    large_request_df = mails_df.filter("request_id = 1").withColumn(
        "file", input_file_name()
    )
    num_keys, num_rows, num_files = large_request_df.agg(
        count_distinct("mail_key"), F.count("*"), count_distinct("file")
    ).first()
    assert num_keys == num_rows == 250_001 and num_files > 1
    assert len(list_subfolders(tmp_path / "topics" / "part=0")) == 3
    assert (
        json.loads(large_request_df.filter("mail_no = 7").first().payload)["subject"]
        == "VIP Alert #7"
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(consumer_log_job, "topic_mails"), (queue_log_job, "queue_mails")],
)
@pytest.mark.parametrize("tag_runs", [False, True])
def test_log_jobs_write_each_line_exactly_once(
    spark, awkward_dir, tmp_path, job, table, tag_runs
):
    input_paths = [table_path(awkward_dir, name) for name in (table, "send_attempts")]
    for _ in range(2):
        log_df = job(spark, *input_paths, str(tmp_path), batch=3, tag_runs=tag_runs)
    output_lines = [
        line.partition("] ")[2] if tag_runs else line
        for line in read_output_lines(tmp_path)
    ]
    assert Counter(output_lines) == Counter(
        text for (text,) in collect_sorted_rows(log_df, "line_text")
    )


def test_topic_benchmark_writes_dead_letters(spark, awkward_dir, tmp_path):
    input_paths = [
        table_path(awkward_dir, name) for name in ("topic_mails", "send_attempts")
    ]
    topic_benchmark_job(spark, *input_paths, str(tmp_path))
    dead_letters_df = spark.read.parquet(str(tmp_path / "dead_letters")).drop("part")
    assert_tables_equal(
        dead_letters_df, run_sql(catalog.sql("mail_dead_letters"), awkward_dir)
    )


def test_archive_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    def run_merge():
        return report_archive_merge_job(
            spark,
            [table_path(awkward_dir, "report_files")],
            str(tmp_path / "archive"),
            str(tmp_path / "quarantine"),
            start_from=table_path(awkward_dir, "consumer_reports"),
        )

    with dying_after_write("quarantine/part=0"), pytest.raises(Interrupted):
        run_merge()
    for _ in range(2):
        assert_tables_equal(
            run_merge(), run_sql(catalog.sql("report_archive_merge"), awkward_dir)
        )


def test_late_arriving_upload_does_not_overwrite_newer_upload(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    steps = [(1, 5, "added", 1), (2, 4, "added", 1), (3, 6, "replaced", 3)]
    for file_id, uploaded_ms, expected_origin, expected_avg_s in steps:
        csv_text = f"{CONSUMER.header}\n0,high,0,1,{file_id},9,1,0"
        upload_df = make_df(
            spark, "report_files", [(file_id, 1, "", at(uploaded_ms), csv_text)]
        )
        archive.merge_uploads(explode_upload_lines(upload_df))
        assert collect_sorted_rows(archive.read(), "origin", "avg_s") == [
            (expected_origin, Decimal(expected_avg_s))
        ]


@pytest.mark.parametrize("stop", ["run_numbers/part=0", "reports/changes/part=1"])
def test_runs_keep_report_numbers_after_interruption(spark, tmp_path, stop):
    existing_reports = [(1, 4, "high", "0", 1, Decimal(1), Decimal(1), 1, 0)]
    start_from = write_parquet(
        tmp_path / "old.parquet", "consumer_reports", existing_reports
    )
    run_rows = [
        (run_id, 1, 1, "topic", at(start_ms))
        for run_id, start_ms in [(10, 2), (11, 3), (12, 1)]
    ]
    runs_path = write_parquet(tmp_path / "runs.parquet", "test_runs", run_rows)
    log_dir = tmp_path / "logs"
    archive_dir = str(tmp_path / "archive")
    write_log(log_dir / "run_id=10" / "mail.log", [make_delivery_line("high", 0, 5)])
    write_log(log_dir / "run_id=11" / "mail.log", ["nothing was delivered"])
    write_log(log_dir / "run_id=99" / "mail.log", [make_delivery_line("high", 0, 5)])
    with dying_after_write(stop), pytest.raises(Interrupted):
        report_history_append_job(
            spark, str(log_dir), runs_path, archive_dir, start_from
        )

    write_log(log_dir / "run_id=12" / "mail.log", [make_delivery_line("high", 0, 5)])
    report_history_append_job(spark, str(log_dir), runs_path, archive_dir, start_from)
    assert (
        report_history_append_job(
            spark, str(log_dir), runs_path, archive_dir, start_from
        ).count()
        == 0
    )
    archive_df = ReportArchive(spark, archive_dir).read()
    assert collect_sorted_rows(archive_df, "report_no", "run_id") == [
        (4, None),
        (5, 10),
        (7, 12),
    ]


def test_daily_summary_counts_each_file_once(spark, tmp_path):
    day_ms = 86_400_000
    summary_dir = str(tmp_path / "daily")
    first_log = write_log(
        tmp_path / "logs" / "a.log",
        [make_delivery_line("high", 0, 10, created_ms=day_ms)],
    )
    late_lines = [
        make_delivery_line("high", 0, 30, created_ms=day_ms - 30),
        make_delivery_line("high", 0, -5, created_ms=day_ms),
    ]
    second_log = write_log(tmp_path / "logs" / "b.log", late_lines)
    expected = [(0, "high", 1, -5, -5, -5.0), (day_ms, "high", 2, 10, 30, 20.0)]

    with dying_after_write("files/part=0"), pytest.raises(Interrupted):
        daily_latency_job(spark, first_log, summary_dir)
    assert (
        collect_sorted_rows(daily_latency_job(spark, second_log, summary_dir))
        == expected
    )
    assert (
        collect_sorted_rows(
            daily_latency_job(spark, str(tmp_path / "logs"), summary_dir)
        )
        == expected
    )


def test_compare_reports_uses_unweighted_means(spark):
    stats_by_report = {
        0: (900, "2", "4"),
        1: (1, "4", "6"),
        2: (5, "1.5", "5"),
        3: (5, "9", "9"),
    }
    rows = [
        (1, report_no, "high", "0", count, Decimal(avg_s), Decimal(max_s), count)
        for report_no, (count, avg_s, max_s) in stats_by_report.items()
    ]
    rows.append((1, 0, "only in the baseline", "0", 1, Decimal(1), Decimal(1), 1))
    result = compare_reports(
        make_df(spark, "consumer_reports", rows), baseline=[0, 1], candidate=[2]
    )
    assert collect_sorted_rows(result) == [
        (1, "high", 2, 1, 3.0, 1.5, -50.0, 5.0, 5.0, 0.0),
        (1, "only in the baseline", 1, 0, 1.0, None, None, 1.0, None, None),
    ]


def test_compare_reports_matches_known_latency_change_for_doubled_threads(spark):
    # Avg/max latency of the high lane's four consumers: three runs with four threads, three with eight.
    runs = [
        "3.62/5.46 3.50/5.14 2.33/4.50 3.75/5.73",
        "2.46/3.67 2.30/3.49 2.51/3.90 2.25/3.49",
        "1.28/2.02 1.40/2.24 1.34/2.16 1.48/2.34",
        "2.38/4.03 2.16/3.59 2.38/4.00 2.51/4.12",
        "1.93/2.89 2.07/3.15 2.10/3.15 1.85/2.89",
        "1.51/2.32 1.33/2.13 1.44/2.34 1.40/2.13",
    ]
    rows = [
        (
            1,
            report_no,
            "high",
            str(consumer),
            250,
            *map(Decimal, latencies.split("/")),
            11_000,
        )
        for report_no, run in enumerate(runs)
        for consumer, latencies in enumerate(run.split())
    ]
    (row,) = collect_sorted_rows(
        compare_reports(make_df(spark, "consumer_reports", rows), [0, 1, 2], [3, 4, 5])
    )
    assert [round(metric, 2) for metric in row[4:]] == [
        2.35,
        1.92,
        -18.28,
        3.68,
        3.06,
        -16.76,
    ]


def in_both_formats(latency_ms: int) -> str:
    return f"{make_delivery_line('high', 0, latency_ms)} | Subject: VIP | Lag: {latency_ms}ms"


def count_stored_mails(spark, job, log_path: Path, output_dir: Path) -> int:
    stored_df = job(spark, str(log_path), str(output_dir))
    return stored_df.first().mails if job is daily_latency_job else stored_df.count()


@pytest.mark.parametrize(
    "job", [consumer_deliveries_job, queue_deliveries_job, daily_latency_job]
)
@pytest.mark.parametrize(
    "loads", [("a/mail.log", "b/mail.log"), ("a", ""), ("", "a/mail.log")]
)
def test_same_named_files_from_two_hosts_are_each_counted_once(
    spark, tmp_path, job, loads
):
    for host in "ab":
        write_log(tmp_path / "logs" / host / "mail.log", [in_both_formats(5)] * 3)
    counts = [
        count_stored_mails(spark, job, tmp_path / "logs" / subpath, tmp_path / "out")
        for subpath in loads
    ]
    assert counts[-1] == 6


def test_log_partitions_can_be_loaded_in_any_order(spark, tmp_path):
    for part in range(2):
        write_log(tmp_path / "log" / f"part={part}" / "0.txt", [in_both_formats(5)] * 3)
    log_paths = [tmp_path / "log" / subpath for subpath in ("part=1", "part=0", "")]
    counts = [
        count_stored_mails(spark, consumer_deliveries_job, path, tmp_path / "out")
        for path in log_paths
    ]
    assert counts == [3, 6, 6]


@pytest.mark.parametrize("job", [consumer_deliveries_job, daily_latency_job])
def test_appended_file_is_ingested_and_replaced_file_raises_conflict(
    spark, tmp_path, job
):
    def write_and_load(*latencies: int) -> int:
        write_log(tmp_path / "mail.log", list(map(in_both_formats, latencies)))
        return count_stored_mails(spark, job, tmp_path / "mail.log", tmp_path / "out")

    assert (write_and_load(5), write_and_load(5, 5, 6)) == (1, 3)
    with pytest.raises(ConflictError, match="mail.log"):
        write_and_load(9, 5, 6, 7)
    assert write_and_load(5, 5, 6) == 3


@pytest.mark.parametrize(
    "job", [consumer_report_job, priority_report_job, subject_report_job]
)
def test_rerun_is_idempotent_and_conflicting_run_id_is_rejected(spark, tmp_path, job):
    def run_report(subdir: str, latency_ms: int) -> list[tuple]:
        log_path = write_log(
            tmp_path / subdir / "mail.log", [in_both_formats(latency_ms)]
        )
        return collect_sorted_rows(
            job(spark, log_path, str(tmp_path / "report")), "run_id", "avg_s"
        )

    assert run_report("run_id=4", 345) + run_report("plain", 200) == [
        (4, 0.34),
        (5, 0.2),
    ]
    original_lines = read_output_lines(tmp_path / "report", "*.csv")
    assert run_report("run_id=4", 345) == [(4, 0.34)]
    with pytest.raises(ConflictError, match="run_id=5"):
        run_report("run_id=5", 9000)
    assert read_output_lines(tmp_path / "report", "*.csv") == original_lines
