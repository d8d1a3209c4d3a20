"""Streaming jobs converge to the batch result regardless of arrival order or restarts."""

import os
import re
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lanemeter import catalog
from lanemeter.config import TopicLane
from lanemeter.jobs.producers import queue_producer_job, topic_producer_job
from lanemeter.jobs.reports import subject_report_job
from lanemeter.operators import joins
from lanemeter.plans.logs.consumers import consumer_sessions
from lanemeter.session import configured
from lanemeter.sinks.upserts import UpsertTable
from lanemeter.sources.feeds import FileFeed, LogFeed
from lanemeter.sources.logs import read_log
from lanemeter.sources.tables import read_table, table_path
from lanemeter.streaming.lifecycle import LaneLifecycleLog
from lanemeter.streaming.live_reports import (
    live_consumer_report_job,
    live_subject_report_job,
    minute_latency_job,
)
from lanemeter.streaming.monitors import (
    failure_bursts_job,
    mail_status_job,
    overdue_mails_job,
)
from lanemeter.streaming.provider import RecordedProvider
from lanemeter.streaming.queue_consumer import queue_consumer_job
from lanemeter.streaming.retries import (
    read_dead_letters,
    requeue_waiting_job,
    retry_job,
)
from lanemeter.streaming.routing import lane_routing_job, record_store_job
from lanemeter.streaming.steps import get_batch_step
from lanemeter.streaming.topic_consumer import (
    read_failed_sends,
    read_quarantined_mails,
    topic_consumer_job,
)
from tests.awkward_tables import HIGH_TOPIC, LOW_TOPIC, at
from tests.support import (
    assert_tables_equal,
    dying_after_write,
    collect_sorted_rows,
    run_sql,
    read_output_lines,
    write_parquet,
)

# Query name -> (job, input tables, whether it needs a provider, write after which to inject a crash).
JOBS = {
    "topic_consumer_job": (
        topic_consumer_job,
        ["topic_mails"],
        True,
        "sends/low/part=1",
    ),
    "queue_consumer_job": (
        queue_consumer_job,
        ["queue_mails"],
        True,
        f"sends/high/part={get_batch_step(1)}",
    ),
    "stream_retry_dead_letters": (retry_job, ["queue_mails"], True, "retries/part=0"),
    "stream_mail_status": (
        mail_status_job,
        ["send_attempts"],
        False,
        "status/changes/part=1",
    ),
    "stream_overdue_mails": (
        overdue_mails_job,
        ["queue_mails", "send_attempts"],
        False,
        "alerts/changes/part=1",
    ),
    "stream_failure_bursts": (
        failure_bursts_job,
        ["send_attempts"],
        False,
        "bursts/changes/part=1",
    ),
    "stream_consumer_report": (
        live_consumer_report_job,
        ["consumer_log"],
        False,
        "slices/changes/part=1",
    ),
    "stream_subject_report": (
        live_subject_report_job,
        ["queue_log"],
        False,
        "tallies/changes/part=1",
    ),
    "stream_minute_latency": (
        minute_latency_job,
        ["consumer_log"],
        False,
        "windows/changes/part=1",
    ),
}
PAYLOAD = '{"to": "a@x.test", "subject": "s", "body": "b c"}'


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
    assert spark.streams.active == []


def write_input_files(
    data_dir: str, table: str, input_dir: Path, shards: list[int]
) -> FileFeed | LogFeed:
    """Write the given shards (out of three) of a randomly ordered table to a stream source directory."""
    rows = pq.read_table(table_path(data_dir, table))
    table_dir = Path(table_path(input_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    for shard in shards:
        pq.write_table(
            rows.take(list(range(shard, len(rows), 3))), table_dir / f"{shard}.parquet"
        )
    if table.endswith("_log"):
        return LogFeed(str(table_dir), files_per_batch=1)
    return FileFeed(str(table_dir), table, files_per_batch=1)


def make_attempt(
    mail_id: int, attempt_no: int, status: int, finished_ms: int = 0
) -> tuple:
    return mail_id, attempt_no, 1, 0, None, at(0), at(finished_ms), status


def queue_mail(mail_id: int) -> tuple:
    return mail_id, 1, HIGH_TOPIC, None, "a@x.test", "VIP", None, None, at(0)


def make_topic_mail(mail_id: int, payload: str, topic: str = HIGH_TOPIC) -> tuple:
    return mail_id, 1, topic, 0, mail_id, None, payload, at(0)


class AlwaysSucceedsProvider:
    """Fake provider that delivers every mail after 345 ms and records each poll's first offset and size."""

    def __init__(self):
        self.polls = []

    def send_once(self, requests):
        polls = requests.groupBy("poll_id").agg(F.min("offset_no"), count("*"))
        self.polls.extend(collect_sorted_rows(polls.drop("poll_id")))
        return self.send_until_delivered(requests)

    def send_until_delivered(self, requests):
        response = {
            "attempt_no": 1,
            "consumer_no": 0,
            "outcome": "delivered",
            "http_status": 200,
        }
        finished_df = requests.withColumn("finished_ms", col("created_ms") + 345)
        return finished_df.withColumns(
            {name: lit(value) for name, value in response.items()}
        )


def stop_when(job, is_done) -> None:
    deadline = time.monotonic() + 120
    while job.queries[0].isActive and not is_done() and time.monotonic() < deadline:
        time.sleep(0.1)
    job.stop(grace_seconds=60)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_crash_and_late_data(
    spark, awkward_dir, tmp_path, name
):
    job, tables, needs_provider, crash_after = JOBS[name]

    def run_job(shards: list[int]):
        feeds = [
            write_input_files(awkward_dir, table, tmp_path, shards) for table in tables
        ]
        provider_args = (
            [table_path(awkward_dir, "send_attempts")] if needs_provider else []
        )
        return job(spark, *feeds, *provider_args, str(tmp_path / "output")).wait()

    with dying_after_write(crash_after), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        run_job([2, 0])
    assert_tables_equal(run_job([1]), run_sql(catalog.sql(name), awkward_dir))


def test_lane_routing_drops_late_duplicates(spark, awkward_dir, tmp_path):
    def make_feeds(shards: list[int]):
        return [
            write_input_files(awkward_dir, t, tmp_path, shards)
            for t in ("topic_mails", "queue_mails")
        ]

    lane_routing_job(spark, *make_feeds([0, 1]), str(tmp_path / "output")).wait()
    late_feeds = make_feeds([2])
    a_month_ago = time.time() - 30 * 86_400
    os.utime(f"{late_feeds[0].path}/2.parquet", (a_month_ago, a_month_ago))
    result = lane_routing_job(spark, *late_feeds, str(tmp_path / "output")).wait()
    assert_tables_equal(
        result, run_sql(catalog.sql("stream_lane_routing"), awkward_dir)
    )


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_record_store_resumes_from_uncommitted_batch(
    spark, awkward_dir, tmp_path, stop_after
):
    feed = write_input_files(awkward_dir, "topic_mails", tmp_path, [0, 1, 2])
    output = str(tmp_path / "output")
    with dying_after_write(f"records/part={stop_after}"), pytest.raises(
        StreamingQueryException
    ):
        record_store_job(spark, feed, output).wait()
    stored_batch_ids = []
    record_store_job(spark, feed, output, on_stored=stored_batch_ids.append).wait()
    assert stored_batch_ids == list(range(stop_after, 3))
    stored_df = spark.read.parquet(f"{output}/records").drop("part")
    assert_tables_equal(
        stored_df, read_table(spark, awkward_dir, "topic_mails").distinct()
    )


def test_topic_consumer_handles_fully_malformed_batch_and_logs_outcomes(
    spark, tmp_path
):
    write_parquet(
        tmp_path / "in" / "0.parquet", "topic_mails", [make_topic_mail(0, "{")]
    )
    valid_mails = [make_topic_mail(i, PAYLOAD) for i in (1, 2, 3)]
    write_parquet(tmp_path / "in" / "1.parquet", "topic_mails", valid_mails)
    attempts = [
        make_attempt(1, 1, 200, finished_ms=345),
        make_attempt(2, 1, 500),
        make_attempt(2, 2, 200),
    ]
    attempts_path = write_parquet(
        tmp_path / "attempts.parquet", "send_attempts", attempts
    )
    feed = FileFeed(str(tmp_path / "in"), "topic_mails", files_per_batch=1)
    output = tmp_path / "out"
    crash_after = f"log/high/part={get_batch_step(1)}"
    with dying_after_write(crash_after), pytest.raises(StreamingQueryException):
        topic_consumer_job(spark, feed, attempts_path, str(output)).wait()
    topic_consumer_job(spark, feed, attempts_path, str(output)).wait()

    assert sorted(
        line.partition(" - ")[2] for line in read_output_lines(output / "log")
    ) == [
        "Failed: a@x.test | Status: 500",
        "Skipping bad JSON",
        *(
            f"Started Consumer {n} | Topic: {HIGH_TOPIC} | Batch: 50 | Wait: 5ms"
            for n in range(6)
        ),
        f"Topic: {HIGH_TOPIC} | Consumer: 0 | Sent to: a@x.test"
        " | Created: 1772947800000 | Sent: 1772947800345",
    ]
    form_body = "from=sender%40example.com&to=a%40x.test&subject=s&text=b+c"
    sends = spark.read.parquet(str(output / "sends" / "high"))
    assert collect_sorted_rows(
        sends, "mail_id", "outcome", "reason", "payload", "form_body"
    ) == [
        (0, "dead_letter", "bad_json", "{", None),
        (1, "delivered", None, None, None),
        (2, "failed", None, None, form_body),
        (3, "unanswered", None, None, form_body),
    ]
    assert collect_sorted_rows(
        read_quarantined_mails(spark, str(output)), "mail_id", "payload"
    ) == [(0, "{")]
    assert collect_sorted_rows(
        read_failed_sends(spark, str(output)), "mail_id", "http_status"
    ) == [(2, 500)]


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_ROWS])
def test_topic_consumer_computes_each_batch_once(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    # The malformed payloads are synthetic.
    mails = [
        make_topic_mail(i, payload)
        for i, payload in enumerate([PAYLOAD, PAYLOAD, "{", "", None])
    ]
    mails.append(make_topic_mail(None, PAYLOAD))
    mails_path = write_parquet(tmp_path / "mails.parquet", "topic_mails", mails * 2)
    attempts = [make_attempt(mail_id, 1, 200) for mail_id in (0, 0, 2, None)]
    attempts_path = write_parquet(
        tmp_path / "attempts.parquet", "send_attempts", attempts
    )
    lanes = {"high": TopicLane(6, 50, 5)}
    job = topic_consumer_job(
        spark, mails_path, attempts_path, str(tmp_path / "out"), lanes=lanes
    )

    assert collect_sorted_rows(job.wait(), "mail_id", "outcome") == [
        (0, "delivered"),
        (1, "unanswered"),
        *((mail_id, "dead_letter") for mail_id in (2, 3, 4)),
        (None, "unanswered"),
    ]
    (state,) = job.queries[0].lastProgress.stateOperators
    assert state.numRowsUpdated == len(mails)


def test_graceful_stop_finishes_in_flight_batch(spark, tmp_path):
    scheduler_pools = []

    class SlowProvider(RecordedProvider):
        def send_once(self, requests):
            context = requests.sparkSession.sparkContext
            scheduler_pools.append(context.getLocalProperty("spark.scheduler.pool"))
            time.sleep(1)
            return super().send_once(requests)

    for i in range(4):
        write_parquet(
            tmp_path / "in" / f"{i}.parquet",
            "topic_mails",
            [make_topic_mail(i, PAYLOAD)],
        )
    provider = SlowProvider(
        write_parquet(tmp_path / "attempts.parquet", "send_attempts", [])
    )
    feed = FileFeed(str(tmp_path / "in"), "topic_mails", files_per_batch=1)
    job_args = spark, feed, provider, str(tmp_path / "out")
    lanes = {"high": TopicLane(consumers=1, batch=1, wait_ms=5)}

    job = topic_consumer_job(*job_args, follow=True, lanes=lanes)
    while job.queries[0].isActive and not scheduler_pools:
        time.sleep(0.01)
    job.stop()
    assert job.result().count() == 1
    assert topic_consumer_job(*job_args, lanes=lanes).wait().count() == 4
    assert scheduler_pools == ["high"] * 4


def test_lanes_track_progress_independently(spark, tmp_path):
    mails = [make_topic_mail(1, PAYLOAD), make_topic_mail(2, PAYLOAD, LOW_TOPIC)]
    mails_path = write_parquet(tmp_path / "mails.parquet", "topic_mails", mails)
    attempts_path = write_parquet(tmp_path / "attempts.parquet", "send_attempts", [])
    job_args = spark, mails_path, attempts_path, str(tmp_path / "out")
    high_only = topic_consumer_job(
        *job_args, lanes={"high": TopicLane(6, 50, 5)}
    ).wait()
    assert collect_sorted_rows(high_only, "lane") == [("high",)]
    assert collect_sorted_rows(topic_consumer_job(*job_args).wait(), "lane") == [
        ("high",),
        ("low",),
    ]


@pytest.mark.parametrize(
    ("transport", "produce", "consume"),
    [
        ("topic", topic_producer_job, topic_consumer_job),
        ("queue", queue_producer_job, queue_consumer_job),
    ],
)
def test_mails_from_every_producer_run_are_consumed(
    spark, tmp_path, transport, produce, consume
):
    requests = [
        (request_id, transport, HIGH_TOPIC, "VIP", 2, at(0))
        for request_id in (0, 2**62)
    ]
    requests_path = write_parquet(
        tmp_path / "requests.parquet", "publish_requests", requests
    )
    for _ in range(11):
        produce(spark, requests_path, str(tmp_path / "mails"))
    job = consume(
        spark,
        f"produced:{tmp_path}/mails",
        AlwaysSucceedsProvider(),
        str(tmp_path / "out"),
    )
    result = job.wait()
    assert [
        *dict(collect_sorted_rows(result, "mail_id", result.columns[-1])).values()
    ] == [345] * 44


def test_produced_mails_are_partitioned_by_key(spark, tmp_path):
    requests = [(1, "topic", HIGH_TOPIC, None, 1000, at(0))]
    requests_path = write_parquet(
        tmp_path / "requests.parquet", "publish_requests", requests
    )
    topic_producer_job(spark, requests_path, str(tmp_path / "mails"))
    result = record_store_job(
        spark, f"produced:{tmp_path}/mails", str(tmp_path / "out")
    ).wait()
    assert [n for (n,) in collect_sorted_rows(result, "stored_rows")] == [
        154,
        161,
        167,
        169,
        170,
        179,
    ]


def test_large_file_is_split_into_polls_of_lane_batch_size(spark, tmp_path):
    mails = [
        make_topic_mail(i, PAYLOAD, HIGH_TOPIC if i < 120 else LOW_TOPIC)
        for i in range(550)
    ]
    mails_path = write_parquet(tmp_path / "in.parquet", "topic_mails", mails)
    provider = AlwaysSucceedsProvider()
    topic_consumer_job(spark, mails_path, provider, str(tmp_path / "out")).wait()
    high_polls = [(0, 50), (50, 50), (100, 20)]
    low_polls = [(120, 200), (320, 200), (520, 30)]
    assert sorted(provider.polls) == high_polls + low_polls


def test_backlog_is_drained_without_idle_wait(spark, tmp_path):
    for i in range(3):
        mails = [make_topic_mail(i, PAYLOAD, LOW_TOPIC)]
        write_parquet(tmp_path / "in" / f"{i}.parquet", "topic_mails", mails)
    feed = FileFeed(str(tmp_path / "in"), "topic_mails", files_per_batch=1)
    provider = AlwaysSucceedsProvider()
    lanes = {"low": TopicLane(1, 200, wait_ms=3_600_000)}
    job = topic_consumer_job(spark, feed, provider, str(tmp_path / "out"), True, lanes)
    stop_when(job, lambda: len(provider.polls) == 3)
    assert job.result().count() == 3


def test_consumer_log_sessions_show_crash_and_graceful_stop(spark, tmp_path):
    def run_job(mail_ids: range):
        mails = [make_topic_mail(i, PAYLOAD) for i in mail_ids]
        write_parquet(tmp_path / "in" / f"{mail_ids[0]}.parquet", "topic_mails", mails)
        lanes = {"high": TopicLane(2, 7, 9), "low": TopicLane(1, 200, 9)}
        job_args = str(tmp_path / "in"), AlwaysSucceedsProvider(), str(tmp_path / "out")
        topic_consumer_job(spark, *job_args, lanes=lanes).wait()

    crash_after = f"log/high/part={get_batch_step(0)}"
    with dying_after_write(crash_after), pytest.raises(StreamingQueryException):
        run_job(range(3))
    assert not any(
        "Shut" in line for line in read_output_lines(tmp_path / "out" / "log")
    )
    run_job(range(3, 5))

    sessions = consumer_sessions(read_log(spark, str(tmp_path / "out" / "log")))
    assert collect_sorted_rows(
        sessions.filter(col("topic") == HIGH_TOPIC), "consumer", "ending", "mails"
    ) == [
        ("0", "graceful", 2),
        ("0", "restarted", 3),
        ("1", "graceful", 0),
        ("1", "restarted", 0),
    ]
    assert sessions.filter("ending = 'open'").isEmpty()
    assert read_output_lines(tmp_path / "out" / "log" / "high")[0].endswith(
        "| Batch: 7 | Wait: 9ms"
    )


@pytest.mark.parametrize("topics", [["a"], []])
def test_lifecycle_log_finds_new_consumers_in_one_scan(
    spark, tmp_path, monkeypatch, topics
):
    def upsert_spy(table, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_upsert(table, rows)

    plans, original_upsert = [], UpsertTable.upsert
    monkeypatch.setattr(UpsertTable, "upsert", upsert_spy)
    rows = [(1, "a", 0), (1, "b", 7), (2, "a", None), (2, None, 8), (None, "a", 9)] * 2
    schema = "run_id BIGINT, topic STRING, consumer_no INT"
    sends = spark.read.parquet(write_parquet(tmp_path / "sends.parquet", schema, rows))
    log = LaneLifecycleLog(spark, str(tmp_path / "log"), TopicLane(2, 50, 5), topics)
    log.append(
        sends, sends.select("run_id", col("topic").alias("line_text")).limit(0), 0
    )

    start_pattern = re.compile(
        r"\[run (\w+)\] .* Started Consumer (\d+) \| Topic: (\w+)"
    )
    logged_consumers = [
        start_pattern.match(line).groups()
        for line in read_output_lines(tmp_path / "log")
    ]
    configured_consumers = [
        (run_id, n, topic)
        for run_id in ("1", "2", "null")
        for n in "01"
        for topic in topics
    ]
    assert sorted(logged_consumers) == sorted(
        {*configured_consumers, ("1", "0", "a"), ("1", "7", "b")}
    )
    assert [plan.count("FileScan") for plan in plans] == [1]


def test_record_store_keeps_late_mail_and_drops_late_duplicate(spark, tmp_path):
    def ingest_and_count(name: str, day_by_mail_id: dict[int, int]):
        mails = [
            (*make_topic_mail(i, PAYLOAD)[:-1], at(day * 86_400_000))
            for i, day in day_by_mail_id.items()
        ]
        write_parquet(tmp_path / "in" / f"{name}.parquet", "topic_mails", mails)
        job = record_store_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        return job.wait().first().stored_rows

    assert ingest_and_count("early", {1: 0, 2: 300}) == 2
    assert ingest_and_count("late", {1: 0, 3: 0}) == 3


def test_mails_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    duplicates = [make_topic_mail(1, PAYLOAD)] * 30_000
    mails_path = write_parquet(tmp_path / "mails.parquet", "topic_mails", duplicates)
    job = record_store_job(spark, mails_path, str(tmp_path / "out"))
    assert job.wait().first().stored_rows == 1
    (state,) = job.queries[0].lastProgress.stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 5


@pytest.mark.parametrize("chosen", [2, None])
def test_state_partitions_use_default_parallelism_unless_configured(
    spark, tmp_path, chosen
):
    mails_path = write_parquet(
        tmp_path / "mails.parquet", "topic_mails", [make_topic_mail(1, PAYLOAD)]
    )
    spark.conf.unset("spark.sql.shuffle.partitions")
    with configured(spark, {"spark.sql.shuffle.partitions": chosen} if chosen else {}):
        job = record_store_job(spark, mails_path, str(tmp_path / "out"))
        job.wait()
    (state,) = job.queries[0].lastProgress.stateOperators
    assert state.numShufflePartitions == (
        chosen or spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_subject_report_can_be_built_from_queue_consumer_log(spark, tmp_path):
    mails_path = write_parquet(
        tmp_path / "mails.parquet", "queue_mails", map(queue_mail, (1, 2, 3))
    )
    attempts = [
        make_attempt(1, 1, 500),
        make_attempt(1, 3, 200, 345),
        make_attempt(1, 4, 200),
        make_attempt(2, 1, 429),
    ]
    attempts_path = write_parquet(
        tmp_path / "attempts.parquet", "send_attempts", attempts
    )
    queue_consumer_job(spark, mails_path, attempts_path, str(tmp_path / "out")).wait()

    report = subject_report_job(
        spark, str(tmp_path / "out" / "log"), str(tmp_path / "report")
    )
    assert collect_sorted_rows(report) == [(1, "VIP", "5-10", 0.34, 0.34, 1, 4, 1)]
    (startup_line,) = read_output_lines(tmp_path / "out" / "log" / "low")
    assert startup_line.endswith(
        " INFO  - Starting LowConsumers. Concurrency range: 1-2"
    )
    backlog = spark.read.parquet(str(tmp_path / "out" / "backlog" / "high" / "changes"))
    assert collect_sorted_rows(backlog, "mail_id", "status") == [
        (2, "retrying"),
        (3, "waiting"),
    ]


def test_undelivered_queue_mails_are_retried_in_next_batch(spark, tmp_path):
    def ingest_and_get_statuses(name: str, mail_ids: list[int], attempts: list[tuple]):
        write_parquet(tmp_path / "in" / name, "queue_mails", map(queue_mail, mail_ids))
        write_parquet(tmp_path / "answers" / name, "send_attempts", attempts)
        job = queue_consumer_job(
            spark, *(str(tmp_path / subdir) for subdir in ("in", "answers", "out"))
        )
        return collect_sorted_rows(job.wait(), "mail_id", "status", "attempts_used")

    initial = ingest_and_get_statuses(
        "0.parquet", [1, 2, 3], [make_attempt(1, 1, 500), make_attempt(3, 1, 429)]
    )
    assert initial == [(1, "retrying", 1), (2, "waiting", 0), (3, "retrying", 1)]
    updated = ingest_and_get_statuses(
        "1.parquet", [1], [make_attempt(1, 2, 200), make_attempt(2, 1, 200)]
    )
    assert updated == [(1, "delivered", 2), (2, "delivered", 1), (3, "retrying", 1)]
    assert (
        sum(
            "Will retry" in line for line in read_output_lines(tmp_path / "out" / "log")
        )
        == 2
    )


@pytest.mark.parametrize("follow", [False, True])
def test_retries_run_without_new_mail_and_write_only_changed_rows(
    spark, tmp_path, follow
):
    def start_job(follow: bool):
        paths = (str(tmp_path / subdir) for subdir in ("in", "answers", "out"))
        return queue_consumer_job(spark, *paths, follow, retry_ms=200)

    def count_written_rows() -> int:
        committed_files = (
            path
            for path in tmp_path.glob("out/**/*.parquet")
            if "_staging" not in str(path)
        )
        return sum(pq.read_metadata(path).num_rows for path in committed_files)

    write_parquet(
        tmp_path / "in" / "0.parquet", "queue_mails", map(queue_mail, range(100))
    )
    write_parquet(
        tmp_path / "answers" / "0.parquet", "send_attempts", [make_attempt(1, 1, 500)]
    )
    start_job(follow=False).wait()
    initial_count = count_written_rows()

    job = start_job(follow=True) if follow else None
    late_path = write_parquet(
        tmp_path / "late.parquet", "send_attempts", [make_attempt(1, 2, 200)]
    )
    os.rename(late_path, tmp_path / "answers" / "1.parquet")
    if follow:
        stop_when(
            job,
            lambda: any(
                "200 OK" in line for line in read_output_lines(tmp_path / "out/log")
            ),
        )
    result = job.result() if follow else start_job(follow=False).wait()
    attempted_df = result.filter("attempts_used > 0")
    assert collect_sorted_rows(attempted_df, "status", "attempts_used") == [
        ("delivered", 2)
    ]
    assert count_written_rows() == initial_count + 2


def test_mails_without_response_can_be_requeued_for_retry(spark, tmp_path):
    mails_path = write_parquet(
        tmp_path / "mails.parquet", "queue_mails", map(queue_mail, (1, 2))
    )
    initial_attempts = [
        make_attempt(1, 1, 500),
        *(make_attempt(2, n, 500) for n in (1, 2, 7)),
        make_attempt(2, 8, 200),
    ]
    write_parquet(
        tmp_path / "attempts" / "0.parquet", "send_attempts", initial_attempts
    )
    output = str(tmp_path / "out")

    def run_and_get_statuses():
        result = retry_job(spark, mails_path, str(tmp_path / "attempts"), output).wait()
        return collect_sorted_rows(result, "mail_id", "attempts_used", "status")

    assert run_and_get_statuses() == [(1, 1, "awaiting_retry"), (2, 3, "dead_letter")]
    write_parquet(
        tmp_path / "attempts" / "1.parquet", "send_attempts", [make_attempt(1, 2, 200)]
    )
    requeue_waiting_job(spark, output)
    requeue_waiting_job(spark, output)
    assert run_and_get_statuses() == [(1, 2, "recovered"), (2, 3, "dead_letter")]
    assert collect_sorted_rows(read_dead_letters(spark, output), "mail_id") == [(2,)]
    transition_counts = Counter(
        collect_sorted_rows(
            spark.read.parquet(f"{output}/mails/retries"), "mail_id", "status"
        )
    )
    assert transition_counts[1, "recovered"] == 1


def test_late_failure_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_bursts(name: str, times_ms: list[int]):
        failures = [make_attempt(time_ms, 1, 429, time_ms) for time_ms in times_ms]
        write_parquet(tmp_path / "in" / f"{name}.parquet", "send_attempts", failures)
        result = failure_bursts_job(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).wait()
        return collect_sorted_rows(
            result.select(col("end_ms") - col("start_ms"), "failures")
        )

    assert ingest_and_get_bursts("early", [*range(5), *range(2002, 2007), 3006]) == [
        (4, 5),
        (4, 5),
    ]
    assert ingest_and_get_bursts("late", [1003, 1003, 0]) == [(2006, 11)]


@pytest.mark.parametrize("job", [live_consumer_report_job, minute_latency_job])
def test_live_reports_ingest_rotated_log_files(spark, tmp_path, job):
    def ingest_and_get_report(name: str, consumer: int, sent_ms: int):
        # Synthetic log line; both files contain the same mail.
        line = f"Topic: high | Consumer: {consumer} | Sent to: a | Created: 0 | Sent: {sent_ms}\n"
        (log_dir / name).write_text(line)
        return collect_sorted_rows(
            job(spark, str(tmp_path / "logs"), str(tmp_path / "out")).wait()
        )

    log_dir = tmp_path / "logs" / "run_id=3"
    log_dir.mkdir(parents=True)
    ingest_and_get_report("1.log", consumer=1, sent_ms=9000)
    expected = {
        live_consumer_report_job: (3, "high", "2", 1, 1.0, 1.0, 1, 0),
        minute_latency_job: (0, "high", 2, 5000.0, 9000),
    }
    assert ingest_and_get_report("0.log", consumer=2, sent_ms=1000) == [expected[job]]


def test_micro_batch_reads_only_affected_time_slices(spark, tmp_path, monkeypatch):
    def ingest_and_get_report(name: str, hours: list[int]):
        # The log lines are synthetic.
        format_line = "Topic: high | Consumer: 1 | Sent to: {} | Created: {} | Sent: 999999999\n".format
        lines = [format_line(name, hour * 3_600_000) for hour in hours]
        (tmp_path / "logs" / name).write_text(
            "".join([*lines, "WARN slow\n", "ERROR lost\n"])
        )
        job = live_consumer_report_job(
            spark, str(tmp_path / "logs"), str(tmp_path / "out")
        )
        return collect_sorted_rows(job.wait(), "total_mails", "total_errors")

    def touched_by_spy(*args):
        reads.append(original_touched_by(*args))
        return reads[-1]

    reads = []
    original_touched_by = UpsertTable.touched_by
    monkeypatch.setattr(UpsertTable, "touched_by", touched_by_spy)
    (tmp_path / "logs").mkdir()
    assert ingest_and_get_report("a.log", [1, 2, 3, 4, 5]) == [(5, 1)]
    assert ingest_and_get_report("b.log", [2, 5]) == [(7, 2)]
    with configured(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = reads[-1]._jdf.queryExecution().executedPlan().toString()
    bounds = re.findall(r"ThanOrEqual\(slice,(-?\d+)\)", plan)
    assert bounds[:4] == ["7200000", "7200000", "18000000", "18000000"]


def test_log_file_without_deliveries_updates_live_subject_report(spark, tmp_path):
    def ingest_and_get_report(name: str, text: str):
        (tmp_path / "logs" / name).write_text(text)
        job = live_subject_report_job(
            spark, str(tmp_path / "logs"), str(tmp_path / "out")
        )
        return collect_sorted_rows(
            job.wait(), "concurrency", "total_mails", "total_errors"
        )

    # The log lines are synthetic.
    format_startup = "Starting HighConsumers. Concurrency range: {}\n".format
    (tmp_path / "logs").mkdir()
    assert ingest_and_get_report("1.log", "Subject: VIP | Lag: 5ms") == [
        ("Unknown", 1, 0)
    ]
    assert ingest_and_get_report(
        "3.log", format_startup("9-9") + format_startup("3-3") + "error"
    ) == [("3-3", 1, 1)]
    assert ingest_and_get_report("2.log", format_startup("7-7")) == [("3-3", 1, 1)]
