"""Test replays and partition handovers against hand-computed results. Mails and logs are synthetic."""

import json
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import broadcast, col, expr, lit, replace

from lanemeter.jobs import replay
from lanemeter.jobs.replay import topic_replay_job, find_unconfirmed_mails
from lanemeter.plans.mails.handovers import partition_handovers
from lanemeter.session import configured, staged
from lanemeter.streaming.topic_consumer import topic_consumer_job
from tests.support import (
    Interrupted,
    dying_after_write,
    make_df,
    collect_sorted_rows,
    write_parquet,
)


def from_epoch_ms(ms: int) -> datetime:
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(milliseconds=ms)


def mail(mail_id: int, **changes: object) -> dict:
    payload = {
        "to": f" m{mail_id}@example.com",
        "subject": "",
        "body": "",
        "createdAt": 5,
    }
    return {
        "mail_id": mail_id,
        "run_id": 0,
        "topic": "high",
        "partition_no": 0,
        "offset_no": mail_id,
        "payload": json.dumps(payload),
        "published_at": from_epoch_ms(0),
    } | changes


def make_attempt(
    mail_id: int, attempt_no=1, start_ms=0, end_ms=1, **overrides: object
) -> dict:
    timestamps = {
        "started_at": from_epoch_ms(start_ms),
        "finished_at": from_epoch_ms(end_ms),
    }
    return (
        {"mail_id": mail_id, "attempt_no": attempt_no, "consumer_no": 0}
        | timestamps
        | overrides
    )


def delivery(mail_id: int, **changes: object) -> dict:
    line = f"Topic: high | Consumer: 0 | Sent to: m{mail_id}@example.com | Created: 5 | Sent: 9"
    return {"run_id": 0, "line_text": line} | changes


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the executed plans of a replay's staged DataFrames, with auto-broadcast disabled."""

    def capture_plan_and_stage(df):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        captured_plans.append(plan.split("== Initial Plan ==")[0])
        return staged(df)

    captured_plans = []
    monkeypatch.setattr(replay, "staged", capture_plan_and_stage)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield captured_plans


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    """Write the replay inputs and return their paths.

    Mail 1 has a successful attempt, mail 2 and its duplicate 3 match a log line, and 4 is invalid.
    """
    mails = [mail(1), mail(2), mail(2) | {"mail_id": 3}, mail(4, payload="{")]
    mails += [
        mail(5, mail_key="k"),
        mail(5, mail_key="k"),
        mail(6, topic="low"),
        mail(7),
    ]
    attempts = [
        make_attempt(1, http_status=200),
        make_attempt(1, 2, http_status=500),
        *[make_attempt(5, http_status=500), make_attempt(5, 3, http_status=429)] * 2,
        make_attempt(6, http_status=200, error_text="reset"),
    ]
    line_template = (
        "Topic: high | Consumer: 0 | Sent to: {}@example.com | Created: 5 | Sent: 9\n"
    )
    (tmp_path / "mail.log").write_text(
        line_template.format("m2") + line_template.format("M7")
    )
    write_parquet(tmp_path / "mails/first.parquet", "topic_mails", mails)
    return [
        str(tmp_path / "mails"),
        write_parquet(tmp_path / "attempts.parquet", "send_attempts", attempts),
        str(tmp_path / "mail.log"),
    ]


def test_unconfirmed_mails_are_replayed_to_new_consumer(spark, tmp_path, inputs):
    replayed_df = topic_replay_job(spark, *inputs, str(tmp_path / "replay"))
    assert collect_sorted_rows(replayed_df) == [
        (5, 0, "high", "k", mail(5)["payload"], 2, "failed", 429),
        (6, 0, "low", None, mail(6)["payload"], 1, "network_error", 200),
        (7, 0, "high", None, mail(7)["payload"], 0, "unconfirmed", None),
    ]
    successful_attempts = [
        make_attempt(mail_id, http_status=200) for mail_id in range(9)
    ]
    responses_path = write_parquet(
        tmp_path / "answers.parquet", "send_attempts", successful_attempts
    )
    consumer = topic_consumer_job(
        spark, str(tmp_path / "replay"), responses_path, str(tmp_path / "out")
    )
    assert collect_sorted_rows(consumer.wait(), "mail_id", "outcome") == [
        (n, "delivered") for n in (5, 6, 7)
    ]


def test_replay_publishes_each_mail_exactly_once(spark, tmp_path, inputs):
    replay_dir = str(tmp_path / "replay")
    with pytest.raises(Interrupted), dying_after_write("replay/part=0"):
        topic_replay_job(spark, *inputs, replay_dir)
    assert topic_replay_job(spark, *inputs, replay_dir).count() == 3
    write_parquet(tmp_path / "mails/second.parquet", "topic_mails", [mail(8)])
    topic_replay_job(spark, *inputs, replay_dir)
    published_rows = collect_sorted_rows(
        spark.read.parquet(replay_dir), "mail_id", "destination"
    )
    assert published_rows == [(5, "high"), (6, "low"), (7, "high"), (8, "high")]


def test_nulls_do_not_confirm_delivery_and_records_sharing_an_id_are_kept(spark):
    mails = [
        mail(1, run_id=None),
        mail(2, topic=None),
        mail(3, payload=None),
        mail(None),
    ]
    mails += [mail(4), mail(5) | {"mail_id": 4}, mail(6, topic=" high ")]
    log_rows = [
        delivery(1, run_id=None),
        delivery(3, line_text=None),
        *map(delivery, (2, 4, 6)),
    ]
    attempts = [
        make_attempt(None, http_status=200),
        make_attempt(4),
        make_attempt(4, http_status=500),
    ]
    tables = {"topic_mails": mails, "send_attempts": attempts, "consumer_log": log_rows}
    unconfirmed_df = find_unconfirmed_mails(
        *(make_df(spark, name, rows * 2) for name, rows in tables.items())
    )
    assert collect_sorted_rows(
        unconfirmed_df, "mail_id", "offset_no", "attempts", "reason", "last_http_status"
    ) == [
        (1, 1, 0, "unconfirmed", None),
        (2, 2, 0, "unconfirmed", None),
        (4, 4, 2, "failed", 500),
        (4, 5, 2, "failed", 500),
    ]


def test_mails_and_deliveries_are_each_shuffled_once_by_recipient(
    spark, tmp_path, inputs, plans
):
    topic_replay_job(spark, *inputs, str(tmp_path / "replay"))
    assert len(re.findall(r"Exchange hashpartitioning\(.*recipient", plans[0])) == 2


def test_heavily_duplicated_mails_and_log_lines_use_skew_join(spark, plans):
    def make_skewed_df(table: str, row: dict, text_col: str):
        """Replicate the row, keeping its recipient in half the copies and making the rest unique."""
        recipient_prefix = expr("concat('m', if(id % 2 = 0, 0, id), '@')")
        df = spark.range(30_000, numPartitions=8).join(
            broadcast(make_df(spark, table, [row]))
        )
        return df.withColumn(text_col, replace(text_col, lit("m0@"), recipient_prefix))

    mails_df = make_skewed_df("topic_mails", mail(0), "payload").withColumn(
        "mail_id", col("id")
    )
    log_df = make_skewed_df("consumer_log", delivery(0), "line_text").filter("id != 7")
    attempts_df = make_df(spark, "send_attempts", [make_attempt(7, http_status=500)])
    skew_join_conf = {
        # Coalescing would put this small input in a single map task, whose output cannot be split.
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 20_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, skew_join_conf):
        assert collect_sorted_rows(
            find_unconfirmed_mails(mails_df, attempts_df, log_df), "mail_id"
        ) == [(7,)]
    assert re.search(r"skew=true.*LeftAnti", plans[0])
    assert "MapInArrow" in plans[0]


def test_partition_ownership_spans_long_gaps_and_ends_on_consumer_change(spark):
    hour_ms = 3_600_000
    mails = [
        mail(1),
        mail(1),
        mail(2),
        mail(3, offset_no=9),
        mail(4),
        mail(5, partition_no=1),
    ]
    attempts = [
        *[make_attempt(1, 1, 0, 2 * hour_ms + 7, consumer_no=1)] * 2,
        make_attempt(2, 1, hour_ms, hour_ms + 1, consumer_no=1),
        make_attempt(3, 1, 2 * hour_ms, 2 * hour_ms + 3, consumer_no=1),
        make_attempt(4, 1, 2 * hour_ms, 2 * hour_ms + 2, consumer_no=2),
        make_attempt(5, 1, 10, 20, consumer_no=2),
        make_attempt(99, 1, 5, 6, consumer_no=3),
    ]
    ownership_df = partition_handovers(
        make_df(spark, "topic_mails", mails), make_df(spark, "send_attempts", attempts)
    )
    assert collect_sorted_rows(ownership_df.drop("run_id", "topic")) == [
        (0, 1, 1, 2, 0, 2 * hour_ms + 7, None),
        (0, 2, 2, 1, 2 * hour_ms, 2 * hour_ms + 2, -7),
        (0, 3, 1, 1, 2 * hour_ms, 2 * hour_ms + 3, -2),
        (1, 1, 2, 1, 10, 20, None),
    ]
