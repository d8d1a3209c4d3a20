"""Tests for reading log files, report files and feeds. All file contents are synthetic."""

import gzip
from types import SimpleNamespace
from unittest import mock

import pytest

from lanemeter.parsing.report_rows import CONSUMER, OLD_CONSUMER, bad_rows, good_rows
from lanemeter.session import checkpointed, configured, get_shared_dir, new_scratch_path
from lanemeter.sources.feeds import KafkaFeed, as_feed, feeds_by_lane
from lanemeter.sources.logs import read_log
from lanemeter.sources.report_files import read_report_lines
from lanemeter.sources.tables import SCHEMAS, read_with_schema
from tests.awkward_tables import at
from tests.support import make_df, collect_sorted_rows

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 1,
}


def write(path, content: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


@pytest.fixture
def long_logs(tmp_path):
    logs = {
        name: [f"{name} é {i}" * (i % 4) for i in range(1, 400)]
        for name in ("a.log", "b.log")
    }
    for name, lines in logs.items():
        write(tmp_path / name, "\n".join(lines).encode())
    return logs


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, long_logs):
    with configured(spark, SMALL_SPLITS_CONF):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        actual = collect_sorted_rows(read_log(spark, str(tmp_path), run_id=7))
    assert actual == [
        (7, f"file:{tmp_path}/{name}", line_no, line)
        for name, lines in long_logs.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def test_unnumbered_read_preserves_line_order(spark, tmp_path, long_logs):
    with configured(spark, SMALL_SPLITS_CONF):
        actual = collect_sorted_rows(read_log(spark, str(tmp_path), numbered=False))
    assert [row[3] for row in actual] == long_logs["a.log"] + long_logs["b.log"]


def test_run_id_precedence_is_tag_then_directory_then_argument(spark, tmp_path):
    root = tmp_path / "logs + more"
    write(root / "run_id=5" / "host 1" / "mail.log", b"plain\r\n[run 6] tagged\r\n")
    write(
        root / "loose" / "old+%20.log.gz", gzip.compress(b"\xef\xbb\xbfpacked \xff\n")
    )
    assert collect_sorted_rows(read_log(spark, str(root), run_id=9)) == [
        (5, "host 1/mail.log", 1, "plain"),
        (6, "host 1/mail.log", 2, "tagged"),
        (9, f"file:{root}/loose/old+%20.log.gz", 1, "packed �"),
    ]


@pytest.mark.parametrize(
    "location", ["host/mail.log", "host/", "ho*/*.log", "", "host/../host"]
)
def test_log_file_name_is_independent_of_input_path(spark, tmp_path, location):
    path = write(tmp_path / "host" / "mail.log", b"line")
    assert collect_sorted_rows(
        read_log(spark, f"{tmp_path}/{location}"), "log_file"
    ) == [(f"file:{path}",)]


def test_partitioned_log_is_read_as_one_file(spark, tmp_path):
    for name, content in {
        "part=10/a": b"4",
        "part=9/b": b"3",
        "part=9/a": b"1\n2",
    }.items():
        write(tmp_path / name, content)
    expected = [(0, f"file:{tmp_path}", n, str(n)) for n in (1, 2, 3, 4)]
    assert collect_sorted_rows(read_log(spark, str(tmp_path))) == expected


def test_numbering_checkpoints_no_lines_and_survives_split_size_change(
    spark, tmp_path, long_logs
):
    with configured(spark, SMALL_SPLITS_CONF), mock.patch(
        "lanemeter.sources.text.checkpointed"
    ) as checkpoint_spy:
        checkpoint_spy.side_effect = checkpointed
        lines = read_log(spark, str(tmp_path))
    assert all(call.args[0].count() < 50 for call in checkpoint_spy.call_args_list)
    assert [row[2] for row in collect_sorted_rows(lines)] == [*range(1, 400)] * 2


def test_run_id_is_read_from_ancestor_directory_only_if_numeric(spark, tmp_path):
    numeric_path = write(tmp_path / "run_id=5" / "host" / "mail.log", b"[run x] a")
    non_numeric_path = write(tmp_path / "other" / "run_id=old" / "mail.log", b"b")
    assert collect_sorted_rows(read_log(spark, numeric_path)) == [
        (5, "host/mail.log", 1, "[run x] a")
    ]
    assert collect_sorted_rows(read_log(spark, str(tmp_path / "other"))) == [
        (0, f"file:{non_numeric_path}", 1, "b")
    ]


def test_reports_with_legacy_and_current_schemas_are_combined(spark, tmp_path):
    legacy_csv = f"\ufeff{OLD_CONSUMER.header}\r\n0,high,1,5,0.1,2,5\r\n\r\n0,high,1,5,n/a,2,5\r\n"
    current_csv = f'{CONSUMER.header}\n0,"a,""b""",,5,-0.04,2.5,5,3'
    paths = [
        write(tmp_path / "test_id=4" / "a.csv", legacy_csv.encode()),
        str(tmp_path / "more"),
    ]
    write(tmp_path / "more" / "notes.txt", current_csv.encode())
    lines = read_report_lines(spark, paths, test_id=8)
    valid_df = good_rows(lines, CONSUMER.kind)
    assert collect_sorted_rows(
        valid_df, "test_id", "line_no", "topic", "consumer", "total_errors"
    ) == [
        (4, 2, "high", "1", None),
        (8, 2, 'a,"b"', "", 3),
    ]
    assert collect_sorted_rows(bad_rows(lines, CONSUMER.kind).drop("file_id")) == [
        (4, 4, "0,high,1,5,n/a,2,5")
    ]


def test_large_report_file_is_read_in_splits(spark, tmp_path):
    text = "\r\n".join(
        [CONSUMER.header, *(f"{n},high,0,1,1,1,1,0" for n in range(2, 400))]
    )
    with configured(spark, SMALL_SPLITS_CONF):
        lines = read_report_lines(spark, write(tmp_path / "report.csv", text.encode()))
    actual = collect_sorted_rows(
        good_rows(lines, CONSUMER.kind), "line_no", "report_no"
    )
    assert actual == [(n, n) for n in range(2, 400)]


def test_scenarios_table_can_be_read_from_csv(spark, tmp_path):
    header = ",".join(make_df(spark, "scenarios", []).columns)
    text = f"{header}\n1,2,high,,,1000,burst,6,six,6,50,5,15 sec,,1,31%,\n"
    scenarios = read_with_schema(
        spark, write(tmp_path / "sheet.csv", text.encode()), "scenarios"
    )
    columns = ("lane", "partition_count", "consumer_count", "cpu_load")
    assert collect_sorted_rows(scenarios, *columns) == [("high", 6, None, "31%")]


def test_kafka_feed_reads_from_earliest_offsets_in_bounded_batches():
    assert as_feed("kafka://broker:9092/high,low", "topic_mails").options(300) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "high,low",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "300",
    }


def test_each_lane_subscribes_to_its_own_topics_only():
    feed = KafkaFeed("broker:9092", ["high-a", "bulk", "HIGH-b"])
    feeds = feeds_by_lane(feed, ["high", "low", "other"])
    subscriptions = {
        lane: lane_feed.options(None)["subscribe"] for lane, lane_feed in feeds.items()
    }
    assert subscriptions == {"high": "high-a,HIGH-b", "other": "bulk"}


def test_kafka_records_convert_to_mails_with_unique_ids(spark):
    positions = [
        (topic, p, offset)
        for topic in ("high", "low")
        for p in (0, 1)
        for offset in (0, 1)
    ]
    records = make_df(
        spark,
        "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP",
        [(*position, None, "é".encode(), at(0)) for position in positions],
    )
    mails = KafkaFeed("broker:9092", ["high", "low"]).to_mails(records)
    assert mails.dtypes == make_df(spark, SCHEMAS["topic_mails"], []).dtypes
    assert len(set(collect_sorted_rows(mails, "mail_id"))) == len(positions)
    assert set(collect_sorted_rows(mails, "mail_key", "payload")) == {(None, "é")}
    reordered = KafkaFeed("broker:9092", ["new", "low", "high"]).to_mails(records)
    assert collect_sorted_rows(reordered) == collect_sorted_rows(mails)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: conf.get("context")
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:/shared/", "context": "hdfs:/shared/1"}
    )
    assert new_scratch_path(session, "job").startswith("hdfs:/shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
