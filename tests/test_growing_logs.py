"""Tests for incremental ingestion of growing logs. The lines and invalid bytes are synthetic."""

import gzip
from itertools import accumulate
from pathlib import Path

import pytest

from lanemeter.conflicts import ConflictError
from lanemeter.jobs.daily import daily_latency_job
from lanemeter.jobs.growing_logs import LogStore, growing_log_job
from lanemeter.sources.logs import read_log
from lanemeter.streaming.live_reports import live_consumer_report_job
from tests.support import Interrupted, dying_after_write, collect_sorted_rows


def make_delivery_line(created_ms: int, latency_ms: int) -> bytes:
    timestamps = f"Created: {created_ms} | Sent: {created_ms + latency_ms}"
    return f"Topic: high | Consumer: 0 | Sent to: zoë@example.com | {timestamps}\n".encode()


def append(path: Path, data: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(data)


@pytest.fixture
def log(tmp_path) -> Path:
    return tmp_path / "logs"


@pytest.fixture
def store(spark, tmp_path) -> LogStore:
    return LogStore(spark, str(tmp_path / "store"))


def test_incremental_load_matches_full_read_for_every_split_offset(spark, log, store):
    lines = [
        make_delivery_line(1, 10),
        b"\n",
        b"\n",
        b"ERROR \xff\r\n",
        b"[run 99] " + make_delivery_line(2, 30),
    ]
    content = b"".join(lines)
    # One file per byte offset at which the first load could end. File names repeat across runs.
    paths = [
        log / f"run_id={n % 2}/host {n // 2}/mail.log" for n in range(len(content) + 1)
    ]
    for offset, path in enumerate(paths):
        append(path, content[:offset])
    store.load(str(log), range_bytes=50)
    complete_line_count = sum(
        end <= offset
        for end in accumulate(map(len, lines))
        for offset in range(len(paths))
    )
    assert store.lines.read().count() == complete_line_count

    for offset, path in enumerate(paths):
        append(path, content[offset:])
    store.load(str(log), range_bytes=16)
    expected_df = read_log(spark, str(log))
    assert collect_sorted_rows(
        store.lines.read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    totals_df = store.read().drop("run_id", "log_file")
    assert collect_sorted_rows(totals_df) == [(5, len(content), 2, 1, 20.0, 30)] * len(
        paths
    )


def test_load_resumes_from_offset_without_duplicating_lines(log, store):
    path = log / "mail.log"
    append(path, b"first\nmiddle\nlast\nhal")
    with pytest.raises(Interrupted), dying_after_write("lines.parquet/part=0"):
        store.load(str(log))
    # If the file were reread from the start, the extra newlines would shift later line numbers.
    path.write_bytes(b"first\n\n\n\n\n\n\n\nlast\nhalf\n")
    store.load(str(log))
    store.load(str(log))
    assert collect_sorted_rows(
        store.lines.read(), "line_no", "start_byte", "line_text"
    ) == [
        (1, 0, "first"),
        (2, 6, "middle"),
        (3, 13, "last"),
        (4, 18, "half"),
    ]


def test_reports_conflicting_files_without_blocking_other_files(log, store):
    updated_contents = {
        "emptied": b"",
        "shorter": b"one\n",
        "new_start": b"ONE\ntwo\nthree\n",
        "new_end": b"one\ntwo and three\n",
        "grown": b"one\ntwo\nthree\n",
    }
    for name in updated_contents:
        append(log / "run_id=1" / name, b"one\ntwo\n")
    store.load(str(log))
    for name, data in updated_contents.items():
        (log / "run_id=1" / name).write_bytes(data)
    append(log / "run_id=1/rolled.gz", gzip.compress(b"one\ntwo\n", compresslevel=0))
    for site in ("east", "west"):
        append(log / site / "run_id=1/twin", b"one\n")

    with pytest.raises(ConflictError) as exc_info:
        store.load(str(log))
    problems = {
        "emptied": "shrank",
        "new_end": "replaced",
        "new_start": "replaced",
        "shorter": "shrank",
        "twin": "ambiguous",
    }
    details = (
        f"run_id=1 log_file={name} problem={problem}"
        for name, problem in problems.items()
    )
    assert (
        str(exc_info.value) == f"These files cannot be followed: {', '.join(details)}."
    )
    line_counts = dict(collect_sorted_rows(store.read(), "log_file", "stored_lines"))
    assert line_counts == dict.fromkeys(updated_contents, 2) | {"grown": 3}


def test_live_report_and_daily_summary_process_ingested_lines(spark, tmp_path, log):
    lines_path = str(tmp_path / "store/lines.parquet")
    for mail_count in (1, 2):
        append(log / "mail.log", make_delivery_line(mail_count, 1000 * mail_count))
        growing_log_job(spark, str(log), str(tmp_path / "store"), run_id=7)
        live_df = live_consumer_report_job(
            spark, lines_path, str(tmp_path / "live")
        ).wait()
        assert collect_sorted_rows(live_df, "run_id", "total_mails", "max_s") == [
            (7, mail_count, mail_count)
        ]
        daily_df = daily_latency_job(spark, lines_path, str(tmp_path / "daily"))
        assert collect_sorted_rows(daily_df, "mails", "max_ms") == [
            (mail_count, 1000 * mail_count)
        ]


def test_rejects_missing_log_or_unknown_transport(spark, tmp_path, log):
    with pytest.raises(FileNotFoundError):
        growing_log_job(spark, str(log), str(tmp_path / "store"))
    with pytest.raises(ValueError, match="pigeon"):
        growing_log_job(spark, str(log), str(tmp_path / "store"), "pigeon")
