"""Generate small input tables that cover edge cases.

All data is synthetic, including the addresses and corrupted lines. Values are drawn from small
pools, so ties and duplicates are common. Ordering columns have large gaps, so groups span many of
the blocks used to compute running aggregates.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

from lanemeter.parsing.report_rows import COUNT, LAYOUTS, SECONDS, TEXT
from tests.support import write_parquet

BASE_TIME = datetime(2026, 3, 8, 5, 30, tzinfo=timezone.utc)
BASE_TIME_MS = int(BASE_TIME.timestamp()) * 1000
HIGH_TOPIC = "high-priority-mails"
LOW_TOPIC = "low-priority-mails"

TOPICS = [HIGH_TOPIC, LOW_TOPIC] * 4 + [
    "HIGH-x",
    "Low x-y",
    "bulk-highlights",
    " high",
    "é-a",
    "",
]
RECIPIENTS = [
    "a@x.test",
    "A@x.test",
    " a@x.test\u3000",
    "a|b",
    "",
    "two\r\nlines",
    "~*é 📬%20",
]
SUBJECTS = ["VIP", "STANDARD"] * 3 + [
    "vip STANDARD",
    "STD",
    "ſtandard",
    " ",
    'Error, "x"',
    "a|b",
]
RANGES = ["1-2", "5-10", "5-8", "10-20"] * 2 + [
    "Unknown",
    "8",
    "-4",
    "5-",
    "2-4-6",
    "1-1234567890",
]
DURATIONS = [
    *map(Decimal, ("0.00", "0.10", "0.20", "0.30", "0.30", "1.15", "99.99", "-0.10"))
]

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    '[{"to": "a", "subject": "s", "body": "b"}]',
    '{"to": "a", "subject": "s", "body": "b"} x',
    '{"to": "a", "subject": "s", "body": "b"}{}',
    '{"to": "a", "subject": "s", "body": "b"}, 1',
    '{"to": "a", "subject": "s", "body": "b"}]',
    '{"to": "a", "subject": "s", "body": "b",}',
    '{"to": "a", "subject": "s", "body": "b", "n": NaN}',
    '{"to": "a", "subject": "s", "body": "b", "n": 01}',
    '{"to": "a", "subject": "s", "body": "raw\ttab"}',
    '{"to": "a", "subject": "s", "body": "b", "t\\u006f": "c"}',
    '{"to": "a", "subject": "s", "body": "b", "x": [{"k": 1, "k": 2}]}',
    "{'to': 'a', 'subject': 's', 'body': 'b'}",
    '{"to": "a", "subject": "s", "body": "',
    '{"To": "a", "subject": "s", "body": "b"}',
    '{"to": 5, "subject": null}',
    '{"to": "a", "subject": null, "body": "b"}',
    '{"to": "a", "subject": "s", "body": {"text": "b"}}',
    "{}",
]
EDGE_CASE_TIMESTAMPS = [
    "17",
    "-17",
    "007",
    " 17",
    "1.5",
    "",
    "soon",
    None,
    True,
    [1],
    -0.75,
    1.5e3,
    10**18,
]
EDGE_CASE_TIMESTAMPS += [
    10**18 - 1,
    1 - 10**18,
    -(10**18),
    10**30,
    str(10**18),
    "17\n",
    1e300,
]

_CSV_FIELDS = {
    COUNT: ["0", "1", "2", "01", '"2"'] * 12 + ["", "-1", " 1", "1" * 19, "\u0661"],
    SECONDS: ["0.10", "3", "2.5", "-0.04", '"1.15"'] * 12
    + ["1.", "0.123", '"2,48"', "n/a"],
    TEXT: [HIGH_TOPIC, "low", "STANDARD", "STD", "5-10", "5-8", "10-20", "Unknown"] * 3
    + [
        "",
        '""',
        '""""',
        " pad ",
        '"a,""b"""',
        "\\",
        '"\\"',
        "#",
        "a\rb",
        "null",
        'a"b',
        '"a"b',
    ],
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    for table, rows in generate_edge_case_rows(seed).items():
        write_parquet(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "consumer_log": _log(rng, _generate_consumer_message),
        "queue_log": _log(rng, _generate_queue_message),
        "topic_mails": _add_duplicates(rng, _generate_topic_mails(rng)),
        "queue_mails": _add_duplicates(rng, _generate_queue_mails(rng)),
        "send_attempts": _add_duplicates(rng, _generate_attempts(rng)),
        "consumer_reports": _add_duplicates(rng, _generate_consumer_reports(rng)),
        "subject_reports": _add_duplicates(rng, _generate_subject_reports(rng)),
        "report_files": _generate_report_files(rng),
        "scenarios": _generate_scenarios(rng),
        "test_runs": _generate_test_runs(rng),
        "publish_requests": _generate_requests(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def at(offset_ms: float) -> datetime:
    return BASE_TIME + timedelta(milliseconds=offset_ms)


def _generate_offset_ms(dice: random.Random) -> int:
    base_offset_ms = dice.choice([0, 0, 16_384, 8_388_000, 90_000_000])
    return base_offset_ms + 500 * dice.randrange(12) + dice.randrange(2)


def _add_duplicates(dice: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + dice.choices(rows, k=len(rows) // 5)


def _log(dice: random.Random, message_fn) -> list[tuple]:
    rows = [(9, "silent.log", 1, "2026-03-08 05:30:00 ERROR - nothing was sent")]
    for run_id in (1, 2, 3, 4):
        for name in dice.sample(["a.log", "B.log", "é/a.log"], 2):
            steps = (
                dice.choice([1, 1, 1, 2, 9000])
                for _ in range(dice.choice([3, 60, 160]))
            )
            rows += [
                (run_id, name, line_no, _generate_log_line(dice, message_fn))
                for line_no in accumulate(steps)
            ]
    return rows


def _generate_log_line(dice: random.Random, message_fn) -> str:
    if dice.random() < 0.2:
        trace = [
            "",
            "\tat x.Y(Y.java:1)",
            "Caused by: ",
            "Caused by:  a ",
            "Caused by: b",
            " at x",
        ]
        return dice.choice(trace)
    prefix = f"2026-03-08 05:30:{dice.randrange(60):02} {dice.choice(['INFO ', 'INFO ', 'ERROR'])} - "
    joined_messages = " ".join(
        message_fn(dice) for _ in range(dice.choice([1, 1, 1, 2, 3]))
    )
    return dice.choice([prefix] * 9 + [" " + prefix, ""]) + joined_messages


def _generate_consumer_message(dice: random.Random) -> str:
    topic = dice.choice(TOPICS)
    consumer = dice.choice(["0", "0", "1", "01"])
    created = BASE_TIME_MS + _generate_offset_ms(dice)
    sent = created + dice.choice([-3, 0, 125, 345, 1024, 2675, dice.randrange(9000)])
    if dice.random() < 0.06:
        created, sent = dice.choice(
            [(0, 2**63 - 1), (1, 2**63), (2**63 - 1, "0005"), ("-1", 1)]
        )
    pad = dice.choice(
        [" "] * 6 + ["", "\t", "\xa0", "\u2028", "\x85", "\x1c", "\u200b"]
    )
    delivery = (
        f"Topic:{pad}{topic}{pad}|{pad}Consumer:{pad}{consumer} | Sent to: "
        f"{dice.choice(RECIPIENTS[:5])} | Created:{pad}{created}{pad}| Sent: {sent}"
    )
    startup = (
        f"Started Consumer {consumer} | Topic: {topic} | Batch: {dice.choice([50, 50, 200])}"
        f" | Wait: {dice.choice([5, 5, 20])}ms"
    )
    other_messages = [
        "Shutdown complete.",
        "Failed: a | b | Status: 0429",
        "Failed: a | Status: null",
        "Error sending to a: gone",
        "Skipping bad JSON",
        "Consumer Error",
        delivery.lower(),
        delivery[:50],
    ]
    return dice.choice([delivery] * 20 + [startup] * 5 + other_messages)


def _generate_queue_message(dice: random.Random) -> str:
    lag = dice.choice(
        [0, 125, 345, dice.randrange(9000)] * 4 + [-5, 2**63 - 1, 2**63, "x"]
    )
    delivery = (
        f"| {dice.choice(['From: a ', 'from:', 'x'])}| To:\xa0b | Subject: {dice.choice(SUBJECTS)}"
        f" | HTTP:{dice.choice([' ', chr(0x2028)])}200 OK | Lag: {lag}ms"
    )
    lane = dice.choice(["High", "Low", "High", "Low", "high", "LOW"])
    startup = f"starting\u3000{lane}Consumers. Concurrency Range: {dice.choice(RANGES)}"
    other_messages = [delivery.upper(), delivery[:-2], "an eRRor", "To: nobody"]
    return dice.choice([delivery] * 12 + [startup] * 2 + other_messages)


def _generate_topic_mails(dice: random.Random) -> list[tuple]:
    def make_payload(**time_fields) -> str:
        mail = {
            "to": dice.choice(RECIPIENTS),
            "subject": dice.choice(SUBJECTS),
            "body": "a&b=c+\0",
        }
        extra_fields = dice.choice([{}, {"meta": {"to": 1, "a": {"to": 2}}}])
        text = json.dumps(
            mail | time_fields | extra_fields, ensure_ascii=dice.random() < 0.5
        )
        return dice.choice(["", " \r\n"]) + text + dice.choice(["", "\t"])

    payloads = (
        MALFORMED_PAYLOADS
        + [make_payload(createdAt=ts) for ts in EDGE_CASE_TIMESTAMPS]
        + [make_payload()] * 5
    )
    payloads += [
        make_payload(createdAt=BASE_TIME_MS + _generate_offset_ms(dice))
        for _ in range(500)
    ]
    return [
        (
            mail_id,
            dice.choice([1, 1, 1, 1, 2, 5, 9]),
            dice.choice(TOPICS),
            dice.choice([0, 0, 0, 1]),
            dice.randrange(300) * 400,
            dice.choice(
                [None, "", "k", "key-1", "key-100", "key-1000", "schlüssel", "鍵"]
            ),
            payload,
            at(_generate_offset_ms(dice) + 0.9),
        )
        for mail_id, payload in enumerate(payloads)
    ]


def _generate_queue_mails(dice: random.Random) -> list[tuple]:
    return [
        (
            mail_id,
            dice.choice([3, 4]),
            dice.choice(TOPICS),
            dice.choice([None, "", " ", "s@x.test", "Subject: sly"]),
            dice.choice([None, *RECIPIENTS]),
            dice.choice([None, "", *SUBJECTS]),
            dice.choice([None, "text"]),
            dice.choice([None, at(_generate_offset_ms(dice) + 0.9)]),
            at(dice.choice([-10_000, -9_999.1, 0])),
        )
        for mail_id in range(500, 700)
    ]


def _generate_attempts(dice: random.Random) -> list[tuple]:
    rows = []
    for mail_id in range(720):
        for attempt_no in dice.sample(
            [1, 2, 3, 5, 20_000, 40_000], dice.choice([0, 1, 1, 2, 5])
        ):
            start_ms = _generate_offset_ms(dice)
            status = dice.choice([200, 200, 200, 202, 429, 429, 500, None])
            rows.append(
                (
                    mail_id,
                    attempt_no,
                    dice.choice([1, 1, 1, 2, 3, 4, 5]),
                    dice.randrange(2),
                    dice.choice([None, 0, 1]),
                    at(start_ms + 0.5),
                    at(start_ms + dice.choice([-1, 0, 1, 499, 1000, 20_000]) + 0.9),
                    status,
                    dice.choice([None, "", "slow\ndown"]),
                    dice.choice([None] * 6 + ["", "peer\rgone"]),
                )
            )
    return rows + [(800, 1, 6, 0, None, at(5), at(5), 200, None, None)]


def _generate_consumer_reports(dice: random.Random) -> list[tuple]:
    return [
        (
            test_id,
            report_no,
            dice.choice(TOPICS),
            dice.choice(["0", "1", "High"]),
            dice.choice([0, 10, 10]),
            dice.choice(DURATIONS),
            dice.choice(DURATIONS),
            dice.choice([10, 20]),
            dice.choice([None, None, 0, 1]),
        )
        for test_id in range(1, 5)
        for report_no in [*range(14), 300, 20_000, 10**17]
        for _ in range(dice.choice([0, 1, 3, 3, 4]))
    ]


def _generate_subject_reports(dice: random.Random) -> list[tuple]:
    return [
        (
            test_id,
            report_no,
            subject,
            dice.choice(RANGES),
            dice.choice(DURATIONS),
            dice.choice(DURATIONS),
            dice.choice([0, 10, 10, 100, 100, 2**62]),
            0,
        )
        for test_id in range(1, 4)
        for report_no in range(40)
        for subject in [
            "VIP",
            "STANDARD",
            *dice.sample(SUBJECTS, dice.choice([0, 0, 1])),
        ]
    ]


def _generate_report_files(dice: random.Random) -> list[tuple]:
    file_contents = [
        "",
        "\n",
        "\ufeff",
        "x;y\n1;2",
        LAYOUTS[0].header,
        "\n" + LAYOUTS[0].header,
    ]
    for layout in LAYOUTS * 6:
        value_pools = [_CSV_FIELDS[field.type] for field in layout.fields]
        rows = [",".join(map(dice.choice, value_pools)) for _ in range(14)]
        rows += [
            "",
            " ",
            layout.header,
            rows[0],
            rows[0] + ",1",
            rows[0].rpartition(",")[0],
        ]
        dice.shuffle(rows)
        line_ending = dice.choice(["\n", "\r\n"])
        bom = dice.choice(["", "\ufeff"])
        suffix = dice.choice(["", line_ending, "\r"])
        file_contents.append(bom + line_ending.join([layout.header, *rows]) + suffix)
    return [
        (file_id, dice.randrange(3, 7), "report.csv", at(dice.randrange(2)), text)
        for file_id, text in enumerate(file_contents)
    ]


def _generate_scenarios(dice: random.Random) -> list[tuple]:
    def sample_value(*values):
        return dice.choice([*values] * 16 + [None, 0])

    def sample_text(unit: str) -> str | None:
        valid = ["15", f"15 {unit}", f"\xa0015{unit.upper()}\n"]
        return dice.choice(
            [*valid, None, "", "5-10", "2 min", "1 ſec", "1234567890", "1 2"]
        )

    rows = []
    for test_id in range(6):
        for scenario_no in range(16):
            start = dice.randrange(14)
            edge_case_ranges = [
                (None, 3),
                (5, 2),
                (2, 299),
                (-(2**63), 2**63 - 1),
                (11, 10**17),
            ]
            report_range = dice.choice(
                [(start, start), (start, start + 2)] * 6 + edge_case_ranges
            )
            for lane in dice.choice([["high", "low"]] * 9 + [["high"]]):
                load = (
                    sample_value(100, 100, 200),
                    dice.choice(["burst", "sequential"] * 5 + [None]),
                )
                settings = (
                    sample_value(4, 4, 10),
                    sample_value(2, 2, 4),
                    sample_value(2),
                    sample_value(50, 200, 250),
                    sample_value(5),
                )
                notes = (
                    sample_text("sec"),
                    sample_text("sec"),
                    1,
                    sample_text("%"),
                    sample_text("%"),
                )
                rows.append(
                    (
                        test_id,
                        scenario_no,
                        lane,
                        *report_range,
                        *load,
                        *settings,
                        *notes,
                    )
                )
    return rows


def _generate_test_runs(dice: random.Random) -> list[tuple]:
    test_id_by_run = {1: 1, 2: 1, 3: 5, 5: 1, 9: 1}
    return [
        (
            run_id,
            test_id,
            dice.choice([None, *range(9)]),
            "topic",
            at(dice.choice([0, 0, 10**8])),
        )
        for run_id, test_id in test_id_by_run.items()
    ]


def _generate_requests(dice: random.Random) -> list[tuple]:
    counts = [None, 0, -3, 1, 2, 7] * 6 + [20_001]
    return [
        (
            2 * i + j,
            transport,
            dice.choice(TOPICS),
            dice.choice([None, "", "VIP"]),
            count,
            at(0.9),
        )
        for i, count in enumerate(counts)
        for j, transport in enumerate(["topic", "queue"])
    ]
