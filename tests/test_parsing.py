"""Fuzz the parsers against Python reference implementations.

Typical inputs get one or two random mutations, which exercises the boundary between each parser's
fast path and its general path. All log lines, payloads and mutations are synthetic.
"""

import json
import random
from decimal import Decimal

import regex

from lanemeter.parsing import consumer_log, queue_log
from lanemeter.parsing.payloads import decode_payloads
from tests.awkward_tables import BASE_TIME_MS, at
from tests.support import make_df, collect_sorted_rows

TOPIC_DELIVERY_PATTERN = (
    r"Topic:([^|]+)\|\s*Consumer:([^|]+)\|\s*Sent to:([^|]+)\|"
    r"\s*Created:\s*([0-9]+)\s*\|\s*Sent:\s*([0-9]+)"
)
QUEUE_DELIVERY_PATTERN = r"(?is)Subject:([^|]+)\|.*?Lag:\s*([0-9]+)ms"
LOG_MUTATIONS = [
    "",
    " ",
    "|",
    ":",
    "\t",
    "\u3000",
    "~",
    "é",
    "-",
    "0",
    "9" * 19,
    "ms",
    "ERROR",
]
LOG_MUTATIONS += ["Topic:", "Topic: x ", "subject: x |", "Lag: 1ms"]
JSON_MUTATIONS = [
    *'" \\{}[],:0-.e\t\n/ué\x7f',
    "",
    "\\\\",
    '\\"',
    "\\u00e9",
    "\\ud83d\\udcec",
    "9" * 6,
]


def mutate_texts(originals: list[str], mutations: list[str]) -> list[str]:
    rng, texts = random.Random(11), list(originals)
    for _ in range(6000):
        text = rng.choice(originals)
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index] + rng.choice(mutations) + text[index + rng.randrange(2) :]
            )
        texts.append(text)
    return texts


def extract_expected_fields(
    pattern: str, num_int_fields: int, lines: list[str]
) -> list[tuple]:
    expected = []
    for line_no, line in enumerate(lines):
        if match := regex.search(pattern, line):
            text_fields = match.groups()[:-num_int_fields]
            int_fields = [*map(int, match.groups()[-num_int_fields:])]
            if max(int_fields) < 2**63:
                expected.append((line_no, *map(str.strip, text_fields), *int_fields))
    assert len(lines) / 5 < len(expected) < len(lines)
    return expected


def make_log_df(spark, lines: list[str]):
    return make_df(
        spark, "consumer_log", [(1, "a", *line) for line in enumerate(lines)]
    )


def test_topic_delivery_parser_matches_reference(spark):
    valid_line = "INFO - Topic: high-a | Consumer: 3 | Sent to: a@x.test | Created: 170 | Sent: 1700"
    lines = mutate_texts(
        [valid_line, valid_line, f"{valid_line} {valid_line.replace('3', '4')}"],
        LOG_MUTATIONS,
    )
    columns = ("line_no", "topic", "consumer", "recipient", "created_ms", "sent_ms")
    actual = collect_sorted_rows(
        consumer_log.deliveries(make_log_df(spark, lines)), *columns
    )
    assert actual == extract_expected_fields(TOPIC_DELIVERY_PATTERN, 2, lines)


def test_queue_delivery_parser_matches_reference(spark):
    valid_line = "INFO - | To: a@x.test | Subject: VIP | HTTP: 200 OK | Lag: 345ms"
    lines = mutate_texts(
        [valid_line, valid_line, f"{valid_line.lower()} {valid_line}"], LOG_MUTATIONS
    )
    actual = collect_sorted_rows(
        queue_log.deliveries(make_log_df(spark, lines)),
        "line_no",
        "subject",
        "latency_ms",
    )
    assert actual == extract_expected_fields(QUEUE_DELIVERY_PATTERN, 1, lines)


def decode_expected_payload(payload: str) -> tuple:
    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("A name is repeated.")
        return dict(pairs)

    try:
        mail = json.loads(
            payload, object_pairs_hook=reject_duplicate_keys, parse_float=Decimal
        )
    except ValueError:
        return ("bad_json",)
    if not isinstance(mail, dict):
        return ("bad_json",)
    created_ms = mail.get("createdAt", BASE_TIME_MS)
    if isinstance(created_ms, str) and regex.fullmatch("-?[0-9]+", created_ms):
        created_ms = int(created_ms)
    if type(created_ms) not in (int, Decimal) or not -(10**18) < created_ms < 10**18:
        return ("bad_created_at",)
    for field in ("to", "subject", "body"):
        if not isinstance(mail.get(field), str):
            return (f"bad_{field}",)
    # UTF-8 cannot encode unpaired surrogates, so they are replaced with question marks.
    text_fields = (
        mail[field].encode(errors="replace").decode()
        for field in ("to", "subject", "body")
    )
    return *text_fields, int(created_ms)


def test_decode_payloads_matches_reference(spark):
    template = '{{ "to": "a@x.test", "subject": "{}", "body": "{}", "createdAt": 1772863671418 }}'
    subject_body_pairs = [
        ("hello", "plain text"),
        ("null", r"a \"b\" c:\\d\n\/"),
        (r"\t", ""),
    ]
    payloads = mutate_texts(
        [template.format(*pair) for pair in subject_body_pairs], JSON_MUTATIONS
    )
    records = [
        (i, 1, "high", 0, i, None, payload, at(0)) for i, payload in enumerate(payloads)
    ]
    decoded_df = decode_payloads(make_df(spark, "topic_mails", records))
    columns = ("mail_id", "reason", "recipient", "subject", "body", "created_ms")
    for mail_id, reason, *values in collect_sorted_rows(decoded_df, *columns):
        actual = (reason,) if reason else tuple(values)
        assert actual == decode_expected_payload(payloads[mail_id]), payloads[mail_id]
