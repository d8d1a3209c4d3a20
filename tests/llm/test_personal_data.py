"""Tests for PII detection and masking. All addresses, numbers and identifiers are synthetic."""

import random
from collections import Counter

from lanemeter.llm.personal_data import (
    FORMATS,
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
    personal_data_query,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import make_df

CARD_NUMBER = "4111111111111111"


def collect_spans(df, discovered: bool) -> dict[int, list[tuple]]:
    return {
        doc_id: [
            tuple(span.values())
            for span in spans
            if (span["kind"] not in FORMATS) == discovered
        ]
        for doc_id, spans in collect_by_id(df, "spans").items()
    }


def collect_discovered_values(spark, texts: list[str], **options) -> set[str]:
    spans_by_doc = collect_spans(
        find_personal_data(documents(spark, texts), **options), discovered=True
    )
    return {
        texts[doc_id][start:end]
        for doc_id, spans in spans_by_doc.items()
        for _, start, end in spans
    }


def test_query_matches_brute_force(spark, sample_dir):
    count_columns = [f"n_{kind}" for kind in FORMATS]
    actual = collect_by_id(
        personal_data_query(spark, sample_dir), *count_columns, "base_sha256", "spans"
    )
    for doc_id, text in load_sample_texts(sample_dir).items():
        spans = brute_force.personal_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert actual[doc_id][:5] == (
            *(kind_counts[kind] for kind in FORMATS),
            brute_force.sha256(serialized_spans),
        )
        assert actual[doc_id][5].startswith(serialized_spans)


def test_known_formats_match_brute_force_on_edge_cases_and_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"a@._-+ ()%😀\n",
        "b.c",
        "1",
        "25",
        "256",
        ".1.1",
        "+1 ",
        CARD_NUMBER,
        "555-0100",
        "x@y.z",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f+g@h.i",
        "0000000000000000000001.2.3.4 1.2.3.4.5.6.7.8 99999999999999999999.1.1.1 1.1.1.256",
        f"😀 {CARD_NUMBER} 1.2.3.4, 4111 1111-1111 1111, {CARD_NUMBER[:-1]}2, +1234567, +12345678",
        "1 " * 40_000 + "a@b" + ".c" * 20_000,
        "me@example.com, " * 3_000,
        *("".join(rng.choices(fragments, k=25)) for _ in range(400)),
    ]
    actual = collect_spans(
        find_personal_data(documents(spark, texts)), discovered=False
    )
    assert actual == dict(enumerate(map(brute_force.personal_spans, texts)))


def test_long_runs_of_letters_or_digits_take_linear_time(spark):
    texts = ["a" * 400_000 + " a@b.c", "7" * 400_000]
    actual = collect_spans(
        find_personal_data(documents(spark, texts)), discovered=False
    )
    assert actual == {0: [("email", 400_001, 400_006)], 1: []}


def test_bootstrapping_iteratively_discovers_new_formats_from_seeds(spark):
    local_numbers = [f"555-01{n:02}" for n in range(8)]
    phrases = [
        *(f"call me +1 202 555 01{n:02}" for n in range(60)),
        *(f"call me {number}" for number in local_numbers),
        *(f"pager id: {number}" for number in local_numbers),
        "pager id: ZX81-4471",
        f"call me {CARD_NUMBER[:-1]}2",
        "call me 2026-03-01",
        *(f"part no AB{n}000" for n in range(20)),
        *(f"part no 10.0.0.{n}" for n in range(4)),
    ]
    texts = [
        f"{generate_text(n, 3)} {phrase} {generate_text(-n - 1, 3)}"
        for n, phrase in enumerate(phrases)
    ]
    assert collect_discovered_values(
        spark, texts, bootstrap=BootstrapConfig(1, min_confidence=0.65)
    ) == set(local_numbers)
    two_round_values = collect_discovered_values(
        spark, texts, bootstrap=BootstrapConfig(2, min_confidence=0.65)
    )
    assert two_round_values == {*local_numbers, "ZX81-4471"}


def test_bootstrapping_uses_custom_seeds_and_ignores_duplicate_seeds(spark):
    badges = [f"EMP-{n}00" for n in range(8)]
    texts = (
        [f"badge {badge}" for badge in badges]
        + ["order a@b.example"] * 50
        + ["order QX-1234"]
    )
    seeds_df = make_df(
        spark, "value STRING", [(badge.lower(),) for badge in badges[1:]] + [(None,)]
    )
    assert collect_discovered_values(spark, texts, seeds=seeds_df) == set(badges)


def test_masking_replaces_only_detected_spans(spark):
    cases = {
        f"😀 a@b.example, é 1.2.3.4 and {CARD_NUMBER}": "😀 [EMAIL], é [IP] and [CARD]",
        "root@10.0.0.1 stays one": "[EMAIL] stays one",
        "1.2.3.4+1 202 555 0100.": "[IP][PHONE].",
        f"+1 (202) 555-0100 {CARD_NUMBER} glued": "[IDENTIFIER] [IDENTIFIER] glued",
    }
    masked_df = mask_personal_data(documents(spark, [*cases, *EDGE_CASE_TEXTS]))
    assert collect_by_id(masked_df, "text") == dict(
        enumerate([*cases.values(), *EDGE_CASE_TEXTS])
    )
