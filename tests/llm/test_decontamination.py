"""Tests for block-max WAND and benchmark contamination detection. Test items are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from lanemeter.llm.decontamination import (
    ContaminationConfig,
    decontamination_query,
    find_leaks,
)
from lanemeter.llm.wand import InvertedIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    load_sample_texts,
)
from tests.support import make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING, answer STRING"


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [1, 120, 400])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    density = 1 / np.arange(1, 61)[:, None]
    impacts = (rng.pareto(1.5, (60, 300)) * 20 + 1).astype(int)
    impacts *= rng.random((60, 300)) < density
    hashes = rng.integers(2**64, size=80, dtype=np.uint64)
    term_ids, entry_ids = np.nonzero(impacts)
    index = InvertedIndex(
        hashes[term_ids], entry_ids, impacts[term_ids, entry_ids], block_size
    )

    query_term_mask = rng.random((100, 80)) < rng.random((100, 1)) / 2
    query_ids, term_ids = np.tile(np.nonzero(query_term_mask), 2)
    matched_positions, index_term_ids = index.look_up(hashes[term_ids])
    hits = index.search(query_ids[matched_positions], index_term_ids, threshold)

    scores = query_term_mask[:, :60] @ impacts
    expected = [(q, e, scores[q, e]) for q, e in zip(*np.nonzero(scores >= threshold))]
    assert expected and sorted(zip(*hits)) == expected


@pytest.mark.parametrize(
    ("rule", "shard_words"),
    [(ContaminationConfig(), 10**6), (ContaminationConfig(1), 400)],
)
def test_detects_injected_items_and_ignores_near_misses(spark, rule, shard_words):
    items = [
        generate_text(("item", n), n_words)
        for n, n_words in enumerate([45, 12, 60, 700, 45, 45, 45])
    ]
    contaminated_texts = {
        **{
            100 + n: f"{generate_text(n, n)} {items[0]} {generate_text(-n, 130 - n)}"
            for n in range(0, 130, 7)
        },
        1: f"{EDGE_CASE_TEXTS[-1]} “{items[1].upper().replace(' ', ', ')}”",
        2: f"{generate_text(2, 300)}\n{replace_words(items[2], 5, 0)}",
        3: f"{generate_text(3, 50)} {items[3]}",
    }
    clean_texts = {
        4: " ".join(reversed(items[4].split())),
        5: f"{generate_text(5, 80)} {' '.join(items[5].split()[30:])}",
        6: " ".join(items[3].split()[:100]),
        7: "too short to tell",
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
    }
    rows = [
        *enumerate(items),
        (0, items[0]),
        (7, clean_texts[7]),
        (8, None),
        (9, ""),
        (None, clean_texts[4]),
    ]
    benchmark_df = make_df(spark, "item_id BIGINT, text STRING", rows)
    leaks_df = find_leaks(
        documents(spark, contaminated_texts | clean_texts),
        benchmark_df,
        rule,
        shard_words=shard_words,
    )
    assert collect_by_id(leaks_df, "item_id") == {
        doc_id: doc_id * (doc_id < 100) for doc_id in contaminated_texts
    }


def test_question_and_answer_are_verified_separately(spark):
    question = generate_text("question", 22)
    answer = generate_text("answer", 10)
    partial_question = " ".join(question.split()[8:])
    texts = [
        f"{question} {answer}",
        question,
        answer,
        partial_question,
        f"{partial_question} {answer}",
    ]
    benchmark_df = make_df(
        spark, ITEMS_SCHEMA, [(1, question, answer), (2, "天地玄黄宇宙洪荒日月", None)]
    )
    leaks_df = find_leaks(
        documents(spark, [*texts, "曰天地玄黄，宇宙洪荒。日月盈"]),
        benchmark_df,
        answer="answer",
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "question_overlap", "answer_overlap"
    ) == [
        (0, 1.0, 1.0),
        (1, 1.0, 0.0),
        (4, 0.6, 1.0),
        (5, 1.0, 1.0),
    ]


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, ITEMS_SCHEMA, [])
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    item_ids_by_doc = {
        doc_id: sorted(item["item_id"] for item in items if item["text"] in text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    actual = collect_by_id(
        decontamination_query(spark, sample_dir), "contaminated", "item_ids"
    )
    assert actual == {
        doc_id: (bool(ids), ids) for doc_id, ids in item_ids_by_doc.items()
    }
