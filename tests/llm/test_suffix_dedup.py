"""Tests for suffix sorting and substring deduplication."""

import os
import random

import numpy as np
import pytest

from lanemeter.llm.corpus import select_texts
from lanemeter.llm.multikey import as_words, common_prefix_lengths, multikey_argsort
from lanemeter.llm.suffix_dedup import (
    SortPlan,
    choose_splitters,
    remove_repeats,
    suffix_dedup_query,
)
from lanemeter.llm.suffixes import SuffixFormat
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    load_sample_texts,
)


@pytest.mark.parametrize("count", [1, 2, 3000])
def test_multikey_quicksort_order_and_common_prefix_lengths(count):
    rng = np.random.default_rng(count)
    strings = rng.choice(
        np.array([0, 1, 255], np.uint8), (count, 24), p=[0.9, 0.05, 0.05]
    )
    sorted_strings = strings[multikey_argsort(as_words(strings))]
    rows = [row.tobytes() for row in sorted_strings]
    assert rows == sorted(row.tobytes() for row in strings)
    expected_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *rows], rows)
    ]
    assert common_prefix_lengths(as_words(sorted_strings)).tolist() == expected_lengths


@pytest.mark.parametrize(
    ("length", "plan"),
    [(50, SortPlan()), (50, SortPlan(300, passes=3)), (12, SortPlan(2000))],
)
def test_remove_repeats_matches_brute_force_regardless_of_bucket_boundaries(
    spark, length, plan
):
    rng = random.Random(length)
    passage = generate_text("passage", 40)
    near_threshold_spans = [passage.encode()[n : n + 45 + n % 10] for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        replace_words(EDGE_CASE_TEXTS[-1], 300, 0),
        *(
            f"<{n}>{span.decode(errors='ignore')}|"
            for n, span in enumerate(near_threshold_spans)
        ),
        *(
            f"{generate_text(n, 3)} {passage} {generate_text(-n, 3)}"
            for n in range(400)
        ),
        *("".join(rng.choices("\0a", [9, 1], k=200)) for _ in range(40)),
        *["x" * 25] * 4,
        generate_text("twice", 30) * 2,
    ]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    result = remove_repeats(documents(spark, texts), length, plan)
    assert collect_by_id(
        result, "n_bytes", "removed", "kept"
    ) == brute_force.remove_repeats(texts, length)


def test_splitters_avoid_bucket_skew_for_heavily_duplicated_text(spark):
    texts_df = select_texts(documents(spark, [generate_text(0, 9)] * 20_000))
    suffix_format = SuffixFormat(50)
    splitters = choose_splitters(
        texts_df, suffix_format, SortPlan(bucket_suffixes=1000)
    )
    keys = [
        suffix_format.keys(s)
        for batch in texts_df.toArrow().to_batches()
        for s in suffix_format.extract(batch)
    ]
    assert np.bincount(np.searchsorted(splitters, np.concatenate(keys))).max() < 1600


def test_query_matches_brute_force(spark, sample_dir):
    expected = {
        doc_id: (
            size,
            size - len(deduplicated),
            len(removed_spans),
            brute_force.sha256(deduplicated),
        )
        for doc_id, (size, removed_spans, deduplicated) in brute_force.remove_repeats(
            load_sample_texts(sample_dir), 50
        ).items()
    }
    result = suffix_dedup_query(spark, sample_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
