"""Tests for PartEnum signatures, connected components and the Jaccard similarity join."""

import random
from fractions import Fraction

import numpy as np
import pytest

from lanemeter.llm import jaccard_join, partenum
from lanemeter.llm.arrays import Ragged, sizes_to_offsets
from lanemeter.llm.components import find_component_roots
from lanemeter.llm.jaccard_join import (
    SimilarityConfig,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    load_sample_texts,
)
from tests.support import make_df, collect_sorted_rows


def compute_expected_groups(texts: dict, n: int, threshold: float) -> dict[int, tuple]:
    roots = brute_force.find_connected_components(
        texts, brute_force.similar_pairs(texts, n, threshold)
    )
    return {
        doc_id: (len(brute_force.build_shingles(text, n)), roots[doc_id])
        for doc_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def families() -> dict[int, str]:
    """Return near-duplicates above, below and at the threshold, a transitive chain and edge cases."""
    texts = [
        *EDGE_CASE_TEXTS,
        replace_words(EDGE_CASE_TEXTS[-1], 500, 0),
        "ONE",
        "one two",
        "Éa b",
        "éa b",
    ]
    for n_words in (12, 36, 68, 130, 260):
        texts += [
            replace_words(generate_text(n_words, n_words), n % 7, n) for n in range(25)
        ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(generate_text("tie", 30).split()[:n_words]) for n_words in (20, 24, 30)
    ]
    doc_ids = random.Random(0).sample(range(-(10**6), 10**6), len(texts))
    return dict(zip(doc_ids, texts))


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.85", "1"])
def test_signature_overlap_of_similar_sets_exceeds_pruning_budget(threshold):
    min_similarity = Fraction(threshold)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 200), *range(1, 200), 511, 512, 513, 5000]:
        features = rng.integers(2**64, size=union_size, dtype=np.uint64)
        hamming_distance = int(union_size * (1 - min_similarity))
        n_left_only = rng.choice([0, hamming_distance // 2, hamming_distance])
        pair = (
            features[: union_size - hamming_distance + n_left_only],
            features[n_left_only:],
        )
        feature_sets = Ragged(
            np.concatenate(pair), sizes_to_offsets([len(side) for side in pair])
        )
        result = partenum.compute_signatures(feature_sets, min_similarity)
        left_rows, right_rows = (
            np.flatnonzero(result.owner == side) for side in (0, 1)
        )
        assert any(
            len(np.intersect1d(result.signatures.row(a), result.signatures.row(b)))
            > max(result.spare[a], result.spare[b])
            for a in left_rows
            for b in right_rows
        )


def test_components_match_brute_force_on_long_chain_and_random_graph(spark):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *(rng.sample(range(100, 400), 2) for _ in range(200)),
    ]
    edges_df = make_df(
        spark, "high BIGINT, low BIGINT", [(max(edge), min(edge)) for edge in edges]
    )
    roots = brute_force.find_connected_components(range(400), edges)
    assert collect_sorted_rows(find_component_roots(edges_df)) == [
        (node, root) for node, root in roots.items() if node != root
    ]


def test_groups_match_brute_force_when_clusters_span_multiple_blocks(spark, families):
    groups_df = near_duplicate_groups(
        documents(spark, families), SimilarityConfig(block_documents=3)
    )
    assert collect_by_id(
        groups_df, "n_shingles", "component_id"
    ) == compute_expected_groups(families, 5, 0.8)


def test_pairs_and_membership_cover_all_similar_pairs(spark, families):
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, families), SimilarityConfig(3, 0.6, 6)
    )
    expected = brute_force.similar_pairs(families, 3, 0.6)
    identical_pairs = [
        pair
        for pair, (intersection_size, union_size) in expected.items()
        if intersection_size == union_size
    ]
    representatives = brute_force.find_connected_components(families, identical_pairs)
    assert collect_by_id(membership_df, "representative_id") == representatives
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, *sizes)
        for pair, sizes in expected.items()
        if all(representatives[doc_id] == doc_id for doc_id in pair)
    )


def test_passage_shared_by_all_documents_generates_no_candidates(spark):
    texts = [
        f"{generate_text('shared', 60)} {generate_text(n, 150)}" for n in range(300)
    ]
    _, members_df = jaccard_join._generate_candidates(
        documents(spark, texts), SimilarityConfig()
    )
    assert members_df.isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    actual = collect_by_id(
        jaccard_join.jaccard_join_query(spark, sample_dir), "n_shingles", "component_id"
    )
    assert actual == compute_expected_groups(load_sample_texts(sample_dir), 4, 0.85)
