"""Tests for genetic sequence packing and the round trip of token ids through packed sequences."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from lanemeter.llm import packing
from lanemeter.llm.grouping_ga import Island
from lanemeter.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tests.llm.brute_force import group_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import make_df, collect_sorted_rows

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def generate_triplet_sizes(n_bins: int) -> np.ndarray:
    """Generate size triplets that exactly fill bins of 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, n_bins)
    small = rng.integers(250, (1000 - large) // 2)
    return np.concatenate([large, small, 1000 - large - small])


def validate_and_count_sequences(rows: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = group_rows(rows, "sequence_id", "offset")
    for pieces in sequences.values():
        *offsets, total = [0, *accumulate(piece["length"] for piece in pieces)]
        assert [piece["offset"] for piece in pieces] == offsets and total <= capacity
    return len(sequences)


def encode_full_texts(tokenizer_path: str, texts: list) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


def test_crossover_assigns_each_item_once_without_empty_or_overfull_bins():
    island = Island(generate_triplet_sizes(40), 1000, np.random.default_rng(0))
    parents = island.founders(2)
    for _ in range(200):
        parents = [parents[1], island.cross(*parents)]
        bin_loads = np.bincount(parents[1], island.sizes)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1000


def test_genetic_packing_beats_best_fit_decreasing_and_is_independent_of_partitioning(
    spark,
):
    sizes = generate_triplet_sizes(60)
    n_best_fit_bins = (
        Island(sizes, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    pieces_df = make_df(
        spark, PIECES_SCHEMA, [(n, 0, int(size)) for n, size in enumerate(sizes)]
    )
    single_partition, multi_partition = (
        pack_pieces(pieces_df.repartition(n), 1000).toArrow() for n in (1, 5)
    )
    assert (
        validate_and_count_sequences(single_partition.to_pylist(), 1000)
        <= n_best_fit_bins - 3
    )
    assert collect_sorted_rows(single_partition) == collect_sorted_rows(multi_partition)


def test_token_ids_round_trip_through_packed_sequences(spark, word_bpe):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(n, n % 40) for n in range(300)),
    ]
    pieces_df = tokenize_into_pieces(documents(spark, texts), word_bpe, length=64)
    packed = pack_pieces(
        pieces_df, 64, EvolutionConfig(cohort_pieces=500, generations=5)
    ).toArrow()
    rows = packed.to_pylist()
    validate_and_count_sequences(rows, 64)
    assembled_df = assemble_sequences(spark.createDataFrame(packed))
    sequences = dict(collect_sorted_rows(assembled_df, "sequence_id", "ids"))

    restored = []
    for doc_pieces in group_rows(rows, "doc_id", "piece").values():
        assert [piece["start"] for piece in doc_pieces] == list(
            range(0, 64 * len(doc_pieces), 64)
        )
        parts = (
            sequences[p["sequence_id"]][4 * p["offset"] :][: 4 * p["length"]]
            for p in doc_pieces
        )
        restored.append(b"".join(parts))
    assert restored == encode_full_texts(word_bpe, texts)


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, 11)]), 10)


def test_query_packs_expected_pieces_near_optimally(spark, sample_dir, word_bpe):
    texts = load_sample_texts(sample_dir)
    expected = [
        (
            doc_id,
            offset // 8192,
            offset // 4,
            len(piece := token_bytes[offset : offset + 8192]) // 4,
            zlib.crc32(piece),
        )
        for doc_id, token_bytes in zip(
            texts, encode_full_texts(word_bpe, list(texts.values()))
        )
        for offset in range(0, len(token_bytes), 8192)
    ]
    packed = packing.genetic_packing_query(spark, sample_dir).toArrow()
    assert collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        validate_and_count_sequences(packed.to_pylist(), 2048)
        <= sum(row[3] for row in expected) / 2048 + 2
    )
