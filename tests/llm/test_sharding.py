"""Tests for the invariants and edge-cut reduction of balanced label propagation."""

import random
import zlib
from collections import Counter

from pyspark.sql import Row

from lanemeter.llm.sharding import (
    ShardingConfig,
    assign_shards,
    balanced_shards_query,
    approve_moves,
    write_shards,
)
from tests.llm.brute_force import group_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import make_df, collect_sorted_rows

LINKS_SCHEMA = "doc_id BIGINT, linked_id BIGINT, weight BIGINT"


def validate_and_get_shard_sizes(rows: list[dict]) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    shards = group_rows(rows, "shard", "slot")
    assert all(
        [row["slot"] for row in group] == list(range(len(group)))
        for group in shards.values()
    )
    return [sum(row["size"] for row in group) for group in shards.values()]


def test_query_balances_shards_by_bytes_and_colocates_duplicates(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    result = balanced_shards_query(spark, sample_dir).toArrow()
    assert collect_sorted_rows(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    rows = result.to_pylist()
    sizes = validate_and_get_shard_sizes(rows)
    assert {row["shard"] for row in rows} == set(range(40))
    assert all(abs(size * 40 / sum(sizes) - 1) < 0.04 for size in sizes)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )


def test_propagation_keeps_edge_cut_low_when_every_document_has_links(spark):
    texts = [generate_text(n, 10) for n in range(2400)]
    links = [(n, m, 1) for n in range(2400) for m in range(n - n % 4, n)]
    invalid_links = [
        (None, 1, 9),
        (1, None, 9),
        (1, 999, None),
        (1, 999, -5),
        (1, -1, 9),
        (7, 7, 9),
    ]
    links_df = make_df(spark, LINKS_SCHEMA, links + invalid_links)
    assignments_df = assign_shards(documents(spark, texts), links_df, ShardingConfig(4))
    rows = assignments_df.toArrow().to_pylist()
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    # Random assignment would cut 75% of the links.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b, _ in links) < 0.1 * len(
        links
    )
    sizes = validate_and_get_shard_sizes(rows)
    assert all(abs(size * 4 / sum(sizes) - 1) <= 0.02 for size in sizes)


def test_splits_oversized_duplicate_group_and_colocates_documents_with_shared_lines(
    spark,
):
    pairs = [
        f"{generate_text(n // 2, 30)}\n{generate_text(-n - 1, 5)}" for n in range(200)
    ]
    texts = [
        *pairs,
        *(generate_text(("own", n), 30) for n in range(1800)),
        *[generate_text("copy", 30)] * 1000,
    ]
    rows = (
        assign_shards(documents(spark, texts), balance=ShardingConfig(8))
        .toArrow()
        .to_pylist()
    )
    sizes = validate_and_get_shard_sizes(rows)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    assert max(sizes) < 1.06 * min(sizes)
    assert all(shard_by_doc[n] == shard_by_doc[n + 1] for n in range(0, 200, 2))


def test_assigns_and_writes_all_edge_case_texts(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    write_shards(
        docs_df,
        assign_shards(docs_df, balance=ShardingConfig(5)),
        str(tmp_path / "shards"),
    )
    written = collect_by_id(
        spark.read.parquet(str(tmp_path / "shards")), "text", "shard"
    )
    assert [written[n][0] for n in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert (
        Counter(shard for _, shard in written.values())[
            written[len(EDGE_CASE_TEXTS) - 1][1]
        ]
        == 1
    )


def test_approve_moves_allows_swaps_and_respects_size_limits():
    def make_move(source: int, target: int, gain_class: int, size: int) -> Row:
        return Row(
            shard=source, wanted=target, gain_class=gain_class, ticket=0, size=size
        )

    swap = [make_move(0, 1, 5, 40), make_move(1, 0, 1, 40)]
    assert approve_moves([*swap, make_move(0, 1, 2, 9)], [100, 100], 98, 102) == swap

    rng = random.Random(0)
    for _ in range(100):
        moves = [
            make_move(*rng.sample(range(4), 2), n, rng.randint(1, 9)) for n in range(30)
        ]
        sizes = [100] * 4
        approved = approve_moves(moves, sizes, 90, 110)
        for shard, size in enumerate(sizes):
            size_delta = sum(
                m.size * ((m.wanted == shard) - (m.shard == shard)) for m in approved
            )
            assert 90 <= size == 100 + size_delta <= 110
