"""Partition documents into evenly sized shards, co-locating linked documents where possible.

Uses balanced label propagation (Ugander and Backstrom, 2013). Identical texts are grouped into one
node. Each round, a join computes every node's total edge weight to each shard, and nodes that would
benefit propose a move. Proposals are aggregated by source, target and gain, and quotas on those
aggregates keep every shard within capacity. Finally, isolated nodes even out the shard sizes.

Only aggregates are collected to the driver, regardless of corpus size: at most `_HEAVY_PER_SHARD`
sizes per shard, and `_LOTTERY_TICKETS` (the number of gain classes) times `_TICKETS` sums per pair
of shards.
"""

import heapq
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    octet_length,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from lanemeter.llm import corpus
from lanemeter.operators.joins import broadcast_if_small, join_totals
from lanemeter.operators.running import row_count, with_running_aggregates, sum_of
from lanemeter.session import staged

RECORD_OVERHEAD = 16
_HEAVY_PER_SHARD = 32
_LOTTERY_TICKETS = 12
_TICKETS = 2
_BLOCKS = 1024
_MOVE_GROUP_KEY = ["shard", "wanted", "gain_class", "ticket"]


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count, label propagation rounds, and allowed relative deviation from the mean size."""

    shards: int = 40
    rounds: int = 4
    slack: float = 0.02


def assign_shards(
    documents: DataFrame,
    links: DataFrame | None = None,
    balance: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return each document's `size`, `shard` and `slot` (gapless in-shard index, in shuffled order).

    `links` has `doc_id`, `linked_id` and an integer `weight`, and defaults to `shared_line_links`.
    Links are undirected and duplicates are summed. Links with a null, an unknown document or a
    non-positive weight are ignored. Identical texts are co-located unless they exceed one shard.

    The size is the text's UTF-8 byte length plus 16, so a null or empty text has size 16. A text
    larger than a shard gets its own shard. Ties are broken by hashing the data, so the result is
    deterministic. The package's rules for ids and extra columns apply; empty input returns no rows.
    """
    texts = corpus.select_texts(documents)
    size = octet_length("text").cast("bigint") + RECORD_OVERHEAD
    doc_sizes = staged(
        texts.select("doc_id", size.alias("size"), xxhash64("text").alias("content"))
    )
    target_size = (doc_sizes.agg(F.sum("size")).first()[0] or 1) / balance.shards
    doc_nodes = staged(_assign_nodes(doc_sizes, target_size))
    edges = staged(
        _build_edges(shared_line_links(texts) if links is None else links, doc_nodes)
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    node_sizes = doc_nodes.groupBy("node").agg(F.sum("size").alias("size"))
    nodes = staged(node_sizes.join(degrees, "node", "left"))

    is_heavy = col("size") > target_size / _HEAVY_PER_SHARD
    is_linked = col("degree").isNotNull()
    heavy_nodes, loads = _place_largest_first(nodes.filter(is_heavy), balance.shards)
    initial = heavy_nodes.unionByName(
        _fill_shards(nodes.filter(~is_heavy & is_linked), loads)
    )
    refined, loads = _propagate_labels(staged(initial), edges, target_size, balance)
    node_shards = refined.unionByName(
        _fill_shards(nodes.filter(~is_heavy & ~is_linked), loads)
    )

    doc_shards = doc_nodes.join(node_shards.select("node", "shard"), "node").select(
        "doc_id", "size", "shard", _block("doc_id")
    )
    slot_agg = {"slot": row_count()}
    numbered = with_running_aggregates(
        doc_shards,
        ["shard"],
        ["block", "doc_id"],
        slot_agg,
        exclusive=True,
        block_bits=0,
    )
    return numbered.drop("block")


def shared_line_links(texts: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Link each document to the lowest id sharing each of its long lines, weighted by line bytes."""
    lines = texts.select(
        "doc_id", explode(array_distinct(split("text", "\n"))).alias("line")
    )
    long_lines = staged(
        lines.filter(octet_length("line") >= min_bytes).select(
            "doc_id",
            xxhash64("line").alias("line"),
            octet_length("line").alias("weight"),
        )
    )
    line_stats = long_lines.groupBy("line").agg(
        F.min("doc_id").alias("linked_id"), F.count("*").alias("n")
    )
    links = join_totals(long_lines, line_stats.filter("n > 1"), ["line"])
    return links.filter("doc_id != linked_id").select("doc_id", "linked_id", "weight")


def write_shards(
    documents: DataFrame, assignments: DataFrame, output_path: str
) -> None:
    """Write the documents as Parquet partitioned by `shard`, with consecutive slots in each file."""
    doc_slots = assignments.select("doc_id", "shard", "slot")
    sharded = (
        corpus.deduplicate_by_id(documents)
        .drop("shard", "slot")
        .join(doc_slots, "doc_id")
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_path)


def balanced_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the corpus into 40 shards of similar byte size, co-locating related texts."""
    documents = corpus.read_corpus(spark, data_dir)
    checksums = corpus.select_texts(documents).select(
        "doc_id", crc32("text").alias("text_crc32")
    )
    return checksums.join(assign_shards(documents), "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _block(col_name: str) -> Column:
    return pmod(xxhash64(col_name), lit(_BLOCKS)).alias("block")


def _assign_nodes(doc_sizes: DataFrame, target_size: float) -> DataFrame:
    """Map each document to a `node`, salting duplicate groups that exceed a shard into small nodes."""
    oversized = (
        doc_sizes.groupBy("content")
        .agg(F.sum("size").alias("bytes"))
        .filter(col("bytes") > target_size)
    )
    n_salts = coalesce(ceil(col("bytes") * 2 * _HEAVY_PER_SHARD / target_size), lit(1))
    node = xxhash64("content", pmod(xxhash64("doc_id"), n_salts))
    joined = join_totals(doc_sizes, oversized, ["content"], "left")
    return joined.select("doc_id", "size", node.alias("node"))


def _build_edges(links: DataFrame, doc_nodes: DataFrame) -> DataFrame:
    """Return the total link `weight` for each (`node`, `neighbour`) pair, in both directions."""
    endpoints = doc_nodes.select("doc_id", "node")
    edges = (
        links.filter("weight > 0")
        .select("doc_id", "linked_id", "weight")
        .join(endpoints, "doc_id")
        .join(endpoints.toDF("linked_id", "neighbour"), "linked_id")
        .filter("node != neighbour")
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)", "weight"
    )
    return symmetric_edges.groupBy("node", "neighbour").agg(
        F.sum("weight").alias("weight")
    )


def _place_largest_first(
    heavy_nodes: DataFrame, n_shards: int
) -> tuple[DataFrame, list[int]]:
    """Assign each of the few heavy nodes to the least loaded shard; return assignments and loads."""
    load_heap = [(0, shard) for shard in range(n_shards)]
    assignments = []
    for node in sorted(heavy_nodes.collect(), key=lambda row: (-row.size, row.node)):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + node.size, shard))
        assignments.append((*node, shard))
    loads = [load for load, _ in sorted(load_heap, key=lambda entry: entry[1])]
    schema = heavy_nodes.withColumn("shard", lit(0)).schema
    return heavy_nodes.sparkSession.createDataFrame(assignments, schema), loads


def _fill_shards(nodes: DataFrame, loads: list[int]) -> DataFrame:
    """Order nodes by hash and split them by cumulative size to equalise loads (water-filling)."""
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    target_load = min(
        (total_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    bounds = list(accumulate(max(target_load - load, 0.0) for load in loads))[:-1]
    running_totals = with_running_aggregates(
        nodes.select("*", _block("node"), lit(0).alias("line")),
        ["line"],
        ["block", "node"],
        {"reach": sum_of("size")},
        block_bits=0,
    )
    midpoint = col("reach") - col("size") / 2
    preceding_bounds = F.filter(
        lit(bounds).cast("array<double>"), lambda bound: bound <= midpoint
    )
    return running_totals.select(
        *nodes.columns, F.size(preceding_bounds).alias("shard")
    )


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, target_size: float, balance: ShardingConfig
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the reassigned nodes and the shard loads."""
    shard_sizes = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
    loads = [shard_sizes.get(shard, 0) for shard in range(balance.shards)]
    mean = sum(loads) / balance.shards
    # No minimum load is needed if there are enough isolated nodes to rebalance the shards later.
    can_rebalance = mean * (1 + balance.slack) <= target_size
    limits = (
        (0, target_size)
        if can_rebalance
        else (mean * (1 - balance.slack), mean * (1 + balance.slack))
    )
    for round_no in range(balance.rounds):
        proposals = staged(_propose_moves(nodes, edges, round_no))
        move_groups = (
            proposals.filter("wanted IS NOT NULL")
            .groupBy(*_MOVE_GROUP_KEY)
            .agg(F.sum("size").alias("size"))
        )
        approved = approve_moves(move_groups.collect(), loads, *limits)
        if not approved:
            break
        quotas = nodes.sparkSession.createDataFrame(approved, move_groups.schema).toDF(
            *_MOVE_GROUP_KEY, "granted"
        )
        new_shard = when(col("granted").isNotNull(), col("wanted")).otherwise(
            col("shard")
        )
        decisions = proposals.join(
            broadcast_if_small(quotas, len(approved)), _MOVE_GROUP_KEY, "left"
        )
        nodes = decisions.select("node", "size", "degree", new_shard.alias("shard"))
    return nodes, loads


def _propose_moves(nodes: DataFrame, edges: DataFrame, round_no: int) -> DataFrame:
    """Return each node with its proposed target shard (`wanted`), if any, and its move group key.

    A node only moves towards a higher-ranked neighbour, which stops two nodes from simply swapping
    shards. Ranks are resampled each round and favour high-degree nodes.
    """
    node_hash = pmod(xxhash64("node", lit(round_no)), lit(1 << 40))
    ranked = nodes.withColumn("rank", log((node_hash + 1) / (1 << 40)) / col("degree"))
    shard_weights = (
        edges.join(
            ranked.select(col("node").alias("neighbour"), "shard", "rank"), "neighbour"
        )
        .groupBy("node", col("shard").alias("there"))
        .agg(F.sum("weight").alias("pull"), F.max("rank").alias("top_rank"))
    )
    is_current_shard = col("there") == col("shard")
    is_candidate = ~is_current_shard & (col("top_rank") > col("rank"))
    scored = (
        ranked.join(shard_weights, "node", "left")
        .groupBy("node", "size", "degree", "shard")
        .agg(
            F.max(when(is_current_shard, col("pull")).otherwise(0)).alias("held"),
            F.max(when(is_candidate, struct("pull", "top_rank", "there"))).alias(
                "best"
            ),
        )
    )
    gain = col("best.pull") - col("held")
    raw_gain_class = floor(log2(when(gain > 0, gain) / col("size"))) + _LOTTERY_TICKETS
    return scored.select(
        *nodes.columns,
        when(gain >= 0, col("best.there")).alias("wanted"),
        least(greatest(raw_gain_class, lit(0)), lit(_LOTTERY_TICKETS - 1)).alias(
            "gain_class"
        ),
        (node_hash % _TICKETS).alias("ticket"),
    )


def approve_moves(
    move_groups: list[Row], loads: list[int], min_load: float, max_load: float
) -> list[Row]:
    """Return the approved move groups and update `loads` in place.

    All groups start out approved, so that opposing moves offset each other. Overloaded shards then
    reject their lowest-gain incoming moves, and underloaded shards cancel outgoing ones. No shard
    ends up further outside its limits than it started.
    """
    lower_bounds = [min(min_load, load) for load in loads]
    upper_bounds = [max(max_load, load) for load in loads]
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    approved = set(move_groups)
    for group in sorted(move_groups, key=lambda group: (-group.gain_class, group)):
        incoming[group.wanted].append(group)
        outgoing[group.shard].append(group)
        loads[group.wanted] += group.size
        loads[group.shard] -= group.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while not lower_bounds[shard] <= loads[shard] <= upper_bounds[shard]:
            group = (incoming if loads[shard] > upper_bounds[shard] else outgoing)[
                shard
            ].pop()
            if group in approved:
                approved.remove(group)
                loads[group.wanted] -= group.size
                loads[group.shard] += group.size
                pending_shards += [group.wanted, group.shard]
    return sorted(approved)
