"""Exact Jaccard similarity self-join of documents on word shingles, using PartEnum signatures.

1. Compute signatures for each document. Documents with identical shingle sets are represented by
   the smallest id.
2. Range-partition by signature and id, which spreads a skewed signature over many tasks, and drop
   signatures that occur only once.
3. Skip each document's `spare` most frequent signatures per band. As in any prefix filter, this
   keeps common lines and passages from generating candidates without losing any similar pair.
4. Group documents that still share a signature into neighbourhoods, and split these into blocks of
   bounded size. A task computes the exact similarities within a tile of one or two blocks.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from lanemeter.llm import arrays, corpus, partenum
from lanemeter.llm.arrays import Ragged
from lanemeter.llm.components import find_component_roots
from lanemeter.operators.joins import broadcast_if_small, join_totals
from lanemeter.session import staged

_WHITE_SPACE = arrays.build_translation_table(b" \t\n\x0b\x0c\r")
_MATRIX_COLUMNS = 16_384


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for shingling, the similarity threshold and the average block size.

    A document's shingle set is its distinct n-grams of `shingle_words` words, with A-Z lowercased.
    A text with fewer words forms a single shingle. The `threshold` is inclusive.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_documents: int = 128
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, without floating-point representation error."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        shingles = arrays.ngram_hashes(
            arrays.word_hashes(texts, _WHITE_SPACE), self.shingle_words
        )
        for index in range(len(texts)):
            shingles.row(index).sort()
        is_first = np.zeros(len(shingles.values) + 1, bool)
        is_first[arrays.run_offsets(shingles.values)] = is_first[shingles.bounds] = True
        return shingles.keep(is_first[:-1])


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `representative_id` for each document.

    `component_id` is the smallest id in the document's connected component, and `representative_id`
    is the smallest id with an identical shingle set. Tasks emit only enough edges to connect their
    documents, and members of a large group that are already connected are not compared again.

    Null, empty and blank texts have no shingles and match nothing, not even each other. The
    package's conventions for ids and extra columns apply, and empty input returns no rows.
    """
    texts = corpus.select_texts(documents)
    representatives, members = _generate_candidates(texts, similarity)
    roots = find_component_roots(
        _verify_candidates(
            texts, _build_single_block_tiles(members), similarity, spanning=True
        )
    )

    multi_block_members = members.filter(col("blocks") > 1)
    if not multi_block_members.isEmpty():
        tiles = _build_block_pair_tiles(_mark_connected(multi_block_members, roots))
        roots = find_component_roots(
            roots.unionByName(
                _verify_candidates(texts, tiles, similarity, spanning=True)
            )
        )

    roots = roots.toDF("representative_id", "root")
    return representatives.join(roots, "representative_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "representative_id").alias("component_id"),
        "representative_id",
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's `representative_id`.

    Each pair has the `high` and `low` representative ids and the sizes of their `intersection` and
    `union`. Edge cases are handled as in `near_duplicate_groups`.
    """
    texts = corpus.select_texts(documents)
    representatives, members = _generate_candidates(texts, similarity)
    tiles = _build_block_pair_tiles(members.withColumn("connected", lit(False)))
    return (
        _verify_candidates(texts, tiles, similarity, spanning=False).distinct(),
        representatives,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group from `near_duplicate_groups`."""
    groups = near_duplicate_groups(documents, similarity)
    return corpus.exclude_documents(
        documents, groups.filter(col("doc_id") != col("component_id"))
    )


def jaccard_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    similarity = SimilarityConfig(shingle_words=4, threshold=0.85)
    return near_duplicate_groups(corpus.read_corpus(spark, data_dir), similarity)


def _generate_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative and the representatives' candidate neighbourhoods."""
    signatures = _compute_signatures(texts, similarity)
    summaries = staged(signatures.drop("signatures"))
    min_ids = summaries.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    representative_id = when(col("n_shingles") > 0, col("first_id")).otherwise(
        col("doc_id")
    )
    summaries = corpus.materialize(
        join_totals(summaries, min_ids, ["digest"]).select(
            *summaries.drop("digest").columns,
            representative_id.alias("representative_id"),
        )
    )
    shared_signatures = corpus.materialize(
        signatures.select(explode("signatures").alias("signature"), "doc_id")
        .repartitionByRange("signature", "doc_id")
        .sortWithinPartitions("signature")
        .mapInArrow(_drop_singleton_signatures, "signature BIGINT, doc_id BIGINT")
    )
    postings = shared_signatures.withColumn(
        "band", pmod("signature", lit(1 << partenum.BAND_BITS))
    ).join(
        summaries.filter(col("doc_id") == col("representative_id")), ["doc_id", "band"]
    )
    representatives = summaries.filter("is_first").select(
        "doc_id", "n_shingles", "representative_id"
    )
    return representatives, _build_neighbourhoods(postings, similarity)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute PartEnum signatures, returning one row per document and band."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            bands = partenum.compute_signatures(shingle_sets, similarity.ratio)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(bands.owner),
                    "n_shingles": shingle_sets.sizes[bands.owner],
                    "digest": _digests(shingle_sets).take(bands.owner),
                    "is_first": np.diff(bands.owner, prepend=-1) > 0,
                    "band": bands.band,
                    "spare": bands.spare,
                    "signatures": bands.signatures.to_arrow(),
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        """doc_id BIGINT, n_shingles BIGINT, digest BINARY, is_first BOOLEAN, band BIGINT,
        spare BIGINT, signatures ARRAY<BIGINT>""",
    )


def _digests(shingle_sets: Ragged) -> pa.Array:
    prefix_sums = np.zeros((len(shingle_sets.values) + 1, 2), np.uint64)
    np.cumsum(shingle_sets.values, out=prefix_sums[1:, 0])
    np.cumsum(arrays.mix64(shingle_sets.values), out=prefix_sums[1:, 1])
    return pa.array(
        [
            digest.tobytes()
            for digest in np.diff(prefix_sums[shingle_sets.bounds], axis=0)
        ]
    )


def _drop_singleton_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop signatures that occur only once in a sorted batch.

    The first and last rows are always kept, since their signatures may span a batch boundary.
    """
    for batch in batches:
        signatures = batch["signature"].to_numpy()
        equals_previous = np.ones(len(signatures) + 1, bool)
        equals_previous[1:-1] = signatures[1:] == signatures[:-1]
        yield batch.filter(equals_previous[:-1] | equals_previous[1:])


def _build_neighbourhoods(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per `neighbourhood` and member, with its `load` as a fraction of a block.

    Documents that share a signature are mapped to the smallest id among them (`home`), and then to
    that document's own smallest `home`. This consolidates the many signatures of a cluster of
    similar documents into one neighbourhood.
    """
    postings = corpus.materialize(
        postings.select("signature", "doc_id", "band", "spare", "n_shingles")
    )
    signature_stats = (
        postings.groupBy("signature")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("home"))
        .filter(col("holders") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("holders"), "signature"
    )
    load = greatest(
        col("n_shingles") / similarity.block_shingles,
        lit(1 / similarity.block_documents),
    )
    assignments = corpus.materialize(
        join_totals(postings, signature_stats, ["signature"])
        .repartition("doc_id")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") > col("spare"))
        .groupBy("doc_id", "home")
        .agg(F.max(least(load, lit(1.0))).cast("decimal(10,9)").alias("load"))
        .withColumn("leader", F.min("home").over(Window.partitionBy("doc_id")))
    )
    leaders = assignments.filter("home = leader").select(
        col("doc_id").alias("home"), "leader"
    )
    members = (
        assignments.drop("leader")
        .join(leaders, "home", "left")
        .select(coalesce("leader", "home").alias("neighbourhood"), "doc_id", "load")
        .distinct()
    )
    sizes = (
        members.groupBy("neighbourhood")
        .agg(
            count("*").alias("members"),
            ceil(F.sum("load")).cast("bigint").alias("blocks"),
        )
        .filter(col("members") > 1)
    )
    return staged(join_totals(members, sizes.drop("members"), ["neighbourhood"]))


def _block(n_blocks: Column | str, salt: Column) -> Column:
    return pmod(xxhash64("doc_id", salt), n_blocks)


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles of one block each.

    A large neighbourhood is hash-partitioned twice with different salts, so that its blocks overlap
    and components can merge across them.
    """
    salts = sequence(lit(0), (col("blocks") > 1).cast("int"))
    salted = members.withColumn("dealing", explode(salts))
    tile_key = struct("neighbourhood", "dealing", _block("blocks", col("dealing")))
    return salted.select("doc_id", xxhash64(tile_key).alias("tile"))


def _mark_connected(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Mark the members that are in their neighbourhood's largest component so far."""
    with_roots = staged(
        members.join(roots.toDF("doc_id", "root"), "doc_id", "left").withColumn(
            "root", coalesce("root", "doc_id")
        )
    )
    largest_components = (
        with_roots.groupBy("neighbourhood", "root")
        .count()
        .groupBy("neighbourhood")
        .agg(F.max(struct("count", "root"))["root"].alias("largest"))
    )
    joined = join_totals(with_roots, largest_components, ["neighbourhood"])
    return staged(joined.withColumn("connected", col("root") == col("largest")))


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build two-block tiles covering each pair in a neighbourhood, unless both are `connected`."""

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0))).cast("bigint")

    is_connected = col("connected")
    unconnected_blocks = col("loose_blocks")
    connected_blocks = col("tied_blocks")
    block_counts = members.groupBy("neighbourhood").agg(
        count_blocks(~is_connected).alias("loose_blocks"),
        count_blocks(is_connected).alias("tied_blocks"),
    )
    block_id = when(
        is_connected, unconnected_blocks + _block(connected_blocks, lit(0))
    ).otherwise(_block(unconnected_blocks, lit(0)))
    n_paired_blocks = when(is_connected, unconnected_blocks).otherwise(
        unconnected_blocks + connected_blocks
    )
    block_pairs = join_totals(
        members, block_counts.filter(unconnected_blocks > 0), ["neighbourhood"]
    ).select(
        "doc_id",
        "neighbourhood",
        block_id.alias("own"),
        explode(sequence(lit(0).cast("bigint"), n_paired_blocks - 1)).alias("other"),
    )
    tile_id = xxhash64("neighbourhood", least("own", "other"), greatest("own", "other"))
    return block_pairs.select("doc_id", tile_id.alias("tile"))


def _verify_candidates(
    texts: DataFrame, tiles: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return the pairs in each tile whose exact Jaccard similarity meets the threshold.

    With `spanning`, return only one edge from each document to the smallest id in its component.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        shingle_sets = similarity.shingle_sets(tile["text"].combine_chunks())
        intersection = _intersection_sizes(shingle_sets)
        union = shingle_sets.sizes[:, None] + shingle_sets.sizes - intersection
        adjacency = (
            intersection * similarity.ratio.denominator
            >= union * similarity.ratio.numerator
        )
        if spanning:
            roots = _find_local_roots(adjacency)
            non_roots = np.flatnonzero(roots < np.arange(len(ids)))
            return pa.table({"high": ids[non_roots], "low": ids[roots[non_roots]]})
        pairs = np.nonzero(np.tril(adjacency, -1))
        columns = [ids[pairs[0]], ids[pairs[1]], intersection[pairs], union[pairs]]
        return pa.table(columns, ["high", "low", "intersection", "union"])

    schema = "high BIGINT, low BIGINT" + (
        "" if spanning else ", intersection BIGINT, union BIGINT"
    )
    tiled_texts = texts.join(broadcast_if_small(staged(tiles)), "doc_id")
    return tiled_texts.groupBy("tile").applyInArrow(find_edges, schema)


def _intersection_sizes(shingle_sets: Ragged) -> np.ndarray:
    """Compute pairwise set intersection sizes as a product of incidence matrices."""
    order = np.argsort(shingle_sets.values)
    doc_freqs = np.diff(arrays.run_offsets(shingle_sets.values[order]))
    doc_idx = arrays.row_indices(shingle_sets.sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = arrays.sizes_to_offsets(doc_freqs)
    n_docs = len(shingle_sets.sizes)
    intersection = np.zeros((n_docs, n_docs), np.int64)
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        chunk_freqs = doc_freqs[start : start + _MATRIX_COLUMNS]
        incidence = np.zeros((n_docs, len(chunk_freqs)), np.float32)
        incidence[
            doc_idx[offsets[start] : offsets[start + len(chunk_freqs)]],
            arrays.row_indices(chunk_freqs),
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def _find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
