"""Detect training documents that are contaminated with benchmark items.

Benchmark items are stored in a BM25-weighted inverted index. Each passage of each document queries
the index and retrieves all items above a score threshold. Candidates are then verified by the
n-gram overlap of their question and answer with the matching passages and surrounding context. The
index is broadcast in shards of bounded size, so the corpus is never shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from lanemeter.llm import arrays, corpus
from lanemeter.llm.arrays import Ragged
from lanemeter.llm.wand import InvertedIndex
from lanemeter.operators.frames import empty_dataframe, union_all
from lanemeter.operators.joins import join_totals
from lanemeter.session import staged

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_K1, _B = 1.2, 0.75
_FULL_SCORE = 1_000_000
_SEPARATORS = arrays.build_translation_table(
    bytes(range(0x21)) + string.punctuation.encode()
)
_MATCHES_SCHEMA = (
    "doc_id BIGINT, item_id BIGINT, score DOUBLE, question DOUBLE, answer DOUBLE"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for candidate retrieval and leak verification.

    Items are indexed in parts of at most `part_terms` terms, where a term is an n-gram of
    `term_words` words. Passages are twice as long and overlap by half, so a copied part is fully
    contained in one passage. A part is retrieved if a passage scores at least `min_score` times the
    part's BM25 score against itself.

    Overlap is the fraction of n-grams of `overlap_words` words that match. An item has leaked if
    its question and answer both reach `min_overlap`, or its question reaches `min_question_alone`.
    """

    term_words: int = 2
    part_terms: int = 64
    min_score: float = 0.3
    overlap_words: int = 3
    min_overlap: float = 0.5
    min_question_alone: float = 0.7
    min_item_words: int = 6


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    answer: str | None = None,
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Return `score`, `question_overlap` and `answer_overlap` per document and leaked item.

    `benchmark` must have `item_id` and `text`, and `answer` optionally names its answer column. An
    item without an answer is treated as a completion task, with its last third as the answer.
    Matching ignores case and punctuation. Items are broadcast in shards of about `shard_words`
    words; the shard size does not affect the result.

    Items with fewer than `min_item_words` words, including null items, are skipped because they
    could match by chance. Null or empty documents never match. Thresholds are inclusive. The
    package's conventions for ids and extra columns apply to both inputs, and either may be empty.
    """
    spark = documents.sparkSession
    texts = corpus.select_texts(documents)
    items = staged(_hash_items(benchmark, answer, config))
    n_terms, n_parts = items.agg(F.sum("n_terms"), F.sum("n_parts")).first()
    matches = [empty_dataframe(spark, StructType.fromDDL(_MATCHES_SCHEMA))]
    if n_terms:
        postings = staged(_build_postings(items, n_parts, n_terms / n_parts))
        n_shards = -(-n_terms // shard_words)
        for shard_id in range(n_shards):
            in_shard = pmod(xxhash64("item_id"), lit(n_shards)) == shard_id
            if (shard_items := items.filter(in_shard).drop("terms").toArrow()).num_rows:
                index = _IndexShard(
                    shard_items, postings.filter(in_shard).toArrow(), config
                )
                matches.append(_search_shard(texts, index))

    question_overlap = col("question")
    answer_overlap = col("answer")
    is_leak = (least(question_overlap, answer_overlap) >= config.min_overlap) | (
        question_overlap >= config.min_question_alone
    )
    renames = {"question": "question_overlap", "answer": "answer_overlap"}
    return union_all(matches).filter(is_leak).withColumnsRenamed(renames)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    answer: str | None = None,
) -> DataFrame:
    """Remove the documents flagged by `find_leaks`."""
    return corpus.exclude_documents(
        documents, find_leaks(documents, benchmark, config, answer)
    )


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status and the benchmark items that leaked into it."""
    documents = corpus.read_corpus(spark, data_dir)
    leaks = find_leaks(documents, corpus.read_corpus(spark, data_dir, "benchmark"))
    metric_cols = ["score", "question_overlap", "answer_overlap"]
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in metric_cols),
    )
    all_docs = (
        corpus.deduplicate_by_id(documents)
        .select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
    )
    return all_docs.select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<bigint>")).alias("item_ids"),
        *(coalesce(name, lit(0.0)).alias(name) for name in metric_cols),
    )


def _words(texts: pa.Array) -> Ragged:
    """Hash the lowercased alphanumeric tokens, treating each Han or kana character as a token."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " "
    )
    segmented = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return arrays.word_hashes(segmented, _SEPARATORS)


def _hash_items(
    benchmark: DataFrame, answer: str | None, config: ContaminationConfig
) -> DataFrame:
    """Hash each item into `terms` for retrieval and `grams` for the overlap check.

    The first `n_question` entries of `grams` belong to the question.
    """

    def to_int64_lists(hashes: Ragged) -> pa.Array:
        return Ragged(hashes.values.view(np.int64), hashes.bounds).to_arrow()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = _words(batch["text"])
            answer_lengths = _words(batch["answer"]).sizes
            terms = arrays.ngram_hashes(words, config.term_words)
            ngrams = arrays.ngram_hashes(words, config.overlap_words)
            n_answer_words = np.where(
                answer_lengths > 0, answer_lengths, words.sizes // 3
            )
            columns = {
                "item_id": batch["item_id"],
                "n_terms": terms.sizes,
                "n_parts": -(-terms.sizes // config.part_terms),
                "n_question": np.maximum(ngrams.sizes - n_answer_words, 0),
                "terms": to_int64_lists(terms),
                "grams": to_int64_lists(ngrams),
            }
            yield pa.record_batch(columns).filter(
                words.sizes >= max(config.min_item_words, 1)
            )

    answer_text = corpus.text_or_empty(answer) if answer else lit("")
    items = corpus.deduplicate_by_id(benchmark, "item_id").select(
        col("item_id").cast("bigint"),
        concat_ws(" ", corpus.text_or_empty(), answer_text).alias("text"),
        answer_text.alias("answer"),
    )
    return items.mapInArrow(
        hash_batches,
        """item_id BIGINT, n_terms BIGINT, n_parts BIGINT, n_question BIGINT,
        terms ARRAY<BIGINT>, grams ARRAY<BIGINT>""",
    )


def _build_postings(
    items: DataFrame, n_parts: int, avg_part_length: float
) -> DataFrame:
    """Compute the BM25 `impact` per term and part, normalized so all parts have the same total."""
    term_freqs = (
        items.select(
            "item_id", "n_terms", "n_parts", posexplode("terms").alias("at", "term")
        )
        .groupBy("item_id", expr("at * n_parts div n_terms").alias("part"), "term")
        .agg(count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("df"))
    part_window = Window.partitionBy("item_id", "part")
    tf = col("tf")
    doc_freq = col("df")
    idf = log1p((n_parts - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.sum(tf).over(part_window) / avg_part_length)
    weighted = join_totals(term_freqs, doc_freqs, ["term"]).withColumn(
        "weight", idf * tf * (_K1 + 1) / (tf + length_norm)
    )
    impact = ceil(
        F.round(_FULL_SCORE * col("weight") / F.sum("weight").over(part_window), 3)
    )
    return weighted.select("item_id", "part", "term", impact.alias("impact"))


class _IndexShard:
    """An inverted index over one shard of the items, plus the n-grams used to verify matches."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: ContaminationConfig
    ) -> None:
        items = items.sort_by("item_id")
        ngrams = items["grams"].combine_chunks()
        self._rule = config
        self._ids = items["item_id"].to_numpy()
        self._n_question = items["n_question"].to_numpy()
        self._grams = Ragged(
            ngrams.values.to_numpy().view(np.uint64), ngrams.offsets.to_numpy()
        )
        item_ids, part_idx, terms, impacts = (
            column.to_numpy() for column in postings.columns
        )
        item_idx = np.searchsorted(self._ids, item_ids)
        part_keys, entries = np.unique(item_idx << 32 | part_idx, return_inverse=True)
        self._item_of = part_keys >> 32
        self._index = InvertedIndex(terms.view(np.uint64), entries, impacts)

    def matches(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield one row per document and item retrieved by any of the document's passages."""
        words = _words(batch["text"])
        stride = self._rule.part_terms
        doc_idx, item_idx, passage_idx, scores = self._retrieve(words)
        for start, stop in pairwise(
            arrays.run_offsets(doc_idx * len(self._ids) + item_idx)
        ):
            doc_words = words.row(doc_idx[start])
            stride_idx = np.unique(passage_idx[start:stop, None] + np.arange(-1, 3))
            context_idx = arrays.concat_ranges(
                stride_idx * stride, np.full(len(stride_idx), stride)
            )
            context_idx = context_idx[
                (context_idx >= 0) & (context_idx < len(doc_words))
            ]
            question_overlap, answer_overlap = self._overlaps(
                item_idx[start], doc_words[context_idx]
            )
            yield {
                "doc_id": batch["doc_id"][doc_idx[start]].as_py(),
                "item_id": self._ids[item_idx[start]],
                "score": min(scores[start:stop].max() / _FULL_SCORE, 1.0),
                "question": question_overlap,
                "answer": answer_overlap,
            }

    def _retrieve(self, words: Ragged) -> np.ndarray:
        """Query the index with every passage and return the hits, sorted by document and item.

        The result has four rows: document index, item index, passage index and score.
        """
        terms = arrays.ngram_hashes(words, self._rule.term_words)
        stride = self._rule.part_terms
        passage_offsets = arrays.sizes_to_offsets(
            np.maximum(-(-terms.sizes // stride) - 1, 1)
        )
        positions, term_ids = self._index.look_up(terms.values)
        term_doc = np.searchsorted(terms.bounds, positions, side="right") - 1
        last_passage = (
            passage_offsets[term_doc] + (positions - terms.bounds[term_doc]) // stride
        )
        passage_ids = np.clip(
            [last_passage - 1, last_passage],
            passage_offsets[term_doc],
            passage_offsets[term_doc + 1] - 1,
        )
        threshold = max(round(self._rule.min_score * _FULL_SCORE), 1)
        hits = self._index.search(passage_ids.ravel(), np.tile(term_ids, 2), threshold)

        doc_idx = np.searchsorted(passage_offsets, hits.query, side="right") - 1
        item_idx = self._item_of[hits.entry]
        candidates = np.stack(
            [doc_idx, item_idx, hits.query - passage_offsets[doc_idx], hits.score]
        )
        return candidates[:, np.lexsort((item_idx, doc_idx))]

    def _overlaps(self, item_idx: int, words: np.ndarray) -> tuple[float, float]:
        """Return the fractions of the item's question and answer n-grams that occur in `words`.

        A question or answer too short to have any n-grams falls back to the whole item's overlap.
        """
        context = Ragged(words, np.array([0, len(words)]))
        context_ngrams = arrays.ngram_hashes(context, self._rule.overlap_words)
        is_match = np.isin(self._grams.row(item_idx), context_ngrams.values)
        segments = np.split(is_match, [self._n_question[item_idx]])
        return tuple(
            float((segment if len(segment) else is_match).mean())
            for segment in segments
        )


def _search_shard(texts: DataFrame, shard: _IndexShard) -> DataFrame:
    broadcast_shard = corpus.broadcast_with_code(texts.sparkSession, shard)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            if rows := list(broadcast_shard.value.matches(batch)):
                yield pa.RecordBatch.from_pylist(rows)

    return texts.mapInArrow(search_batches, _MATCHES_SCHEMA)
