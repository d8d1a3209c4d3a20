"""Deduplicate substrings across documents using a distributed suffix sort.

Splitters chosen from a sample range-partition the suffixes into equally sized buckets, even when
millions of suffixes are identical. Each bucket is sorted with multikey quicksort, which makes equal
windows adjacent. Suffixes at either end of a bucket may have duplicates across the boundary, so a
small second stage compares the minimum document ids of their windows across buckets. All
comparisons use the raw bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    octet_length,
    sha2,
)

from lanemeter.llm import arrays, corpus
from lanemeter.llm.suffixes import SuffixFormat
from lanemeter.operators.frames import union_all
from lanemeter.operators.joins import join_totals
from lanemeter.session import staged

_SAMPLES_PER_BUCKET = 100
_SUFFIXES_PER_CHUNK = 250_000
_SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "window": pa.binary(),
    }
)


@dataclass(frozen=True)
class SortPlan:
    """Partitioning settings for the suffix sort. They do not affect the result.

    A bucket holds about `bucket_suffixes` suffixes, at roughly 400 bytes of memory each. One
    splitter per bucket is broadcast; once `max_buckets` is reached, the buckets grow instead. They
    are processed in `passes` passes, so only one pass's suffixes are on disk at a time.
    """

    bucket_suffixes: int = 200_000
    max_buckets: int = 2_000_000
    passes: int = 2


def remove_repeats(
    documents: DataFrame, length: int = 50, plan: SortPlan = SortPlan()
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a lower id.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans (start and exclusive end, in UTF-8
    bytes) and the `kept` bytes. A span boundary may fall inside a character. Substrings are matched
    against the original input and never cross documents. Repeats within one document are kept.

    Nothing is removed from null, empty or short texts. Among identical texts, the lowest id is
    kept. The package's rules for ids and extra columns apply; empty input returns no rows.
    """
    texts = corpus.select_texts(documents)
    spans = (
        find_repeated_spans(texts, SuffixFormat(length), plan)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"), collect_list("end").alias("ends"))
    )
    return texts.join(spans.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
        "kept BINARY",
    )


def find_repeated_spans(
    texts: DataFrame, layout: SuffixFormat, plan: SortPlan
) -> DataFrame:
    """Return possibly overlapping spans covering exactly the windows also found under a lower id."""
    splitter_keys = choose_splitters(texts, layout, plan)
    splitters = texts.sparkSession.sparkContext.broadcast(splitter_keys)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = bytearray()
        for batch in batches:
            for chunk, size in zip(batch["parcel"], batch["size"].to_pylist()):
                records += pa.decompress(chunk.as_buffer(), size, "zstd")
        if records:
            yield from _search_bucket(
                np.frombuffer(records, layout.record), layout
            ).to_batches()

    candidates = union_all(
        corpus.materialize(
            _build_suffix_chunks(texts, layout, splitters, pass_index, plan.passes)
            .repartitionById(
                len(splitter_keys) // plan.passes + 1, col("task").cast("int")
            )
            .mapInArrow(
                search_partition,
                "doc_id BIGINT, start BIGINT, end BIGINT, window BINARY",
            )
        )
        for pass_index in range(plan.passes)
    )
    unresolved = candidates.filter(col("window").isNotNull())
    min_ids = unresolved.groupBy("window").agg(F.min("doc_id").alias("first_id"))
    cross_bucket_spans = join_totals(unresolved, min_ids, ["window"]).filter(
        "doc_id > first_id"
    )
    spans = union_all([candidates.filter(col("window").isNull()), cross_bucket_spans])
    return spans.select("doc_id", "start", "end")


def choose_splitters(
    texts: DataFrame, layout: SuffixFormat, plan: SortPlan
) -> np.ndarray:
    """Return the sorted bucket boundary keys, taken at regular intervals from a sorted sample."""
    fraction = min(1.0, _SAMPLES_PER_BUCKET / plan.bucket_suffixes)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                suffix.tobytes()
                for sampled in layout.extract(batch, fraction)
                for suffix in sampled
            ]
            yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    sample = staged(texts.mapInArrow(sample_keys, "key BINARY"))
    sample_size = sample.count()
    stride = max(
        round(fraction * plan.bucket_suffixes), -(-sample_size // plan.max_buckets)
    )
    indexed = sample.orderBy("key").withColumn(
        "place", monotonically_increasing_id() % (1 << 33)
    )
    keys = (
        indexed.filter(col("place") % stride == 0)
        .select("key")
        .toArrow()["key"]
        .to_pylist()
    )
    return np.sort(np.array(keys, f"S{layout.record.itemsize}"))


def suffix_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 50-byte substrings seen in earlier documents."""
    return remove_repeats(corpus.read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _build_suffix_chunks(
    texts: DataFrame,
    layout: SuffixFormat,
    splitters: Broadcast,
    pass_index: int,
    n_passes: int,
) -> DataFrame:
    """Return this pass's suffixes as compressed chunks, keyed by each bucket's partition (`task`)."""

    def assign_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for suffixes in layout.extract(batch):
                buckets = np.searchsorted(splitters.value, layout.keys(suffixes))
                pass_rows = np.flatnonzero(buckets % n_passes == pass_index)
                yield layout.keys(suffixes).take(pass_rows), buckets[pass_rows]

    def compress_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, buckets in _coalesce_chunks(assign_buckets(batches)):
            order = np.argsort(buckets, kind="stable")
            bucket_offsets = arrays.run_offsets(buckets[order])
            chunks = [
                keys.take(rows).tobytes()
                for rows in np.split(order, bucket_offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "task": buckets[order[bucket_offsets[:-1]]] // n_passes,
                    "size": [len(chunk) for chunk in chunks],
                    "parcel": [
                        pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks
                    ],
                }
            )

    return texts.mapInArrow(compress_chunks, "task BIGINT, size BIGINT, parcel BINARY")


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of equal-length arrays until they reach `_SUFFIXES_PER_CHUNK` rows."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk[0])
        if n_rows >= _SUFFIXES_PER_CHUNK:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, n_rows = [], 0
    if n_rows:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _search_bucket(suffixes: np.ndarray, layout: SuffixFormat) -> pa.Table:
    """Return a bucket's duplicate spans and the unresolved windows at its two boundaries."""
    order, lcp_ahead = layout.sort(suffixes)
    group_ids = np.cumsum(lcp_ahead < layout.lead) - 1
    ids = suffixes["doc_id"][order]
    group_starts = arrays.run_offsets(group_ids)[:-1]
    at_boundary = (group_ids == 0) | (group_ids == group_ids[-1])
    is_multi_doc = (
        np.minimum.reduceat(ids, group_starts) < np.maximum.reduceat(ids, group_starts)
    )[group_ids]
    candidates = np.flatnonzero(is_multi_doc | at_boundary)
    suffixes = suffixes.take(order[candidates])
    ids = ids[candidates]
    at_boundary = at_boundary[candidates]
    position = suffixes["position"].astype(np.int64)

    max_offset = np.full(len(candidates), -1)
    min_offset = np.full(len(candidates), layout.reach)
    boundary_tables = []
    for offset, rows, min_ids in layout.first_holders(suffixes, lcp_ahead[candidates]):
        is_duplicate = ids[rows] > min_ids
        duplicates = rows[is_duplicate]
        unresolved = rows[~is_duplicate & at_boundary[rows]]
        max_offset[duplicates], min_offset[duplicates] = offset, np.minimum(
            min_offset[duplicates], offset
        )
        start = position[unresolved] - offset
        windows = layout.windows(suffixes[unresolved], offset)
        columns = [
            ids[unresolved],
            start,
            start + layout.length,
            pa.array(windows, pa.binary()),
        ]
        boundary_tables.append(pa.table(columns, schema=_SPANS_SCHEMA))

    # All windows of a suffix overlap, so its first and last duplicates bound a single span.
    has_match = max_offset >= 0
    starts = (position - max_offset)[has_match]
    ends = (position - min_offset)[has_match] + layout.length
    spans = pa.table(
        [ids[has_match], starts, ends, pa.nulls(len(starts), pa.binary())],
        schema=_SPANS_SCHEMA,
    )
    return pa.concat_tables([spans, *boundary_tables]).combine_chunks()


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and remove their bytes from the text."""
    for batch in arrays.split_batches(batches):
        data, doc_offsets = arrays.utf8_bytes(batch["text"])
        span_counts = batch["starts"].value_lengths().fill_null(0).to_numpy()
        # Leave a one-byte gap between documents so that spans cannot merge across them.
        padded_offsets = doc_offsets + np.arange(len(doc_offsets))
        starts, ends = (
            np.sort(
                batch[name].flatten().to_numpy()
                + np.repeat(padded_offsets[:-1], span_counts)
            )
            for name in ("starts", "ends")
        )
        has_gap = np.ones(len(starts) + 1, bool)
        has_gap[1:-1] = starts[1:] > ends[:-1]
        starts = starts[has_gap[:-1]]
        ends = ends[has_gap[1:]]
        span_offsets = np.searchsorted(starts, padded_offsets)
        doc_indices = arrays.row_indices(np.diff(span_offsets))

        kept_bytes = np.delete(
            data, arrays.concat_ranges(starts - doc_indices, ends - starts)
        )
        kept_offsets = (
            doc_offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
        )
        merged_spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[doc_indices], ends - padded_offsets[doc_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(doc_offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), merged_spans
                ),
                "kept": arrays.Ragged(kept_bytes, kept_offsets).to_binary(),
            }
        )
