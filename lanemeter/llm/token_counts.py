"""Update token counts incrementally as documents are edited, without re-tokenising them in full.

Each document has a segment tree. Its leaves are short runs of whole pre-tokens, and every node
stores the character and token counts of its subtree. An edit locates the affected leaves by
character count, re-encodes only those, and updates the sums along their paths to the root.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from lanemeter.llm import arrays, corpus, tokens

LEAF_BYTES = 128
_TREES_SCHEMA = "doc_id BIGINT, text STRING, tree BINARY, n_tokens BIGINT"
_CHARS, _TOKENS = 0, 1


class SumTree:
    """A complete binary tree of (character, token) counts. Node `n` has children `2n` and `2n + 1`."""

    def __init__(self, leaves: np.ndarray) -> None:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        self.nodes = np.zeros((2 * width, 2), "<i4")
        self.write(0, leaves)

    @classmethod
    def load(cls, data: bytes) -> "SumTree":
        """Deserialise a tree from the bytes of its `nodes` array."""
        tree = cls.__new__(cls)
        tree.nodes = np.frombuffer(data, "<i4").reshape(-1, 2).copy()
        return tree

    @property
    def leaves(self) -> np.ndarray:
        """The leaf nodes, including empty ones."""
        return self.nodes[len(self.nodes) // 2 :]

    @property
    def n_tokens(self) -> int:
        """The total token count, stored at the root."""
        return self.nodes.item(1, _TOKENS)

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at, or nearest to, a character position."""
        position = min(max(position, 0), self.nodes.item(1, _CHARS) - 1)
        width, node, start = len(self.nodes) // 2, 1, 0
        while node < width:
            node *= 2
            if position >= (right_start := start + self.nodes.item(node, _CHARS)):
                node, start = node + 1, right_start
        return node - width, start

    def write(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute only their ancestors."""
        nodes = self.nodes
        low = len(nodes) // 2 + first_leaf
        high = low + len(leaves)
        nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )

    def replace(self, first_leaf: int, last_leaf: int, leaves: np.ndarray) -> None:
        """Replace the leaves from `first_leaf` to `last_leaf`, inclusive.

        Up to twice as many new leaves are merged to fit the range. Beyond that, the tree is rebuilt
        from its leaves so that no leaf grows without bound.
        """
        n_slots = last_leaf - first_leaf + 1
        if len(leaves) > 2 * n_slots:
            all_leaves = np.concatenate(
                [self.leaves[:first_leaf], leaves, self.leaves[last_leaf + 1 :]]
            )
            self.nodes = SumTree(all_leaves).nodes
            return
        merged_leaves = np.zeros((n_slots, 2), "<i4")
        np.add.at(
            merged_leaves,
            np.arange(len(leaves)) * n_slots // max(len(leaves), 1),
            leaves,
        )
        self.write(first_leaf, merged_leaves)


@dataclass
class _EditState:
    """A document's current state and its pending (start, end, replacement) edits."""

    doc_id: int
    text: str
    tree: SumTree
    n_tokens_before: int
    edits: deque[tuple[int, int, str]] = field(default_factory=deque)
    reencoded: int = 0

    def splice(self) -> tuple[int, int, str]:
        """Apply the next edit to the text; return the invalidated leaf range and its new text."""
        start, end, replacement = self.edits.popleft()
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        first_leaf, region_start = self.tree.locate(start - tokens.CONTEXT_AFTER)
        last_leaf, region_end = self.tree.locate(end + tokens.CONTEXT_BEFORE - 1)
        region_end += self.tree.leaves.item(last_leaf, _CHARS)
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.reencoded += len(region)
        return first_leaf, last_leaf, region


def build_trees(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenise each document once with a BPE file; return `doc_id`, `text`, `tree` and `n_tokens`.

    A null or empty text has no tokens but can still be edited. The package's rules for ids and
    extra columns apply; empty input returns no rows.
    """
    encoder = corpus.broadcast_with_code(
        documents.sparkSession, tokens.Encoder(tokenizer_path)
    )

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, tokens.MAX_BATCH_BYTES):
            trees = [
                SumTree(leaves)
                for leaves in _build_leaves(batch["text"], encoder.value)
            ]
            yield pa.record_batch(_tree_columns(batch["doc_id"], batch["text"], trees))

    return corpus.select_texts(documents).mapInArrow(
        build_partition_trees, _TREES_SCHEMA
    )


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply `edits` to the output of `build_trees`, adding `n_tokens_before` and `n_chars_reencoded`.

    Each edit has a `doc_id` and an `edit_no`, and replaces the code points in [`start`, `end`) with
    `replacement`. Positions refer to the text after all earlier edits. The result can be edited
    again with the same tokenizer.

    Out-of-range positions are clamped to the text. An edit is an insert if `end` is null or before
    `start`, and a delete if `replacement` is null. Edits with a null `start` or an unknown document
    are ignored. Duplicate edits are applied once. Edits are ordered by `edit_no`, nulls first, with
    ties broken by start, end and replacement. Extra columns are ignored.

    A document's edits depend on each other, so a single task applies them. They are sorted after
    their document's row and streamed, so memory use is bounded for a history of any length.
    """
    encoder = corpus.broadcast_with_code(
        trees.sparkSession, tokens.Encoder(tokenizer_path)
    )
    valid_edits = edits.dropna(subset=["doc_id", "start"]).select(
        col("doc_id").cast("bigint"),
        "edit_no",
        "start",
        coalesce("end", "start").alias("end"),
        corpus.text_or_empty("replacement").alias("text"),
    )
    sorted_rows = (
        trees.select("doc_id", "text", "tree", "n_tokens")
        .unionByName(valid_edits.distinct(), allowMissingColumns=True)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "edit_no", "start", "end", "text")
    )

    def apply_partition_edits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states: list[_EditState] = []
        for batch in arrays.split_batches(batches, tokens.MAX_BATCH_BYTES):
            _enqueue_edits(batch, states)
            _apply_pending_edits(states, encoder.value)
            # The last document's edits may continue in the next batch.
            if finished := states[:-1]:
                yield _build_edited_batch(finished)
            del states[:-1]
        if states:
            yield _build_edited_batch(states)

    return sorted_rows.mapInArrow(
        apply_partition_edits,
        f"{_TREES_SCHEMA}, n_tokens_before BIGINT, n_chars_reencoded BIGINT",
    )


def _enqueue_edits(batch: pa.RecordBatch, states: list[_EditState]) -> None:
    """Create a state for each document and queue its edits, skipping edits to unknown documents."""
    columns = ("doc_id", "text", "tree", "n_tokens", "start", "end")
    for doc_id, text, tree, n_tokens, start, end in zip(
        *(batch[name].to_pylist() for name in columns)
    ):
        if start is None:
            states.append(_EditState(doc_id, text, SumTree.load(tree), n_tokens))
        elif states and states[-1].doc_id == doc_id:
            states[-1].edits.append((start, end, text))


def _apply_pending_edits(states: list[_EditState], encoder: tokens.Encoder) -> None:
    """Apply queued edits in rounds of one per document, so each round is encoded as one batch."""
    pending = states
    while pending := [state for state in pending if state.edits]:
        first_leaves, last_leaves, regions = zip(*(state.splice() for state in pending))
        new_leaves = _build_leaves(pa.array(regions, pa.large_string()), encoder)
        for state, first_leaf, last_leaf, leaves in zip(
            pending, first_leaves, last_leaves, new_leaves
        ):
            state.tree.replace(first_leaf, last_leaf, leaves)


def _build_edited_batch(states: list[_EditState]) -> pa.RecordBatch:
    ids = pa.array([state.doc_id for state in states], pa.int64())
    texts = pa.array([state.text for state in states])
    trees = [state.tree for state in states]
    edit_metrics = {
        "n_tokens_before": [state.n_tokens_before for state in states],
        "n_chars_reencoded": [state.reencoded for state in states],
    }
    return pa.record_batch(_tree_columns(ids, texts, trees) | edit_metrics)


def _build_leaves(texts: pa.Array, encoder: tokens.Encoder) -> list[np.ndarray]:
    """Return the per-leaf (character, token) counts for each text."""
    encoded = encoder.encode(texts)
    pre_token_counts = np.diff(encoded.text_bounds)
    text_starts = np.repeat(
        encoded.byte_bounds[encoded.text_bounds[:-1]], pre_token_counts
    )
    leaf_indices = (encoded.byte_bounds[:-1] - text_starts) // LEAF_BYTES
    split_points = np.union1d(arrays.run_offsets(leaf_indices), encoded.text_bounds)

    byte_offsets = encoded.byte_bounds[split_points]
    continuation_bytes = np.flatnonzero(arrays.utf8_bytes(texts).values >> 6 == 0b10)
    char_offsets = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    leaves = np.diff([char_offsets, encoded.id_bounds[split_points]]).T
    return [
        leaves[start:end]
        for start, end in pairwise(np.searchsorted(split_points, encoded.text_bounds))
    ]


def _tree_columns(ids: pa.Array, texts: pa.Array, trees: list[SumTree]) -> dict:
    return {
        "doc_id": ids,
        "text": texts.cast(pa.string()),
        "tree": [tree.nodes.tobytes() for tree in trees],
        "n_tokens": [tree.n_tokens for tree in trees],
    }
