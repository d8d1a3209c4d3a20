"""Select a sparse set of suffixes that is sufficient to find every duplicate window in a corpus.

A window is a substring of `length` bytes. Its anchor (minimizer) is the position with the lowest
hash, which depends only on the window's content. Equal windows therefore have anchors at the same
offset, so only suffixes starting at an anchor, about one in fourteen, need sorting. A suffix record
stores only the bytes of its windows, not the rest of the document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lanemeter.llm import arrays
from lanemeter.llm.multikey import as_words, common_prefix_lengths, multikey_argsort

_STRETCH_BITS = 16
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SuffixFormat:
    """Suffix selection and record layout for windows of `length` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 255:
            raise ValueError("A window must have 8 to 255 bytes.")

    @property
    def lead(self) -> int:
        """The prefix length, in bytes, that suffixes of equal windows always share."""
        return max(8, self.length // 2)

    @property
    def reach(self) -> int:
        """The maximum distance from the start of a window to its anchor."""
        return self.length - self.lead

    @property
    def record(self) -> np.dtype:
        """The record dtype: bytes from the anchor on, preceding bytes reversed, and source location."""
        ahead_width, behind_width = (
            -(-size // 8) * 8 for size in (self.length, self.reach + 1)
        )
        text_fields = [("ahead", "u1", ahead_width), ("behind", "u1", behind_width)]
        source_fields = [
            ("doc_id", "<i8"),
            ("position", "<i4"),
            ("n_ahead", "u1"),
            ("n_behind", "u1"),
        ]
        return np.dtype(text_fields + source_fields)

    def keys(self, suffixes: np.ndarray) -> np.ndarray:
        """View records as byte strings that sort by leading bytes and distinguish equal suffixes."""
        return suffixes.view(f"S{self.record.itemsize}")

    def extract(
        self, batch: pa.RecordBatch, fraction: float = 1.0
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes of a document batch, or a random `fraction` of them, block by block."""
        data, doc_offsets = arrays.utf8_bytes(batch["text"])
        ids = batch["doc_id"].to_numpy()
        rng = np.random.default_rng(ids[:1].view(np.uint64))
        for start in range(0, len(data) - self.length + 1, 1 << _STRETCH_BITS):
            block = data[start : start + (1 << _STRETCH_BITS) + self.length - 1]
            boundary_slice = slice(
                *np.searchsorted(doc_offsets, [start + 1, start + len(block)])
            )
            anchors = self._anchors(block, doc_offsets[boundary_slice] - start)
            if fraction < 1:
                anchors = anchors[:, rng.random(anchors.shape[1]) < fraction]
            suffixes = self._records(block, *anchors)
            doc_indices = (
                np.searchsorted(doc_offsets, anchors[0] + start, side="right") - 1
            )
            suffixes["doc_id"] = ids[doc_indices]
            suffixes["position"] = anchors[0] + start - doc_offsets[doc_indices]
            yield suffixes

    def sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a bucket's sort order and its longest common prefix (LCP) array, in bytes."""
        words = as_words(suffixes["ahead"])
        order = multikey_argsort(words)
        return order, common_prefix_lengths(words.take(order, axis=0))

    def first_holders(
        self, suffixes: np.ndarray, lcp_ahead: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each offset, the rows with a window at it, and each window's minimum document id.

        `suffixes` must be sorted, and `lcp_ahead` is their LCP array. Two windows at the same offset
        are equal if enough bytes match both after the anchor and, using a second sort, before it.
        """
        is_group_start = lcp_ahead < self.lead
        words = as_words(suffixes["behind"])
        behind_order = multikey_argsort(
            words, np.diff(arrays.run_offsets(np.cumsum(is_group_start)))
        )
        lcp_behind = common_prefix_lengths(words[behind_order])
        behind_rank = np.argsort(behind_order)
        ids, n_ahead, n_behind = (
            suffixes[name].copy() for name in ("doc_id", "n_ahead", "n_behind")
        )
        for offset in range(self.reach + 1):
            rows = np.flatnonzero(
                (n_behind >= offset) & (n_ahead >= self.length - offset)
            )
            ahead_group = np.cumsum(lcp_ahead < self.length - offset)[rows]
            behind_group = np.cumsum(lcp_behind < offset)[behind_rank[rows]]
            _, window_ids = np.unique(
                ahead_group * (len(ids) + 1) + behind_group, return_inverse=True
            )
            min_ids = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(min_ids, window_ids, ids[rows])
            yield offset, rows, min_ids[window_ids]

    def windows(self, suffixes: np.ndarray, offset: int) -> list[bytes]:
        """Return the window starting `offset` bytes before each suffix."""
        parts = [suffixes["behind"][:, :offset][:, ::-1], suffixes["ahead"]]
        return [row.tobytes() for row in np.hstack(parts)[:, : self.length]]

    def _anchors(self, block: np.ndarray, doc_boundaries: np.ndarray) -> np.ndarray:
        """Return three rows: anchor positions, and how far their windows extend ahead and behind."""
        n_windows = len(block) - self.length + 1
        words = arrays.sliding_uint64_view(block)[: n_windows + self.reach]
        position_mask = np.uint64((2 << _STRETCH_BITS) - 1)
        min_hashes = words * _HASH_FACTOR
        min_hashes &= ~position_mask
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        window_anchors = (min_hashes & position_mask).view(np.int64)

        cross_doc_starts = (
            np.unique(doc_boundaries)[:, None] - np.arange(1, self.length)
        ).ravel()
        window_anchors[
            cross_doc_starts[(cross_doc_starts >= 0) & (cross_doc_starts < n_windows)]
        ] = -1
        run_offsets = arrays.run_offsets(window_anchors)
        positions = window_anchors[run_offsets[:-1]]
        anchors = np.stack(
            [
                positions,
                run_offsets[1:] - 1 + self.length - positions,
                positions - run_offsets[:-1],
            ]
        )
        return anchors[:, positions >= 0]

    def _records(
        self,
        block: np.ndarray,
        positions: np.ndarray,
        n_ahead: np.ndarray,
        n_behind: np.ndarray,
    ) -> np.ndarray:
        suffixes = np.empty(len(positions), self.record)
        directions = {
            "ahead": (block, positions, n_ahead),
            "behind": (block[::-1], len(block) - positions, n_behind),
        }
        for name, (source, start, size) in directions.items():
            suffixes[name] = arrays.padded_rows(
                source, start, size, *self.record[name].shape
            )
            suffixes[f"n_{name}"] = size
        return suffixes
