"""Inverted index with fixed-threshold block-max WAND search (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from lanemeter.llm import arrays

_FILTER_BITS = 22


class ScoredMatches(NamedTuple):
    """Matching (query, entry) pairs and their scores."""

    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray


class InvertedIndex:
    """Posting lists sorted by entry ID and split into blocks that store their maximum impact.

    Terms are 64-bit hashes, entry IDs start at 0, and impacts are positive integers so that sums
    are exact. The score of an entry is the sum of its impacts over a query's terms.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 32,
    ) -> None:
        order = np.lexsort((entries, terms))
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._lists = arrays.run_offsets(terms[order])
        self._terms = terms[order][self._lists[:-1]]
        self._beyond = int(entries.max()) + 1
        lengths = np.diff(self._lists)
        self._seek_keys = arrays.row_indices(lengths) * self._beyond + self._entries
        self._list_max = np.maximum.reduceat(self._impacts, self._lists[:-1])

        block_starts = np.flatnonzero(
            arrays.concat_ranges(0, lengths) % block_size == 0
        )
        sizes = np.diff(block_starts, append=len(order))
        self._block_max = np.repeat(
            np.maximum.reduceat(self._impacts, block_starts), sizes
        )
        self._block_last = np.repeat(self._entries[block_starts + sizes - 1], sizes)

        self._maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_known[self._terms >> (64 - _FILTER_BITS)] = True

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the index, and their term IDs."""
        positions = np.flatnonzero(
            self._maybe_known[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        term_ids = np.searchsorted(self._terms, hashes[positions]) % len(self._terms)
        is_indexed = self._terms[term_ids] == hashes[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> ScoredMatches:
        """Return all entries scoring at least `threshold`, given (query ID, term ID) pairs.

        Each pair gets a cursor into its term's posting list, and all queries advance in lockstep.
        """
        pairs = np.sort(queries * len(self._terms) + terms)
        query, term = np.divmod(pairs[arrays.run_offsets(pairs)[:-1]], len(self._terms))
        cursor = self._lists[term]
        results = [np.empty((3, 0), np.int64)]
        while len(cursor):
            order = np.argsort(query * self._beyond + self._entries[cursor])
            query = query[order]
            term = term[order]
            cursor = cursor[order]
            has_pivot, pivot = self._pivots(query, term, cursor, threshold)
            query = query[has_pivot]
            term = term[has_pivot]
            cursor = cursor[has_pivot]
            cursor, hits = self._step(query, term, cursor, pivot, threshold)
            results.append(hits)
            is_active = cursor < self._lists[term + 1]
            query = query[is_active]
            term = term[is_active]
            cursor = cursor[is_active]
        return ScoredMatches(*np.concatenate(results, axis=1))

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, cursor: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the cursors whose query has a pivot, and each such query's pivot.

        The pivot is the first entry at which the cumulative list maxima reach `threshold`.
        """
        offsets = arrays.run_offsets(query)
        prefix_sums = arrays.sizes_to_offsets(self._list_max[term])
        pivot_idx = (
            np.searchsorted(prefix_sums, prefix_sums[offsets[:-1]] + threshold) - 1
        )
        has_pivot = pivot_idx < offsets[1:]
        return (
            np.repeat(has_pivot, np.diff(offsets)),
            self._entries[cursor[pivot_idx[has_pivot]]],
        )

    def _step(
        self,
        query: np.ndarray,
        term: np.ndarray,
        cursor: np.ndarray,
        pivot: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score pivots whose block-max bound reaches `threshold`; else skip to the next block."""
        offsets = arrays.run_offsets(query)
        starts, sizes = offsets[:-1], np.diff(offsets)
        current = self._entries[cursor]
        cursor_pivot = np.repeat(pivot, sizes)
        past_pivot = current > cursor_pivot
        pos = self._seek(term, cursor_pivot)
        contributes = ~past_pivot & (pos < self._lists[term + 1])
        pos = np.where(contributes, pos, cursor)

        is_candidate = (
            np.add.reduceat(self._block_max[pos] * contributes, starts) >= threshold
        )
        scored = np.flatnonzero(
            np.repeat(is_candidate, sizes) & (self._entries[pos] == cursor_pivot)
        )
        score = np.zeros(len(pivot), np.int64)
        np.add.at(score, arrays.row_indices(sizes)[scored], self._impacts[pos[scored]])
        hits = np.stack([query[starts], pivot, score])[:, score >= threshold]

        skip_to = np.select(
            [past_pivot, contributes],
            [current, self._block_last[pos] + 1],
            self._beyond,
        )
        next_entry = np.where(
            is_candidate, pivot + 1, np.minimum.reduceat(skip_to, starts)
        )
        return np.maximum(cursor, self._seek(term, np.repeat(next_entry, sizes))), hits

    def _seek(self, term: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Return the offset of each term's first posting at or after `entry`, or its list's end."""
        return np.searchsorted(self._seek_keys, term * self._beyond + entry)
