"""Multikey quicksort (Bentley and Sedgewick, 1997) of byte strings, eight bytes at a time."""

import numpy as np

from lanemeter.llm.arrays import sizes_to_offsets, concat_ranges

_BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def as_words(strings: np.ndarray) -> np.ndarray:
    """Convert byte rows to order-preserving uint64 words. Row width must be a multiple of eight."""
    return strings.view(">u8").astype(np.uint64)


def multikey_argsort(
    words: np.ndarray, group_sizes: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices that sort the rows, within consecutive groups if `group_sizes` is given.

    Each segment is partitioned three ways around a pivot word, and only the equal partition
    advances to the next word. Each step is vectorized over all active segments, with no recursion.
    """
    n_rows, width = words.shape
    flat, order = words.ravel(), np.arange(n_rows)
    sizes = np.array([n_rows]) if group_sizes is None else group_sizes
    starts = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    cursors = order * width
    rng = np.random.default_rng(0)
    while len(cursors):
        offsets = sizes_to_offsets(sizes)[:-1]
        keys = flat[cursors]
        pivots = np.repeat(
            keys[offsets + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        less, greater = keys < pivots, keys > pivots
        parts = [np.flatnonzero(mask) for mask in (less, ~(less | greater), greater)]
        n_less, n_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (less, greater)
        )

        cursors = np.concatenate(
            [cursors[parts[0]], cursors[parts[1]] + 1, cursors[parts[2]]]
        )
        starts = np.concatenate([starts, starts + n_less, starts + sizes - n_greater])
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])

        is_active = (sizes > 1) & (depths < width)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        active = np.flatnonzero(is_active)
        is_active_row = np.repeat(is_active, sizes)
        row_starts = cursors.compress(~is_active_row) - np.repeat(
            depths[finished], sizes[finished]
        )
        order[concat_ranges(starts[finished], sizes[finished])] = row_starts // width
        cursors = cursors.compress(is_active_row)
        starts = starts[active]
        depths = depths[active]
        sizes = sizes[active]
    return order


def common_prefix_lengths(words: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length in bytes with the previous row; 0 for the first."""
    prefix_lengths = np.zeros(len(words), np.int64)
    rows = np.arange(1, len(words))
    for column in words.T:
        difference = column[rows] ^ column[rows - 1]
        prefix_lengths[rows] += 8 - np.searchsorted(
            _BYTE_STEPS, difference, side="right"
        )
        rows = rows[difference == 0]
    return prefix_lengths
