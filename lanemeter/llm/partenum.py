"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets are guaranteed to share one.

Sets with similarity at least t differ in at most k = (1 - t) / t times the smaller size. Sizes are
bucketed into power-of-two bands, and a pair is matched in the band of its smaller set. In each band
the feature space is partitioned into more than k / 2 groups of three cells. Some group then holds
at most one difference, so the two sets agree on two of its cells. A signature is the hash of a
set's features in one such subset of cells, and all subsets of all groups are enumerated.

Slightly more groups are used than this bound requires. Similar sets therefore share some minimum
number m of signatures, and each set can safely drop m - 1 of its own: its `spare` budget.
"""

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from lanemeter.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    mix64,
    row_indices,
    concat_ranges,
)

BAND_BITS = 6
_CELLS = 3
_SUBSETS = np.array(list(combinations(range(_CELLS), _CELLS - 1)))


class SetSignatures(NamedTuple):
    """Signatures with one entry per set and size band in which it could match a similar set."""

    owner: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    signatures: Ragged


def compute_signatures(sets: Ragged, threshold: Fraction) -> SetSignatures:
    """Compute signatures for sets of 64-bit hashes. A signature's low bits encode its band.

    Signatures of empty cells would collide across unrelated sets, so the `spare` budget is used
    to drop them first. An empty set has one entry and no signatures.
    """
    min_band = _band(-(-sets.sizes * threshold.numerator // threshold.denominator))
    bands_per_set = _band(sets.sizes) - min_band + 1
    set_index = row_indices(bands_per_set)
    band = concat_ranges(min_band, bands_per_set)
    sizes = sets.sizes[set_index]
    n_groups = _max_distance(1 << band, threshold) * 3 // 5 + 2
    offsets = sizes_to_offsets(n_groups * _CELLS)

    features = sets.values[concat_ranges(sets.bounds[set_index], sizes)]
    cell_index = (features >> 33).view(np.int64) * np.repeat(
        n_groups * _CELLS, sizes
    ) >> 31
    cell_sums = np.zeros(offsets[-1], np.uint64)
    np.add.at(cell_sums, np.repeat(offsets[:-1], sizes) + cell_index, features)
    sums_by_group = cell_sums.reshape(-1, _CELLS)
    projections = sum(sums_by_group[:, cells] for cells in _SUBSETS.T).ravel()

    subset_ids = concat_ranges(1, n_groups * _CELLS).view(np.uint64)
    signatures = (mix64(projections + subset_ids) << BAND_BITS).view(np.int64)
    signatures |= np.repeat(band, n_groups * _CELLS)

    # The first difference in a group changes two of its three signatures; a second changes the last.
    distance = _max_distance(np.minimum(sizes, 1 << band), threshold)
    min_shared = np.maximum(3 * n_groups - 2 * distance, 2 * n_groups - distance)
    is_empty = projections == 0
    spare = min_shared - 1 - np.add.reduceat(is_empty, offsets[:-1], dtype=np.int64)
    keep_mask = ~is_empty | np.repeat(spare < 0, n_groups * _CELLS)
    keep_mask &= np.repeat(sizes > 0, n_groups * _CELLS)
    return SetSignatures(
        set_index,
        band,
        np.maximum(spare, 0),
        Ragged(signatures, offsets).keep(keep_mask),
    )


def _band(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest b such that size <= 2 ** b for each size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _max_distance(smaller_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )
