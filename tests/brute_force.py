"""Brute-force reference implementations of the library's distributed computations."""

from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction

import numpy as np


def group_rows(rows: Iterable[tuple], key_length: int) -> dict[tuple, list]:
    """Group rows by their first `key_length` fields and collect the rest, as scalars if single."""
    groups = defaultdict(list)
    for row in rows:
        values = row[key_length:]
        groups[row[:key_length]].append(values[0] if len(values) == 1 else values)
    return groups


def murmur2(data: bytes) -> int:
    def multiply_by_m(value: int) -> int:
        return value * 0x5BD1E995 % 2**32

    state = 0x9747B28C ^ len(data)
    while len(data) >= 4:
        word = multiply_by_m(int.from_bytes(data[:4], "little"))
        state = multiply_by_m(state) ^ multiply_by_m(word ^ word >> 24)
        data = data[4:]
    if data:
        state = multiply_by_m(state ^ int.from_bytes(data, "little"))
    state = multiply_by_m(state ^ state >> 13)
    return (state ^ state >> 15) % 2**31


def compute_sigma_clipped_stats(values: list[int]) -> tuple[int, int, int, float, int]:
    """Apply ten passes of three-sigma clipping.

    Return the input size, the number of passes that removed outliers, and the count, mean and
    maximum of the remaining values.
    """
    remaining, passes = values, 0
    for _ in range(10):
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        passes += len(inliers) < len(remaining)
        remaining = inliers
    return (
        len(values),
        passes,
        len(remaining),
        sum(remaining) / len(remaining),
        max(remaining),
    )


def fit_ridge(rows: list[tuple]) -> dict:
    """Fit a ridge regression to `(nuisance, level, y)` rows with a dense solver.

    Return the overall mean plus the fitted effect for each level.
    """
    nuisances, levels = (sorted({row[i] for row in rows}) for i in (0, 1))
    design_matrix = np.array(
        [
            [a == n for n in nuisances] + [b == level for level in levels]
            for a, b, _ in rows
        ],
        float,
    )
    y = np.array([row[2] for row in rows])
    regularized_gram = design_matrix.T @ design_matrix + np.eye(design_matrix.shape[1])
    coefficients = np.linalg.solve(regularized_gram, design_matrix.T @ (y - y.mean()))
    return dict(zip(levels, y.mean() + coefficients[len(nuisances) :]))
