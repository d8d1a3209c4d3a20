"""Vectorized NumPy operations on text batches, avoiding Python loops over bytes or words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

MAX_BATCH_BYTES = 1 << 19
SPACE_BYTE = 0x20

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Ragged(NamedTuple):
    """An array of variable-length rows: row `i` is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of the rows as an Arrow binary array."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> shift
    return mixed


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about `target_bytes` of `text`, to bound memory use."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        for start, stop in pairwise(run_offsets(end_offsets // target_bytes)):
            yield batch.slice(start, stop - start)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy byte view of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix whose row `i` is `sizes[i]` bytes at `starts[i]`, zero-padded to `width`."""
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )
    return windows[starts] * np.tri(width + 1, width, -1, np.uint8).take(sizes, axis=0)


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at every byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that maps `separators` to spaces and A-Z to a-z."""
    return bytes(
        SPACE_BYTE if byte in separators else byte for byte in range(256)
    ).lower()


def word_hashes(texts: pa.Array, translation_table: bytes) -> Ragged:
    """Normalize texts with `translation_table`, split on spaces, and hash each word to 64 bits."""
    data, bounds = utf8_bytes(texts)
    normalized = b" " + data.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8)[: len(data) + 2] != SPACE_BYTE
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    blocks = sliding_uint64_view(normalized)[1:]

    def hash_blocks(block_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining = (word_ends - block_starts).astype(np.uint64)
        return mix64(
            (blocks[block_starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_block_counts = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_block_counts)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            starts[word_idx] + 8 * concat_ranges(1, extra_block_counts), ends[word_idx]
        ),
    )
    return Ragged(hashes, np.searchsorted(starts, bounds))


def ngram_hashes(words: Ragged, n: int) -> Ragged:
    """Hash each word n-gram, in order. A non-empty row with fewer than `n` words gets one hash."""
    padded = np.insert(words.values, np.repeat(words.bounds[1:], n - 1), 0)
    rolling_hashes = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
    for offset in range(n):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    sizes = np.maximum(words.sizes - n + 1, np.minimum(words.sizes, 1))
    starts = words.bounds[:-1] + np.arange(len(sizes)) * (n - 1)
    return Ragged(
        mix64(rolling_hashes[concat_ranges(starts, sizes)]), sizes_to_offsets(sizes)
    )
