"""Tokenise many texts by encoding each distinct pre-token only once.

BPE never merges across the pieces that a tokenizer's split pattern makes. Texts are cut at places
where such patterns are certain to cut too, and the ids of the pieces are remembered.
"""

import os
from collections.abc import Callable
from functools import reduce
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lanemeter.llm import arrays, plain_words
from lanemeter.llm.arrays import Ragged

# A cut depends on the character before it and on the two after it.
CONTEXT_BEFORE, CONTEXT_AFTER = 1, 2
MAX_BATCH_BYTES = 1 << 21

# Bytes that may begin white space or a special token: ASCII controls and the blank, `<`, and the
# lead bytes of the Unicode spaces.
_UNSAFE_STARTS = [*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's 1,234.5  km,\n\n  naïve  ΟΔΟΣ. 東京\t x <b> é ́end.\r\nnext \n"
_KEY_BYTES = 24
_SLOT_IDS = 8
_PIECES_PER_CALL = 128


class EncodedBatch(NamedTuple):
    """Texts cut into pre-tokens: where each begins in the bytes and in `ids`, and the end."""

    ids: np.ndarray
    id_bounds: np.ndarray
    byte_bounds: np.ndarray
    text_bounds: np.ndarray

    def by_text(self) -> Ragged:
        """The ids of each text."""
        return Ragged(self.ids, self.id_bounds[self.text_bounds])


class _PreTokenCache:
    """A table of short pre-tokens and their ids, in which a newcomer takes over its hash's slot."""

    def __init__(self, slots: int) -> None:
        self._keys = np.zeros((slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((slots, _SLOT_IDS), np.uint32)
        self._counts = np.zeros(slots, np.int8)

    def ids_of(self, pieces: pa.Array, encode: Callable[[pa.Array], Ragged]) -> Ragged:
        """The ids of non-empty pieces. Those that are not in the table are left to `encode`."""
        keys, has_key = _keys(arrays.utf8_bytes(pieces))
        hashes = reduce(lambda so_far, word: arrays.mix64(so_far + word), keys.T, 0)
        slots = (hashes % len(self._keys)).astype(np.int64)
        is_known = has_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        new = np.flatnonzero(~is_known)
        fresh = encode(pieces.take(new))

        pool = np.concatenate([fresh.values, self._ids.take(slots, axis=0).ravel()])
        starts = len(fresh.values) + np.arange(len(slots)) * _SLOT_IDS
        counts = self._counts[slots].astype(np.int64)
        starts[new], counts[new] = fresh.bounds[:-1], fresh.sizes

        fitting = new[has_key[new] & (fresh.sizes <= _SLOT_IDS)]
        taken, first = np.unique(slots[fitting], return_index=True)
        stored = fitting[first]
        self._keys[taken], self._counts[taken] = keys[stored], counts[stored]
        self._ids[taken] = pool[starts[stored, None] + np.arange(_SLOT_IDS)]
        return Ragged(
            pool[arrays.concat_ranges(starts, counts)], arrays.sizes_to_offsets(counts)
        )


class Encoder:
    """A `tokenizers` BPE file with a memory of `capacity` pre-tokens, at 57 bytes each.

    Broadcast it: the file is then read on the submitting machine only, and each Python worker
    keeps its memory from task to task.
    """

    def __init__(self, path: str, capacity: int = 2_000_000) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_word = plain_words.word_end_mask(self._tokenizer)
        self._capacity = capacity
        self._memory = _PreTokenCache(capacity)
        whole = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT])).ids.tolist() != whole:
            raise ValueError(f"{path} does not split at white space and punctuation.")

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """The ids that the tokenizer gives each whole text, without special tokens added."""
        data, bounds = arrays.utf8_bytes(texts)
        cuts = _find_split_points(data, bounds)
        pieces = Ragged(data, cuts).to_binary().dictionary_encode()
        distinct_ids = self._memory.ids_of(pieces.dictionary, self._encode_new)
        ids, id_bounds = arrays.utf8_bytes(
            distinct_ids.to_binary().take(pieces.indices)
        )
        return EncodedBatch(
            ids.view("<u4"), id_bounds // 4, cuts, np.searchsorted(cuts, bounds)
        )

    def _encode_new(self, pieces: pa.Array) -> Ragged:
        """Plain pieces in bulk where the tokenizer allows it, and all others one by one."""
        pieces = pieces.cast(pa.string())
        if self._ends_word is None:
            return self._encode_each(pieces)
        is_plain = plain_words.is_plain(pieces)
        plain = plain_words.encode(
            pieces.filter(is_plain), self._tokenizer, self._ends_word
        )
        others = self._encode_each(pieces.filter(~is_plain))
        sizes = np.empty(len(pieces), np.int64)
        sizes[is_plain], sizes[~is_plain] = plain.sizes, others.sizes
        ids = np.empty(sizes.sum(), np.uint32)
        of_plain = np.repeat(is_plain, sizes)
        ids[of_plain], ids[~of_plain] = plain.values, others.values
        return Ragged(ids, arrays.sizes_to_offsets(sizes))

    def _encode_each(self, pieces: pa.Array) -> Ragged:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for first in range(0, len(texts), _PIECES_PER_CALL):
            some = texts[first : first + _PIECES_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, ids), np.int64)
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            arrays.sizes_to_offsets(sizes),
        )

    def __getstate__(self) -> tuple:
        return self._tokenizer, self._ends_word, self._capacity

    def __setstate__(self, state: tuple) -> None:
        # A task has one core, so the tokenizer must not start a thread pool of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._ends_word, self._capacity = state
        self._memory = _PreTokenCache(self._capacity)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in `folder`, by default the one that `TOKENIZER_DIR` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder, name))


def _find_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cut before a word's leading blank, at a line's end, and between a letter and `.` or `,`."""
    cut = np.zeros(len(data) + 1, bool)
    blanks = np.flatnonzero(data[:-1] == arrays.SPACE_BYTE)
    cut[blanks] = ~np.isin(np.arange(256), _UNSAFE_STARTS)[data[blanks + 1]]
    before, after = data[:-1], data[1:]
    cut[1:-1] |= (after == ord("\n")) & (before > arrays.SPACE_BYTE) & (before < 0x7F)
    cut[1:-1] |= ((after == ord(".")) | (after == ord(","))) & (
        (before | 0x20) - ord("a") < 26
    )
    cut[bounds] = True
    return np.flatnonzero(cut)


def _keys(pieces: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's bytes and length as a row of numbers, and whether all its bytes fit in."""
    fits = pieces.sizes < _KEY_BYTES
    rows = arrays.padded_rows(
        pieces.values, pieces.bounds[:-1], pieces.sizes * fits, _KEY_BYTES
    )
    rows[:, -1] = pieces.sizes * fits
    return rows.view(np.uint64), fits
