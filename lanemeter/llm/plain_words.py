"""Pre-tokenize plain text in bulk for a word-level BPE, so the tokenizer only applies merges.

On short texts, most tokenizer time is spent on setup, normalization and splitting. For the common
pipeline "NFC, lowercase, split into words", Arrow vectorizes that work over a whole column.
"""

import codecs
import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from lanemeter.llm import arrays
from lanemeter.llm.arrays import Ragged

_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUFFIX = "</w>"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Greek, Cyrillic and punctuation that NFC leaves unchanged, and that Arrow lowercases and
# classifies as the tokenizer does. `<` is excluded because it may start a special token, which also
# makes it safe to use as the end-of-word marker.
_PLAIN_TEXT_PATTERN = (
    "^[\t\n\r -;=-~\xa1-\u012f\u0131-\u017f\u0388-\u03ce\u0400-\u045f\u2010-\u2027]*$"
)
_END_MARKER = "<"
_WORDS_PER_CALL = 128

# A byte-level vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of token ids that end a word, or None if the tokenizer is unsupported."""
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    if not (
        spec["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and spec["pre_tokenizer"] == {"type": "Sequence", "pretokenizers": _SPLITTERS}
        and all(_END_MARKER in token["content"] for token in spec["added_tokens"])
        and model.get("end_of_word_suffix") == _SUFFIX
        and not model.get("continuing_subword_prefix")
        and not model.get("ignore_merges")
        and all(
            char + suffix in model["vocab"]
            for char in _BYTE_TO_UNICODE
            for suffix in ("", _SUFFIX)
        )
    ):
        return None
    is_word_end = np.zeros(max(model["vocab"].values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in model["vocab"].items()
            if token.endswith(_SUFFIX)
        ]
    ] = True
    return is_word_end


def is_plain(texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that `encode` supports."""
    return pc.match_substring_regex(texts, _PLAIN_TEXT_PATTERN).to_numpy(
        zero_copy_only=False
    )


def encode(texts: pa.Array, tokenizer: Tokenizer, is_word_end: np.ndarray) -> Ragged:
    """Encode each plain text as token ids. `is_word_end` is the tokenizer's `word_end_mask`."""
    delimited = arrays.utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WORD, rf"\0{_END_MARKER}")
    )
    data, text_offsets = delimited.keep(delimited.values > arrays.SPACE_BYTE)
    word_offsets = np.append(0, np.flatnonzero(data == ord(_END_MARKER)) + 1)
    byte_chars, _ = codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)

    bpe = Tokenizer(tokenizer.model)
    bpe.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(_END_MARKER)
    chunks = pairwise([*word_offsets[:-1:_WORDS_PER_CALL], len(data)])
    encoded = (
        bpe.encode_batch_fast([byte_chars[start:stop]])[0].ids for start, stop in chunks
    )
    ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
    id_offsets = np.append(0, np.flatnonzero(is_word_end[ids]) + 1)
    return Ragged(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])
