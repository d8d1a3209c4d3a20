"""Tests that bulk encoding of plain text matches full-text tokenization. All texts are synthetic."""

import pickle
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from lanemeter.llm import plain_words
from lanemeter.llm.tokens import Encoder
from tests.llm.support import generate_text


def assert_matches_full_text_encoding(
    encoder: Encoder, tokenizer_path: str, texts: list[str]
) -> None:
    actual = encoder.encode(pa.array(texts)).by_text()
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert [actual.row(n).tolist() for n in range(len(texts))] == [
        encoding.ids for encoding in expected
    ]


def test_only_non_plain_pieces_are_tokenized_individually(word_bpe, monkeypatch):
    encoder = pickle.loads(pickle.dumps(Encoder(word_bpe)))
    fallback_pieces = []
    original_encode_each = encoder._encode_each

    def encode_each_spy(pieces: pa.Array):
        fallback_pieces.extend(pieces.cast(pa.string()).to_pylist())
        return original_encode_each(pieces)

    monkeypatch.setattr(encoder, "_encode_each", encode_each_spy)
    texts = [
        generate_text(0, 2000).title(),
        "We'LL 東京 pay\t(“1,250½”) <|endoftext|> ΟΔΟΣ Ёж \r\n",
        " ",
    ]
    assert_matches_full_text_encoding(encoder, word_bpe, texts)
    assert fallback_pieces == [" 東京", " pay\t(“1,250½”) <|endoftext|>"]


def test_encoding_matches_tokenizer_for_every_plain_character(word_bpe):
    characters = pa.array([chr(code_point) for code_point in range(0xD800)])
    plain_chars = characters.filter(plain_words.is_plain(characters)).to_pylist()
    texts = [f"{c} A{c}b 1{c}2 '{c}'s {c}{c}! e{c}" for c in plain_chars]
    oversampled_fragments = [
        *" \n'.,<1İ\u0301\x0b\x00\xa0😀",
        "'S",
        "'re",
        "'ll",
        "</w>",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    fragments = plain_chars + oversampled_fragments * 15
    texts += ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5000)]
    assert_matches_full_text_encoding(Encoder(word_bpe, capacity=500), word_bpe, texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: tokenizer.add_tokens(["kalomi"]),
    ],
    ids=["keeps_case", "added_word"],
)
def test_modified_tokenizer_uses_its_own_preprocessing(word_bpe, tmp_path, change):
    tokenizer = Tokenizer.from_file(word_bpe)
    tokenizer_path = str(tmp_path / "changed.json")
    change(tokenizer)
    tokenizer.save(tokenizer_path)
    assert_matches_full_text_encoding(
        Encoder(tokenizer_path), tokenizer_path, ["Upper Case and rakalomisu."]
    )
