"""Tests comparing the caching encoder and incremental token counts with full tokenization."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from lanemeter.llm.token_counts import apply_edits, build_trees
from lanemeter.llm.tokens import Encoder
from lanemeter.session import configured
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import make_df

EDITS_SCHEMA = (
    "doc_id BIGINT, edit_no BIGINT, start BIGINT, end BIGINT, replacement STRING"
)
TEXT_FRAGMENTS = [
    *" \n\t\r.,'<>1aΣé😀 \u0085 　́\x1c",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


def generate_random_text(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(fragment_limit)))


@pytest.mark.parametrize("name", ["byte_bpe", "word_bpe"])
def test_pre_token_encoding_matches_full_tokenization(request, name):
    path = request.getfixturevalue(name)
    rng = random.Random(0)
    encoder = Encoder(path, capacity=500)
    tokenizer = Tokenizer.from_file(path)
    random_texts = [generate_random_text(rng, 30) for _ in range(3000)]
    for texts in [
        [text or "" for text in EDGE_CASE_TEXTS],
        [""],
        random_texts,
        random_texts,
    ]:
        encoded = encoder.encode(pa.array(texts)).by_text()
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [encoded.row(n).tolist() for n in range(len(texts))] == expected


def test_encoder_rejects_unsupported_pre_tokenizer(byte_bpe, tmp_path):
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="does not split"):
        Encoder(tmp_path / "prefixing.json")


def test_incremental_counts_match_full_recount_after_two_random_edit_logs(
    spark, byte_bpe
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(byte_bpe)
    originals = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, 900) for _ in range(150)),
    ]
    texts = [text or "" for text in originals]
    trees_df = build_trees(documents(spark, originals), byte_bpe)
    for _ in range(2):
        edit_log = []
        for edit_no in range(2500):
            doc_id = rng.randrange(len(texts))
            start = rng.randint(0, len(texts[doc_id]))
            end = start + rng.choice([0, 0, 1, 2, 30, 400])
            replacement = generate_random_text(rng, rng.choice([1, 3, 3, 600]))
            texts[doc_id] = texts[doc_id][:start] + replacement + texts[doc_id][end:]
            edit_log.append((doc_id, edit_no, start, end, replacement))
        trees_df = apply_edits(
            trees_df,
            make_df(spark, EDITS_SCHEMA, rng.sample(edit_log, len(edit_log))),
            byte_bpe,
        )
    counts = map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    assert collect_by_id(trees_df, "text", "n_tokens") == dict(
        enumerate(zip(texts, counts))
    )


def test_edit_reencodes_only_nearby_text(spark, byte_bpe):
    trees_df = build_trees(
        documents(spark, [generate_text(0, 50_000), generate_text(1, 100)]), byte_bpe
    )
    edited_df = apply_edits(
        trees_df,
        make_df(spark, EDITS_SCHEMA, [(0, 0, 123_456, 123_460, "new")]),
        byte_bpe,
    )
    reencoded = collect_by_id(edited_df, "n_chars_reencoded")
    assert 0 < reencoded[0] < 300 and reencoded[1] == 0


def test_applies_long_edit_log_across_arrow_batches(spark, byte_bpe):
    words = generate_text(0, 300).split()
    edit_log = [
        (doc_id, n, 0, 0, f"{word} ")
        for doc_id in (1, 2)
        for n, word in enumerate(words)
    ]
    trees_df = build_trees(
        documents(spark, {0: "before", 1: "hot", 3: "after"}), byte_bpe
    )
    edited_df = apply_edits(trees_df, make_df(spark, EDITS_SCHEMA, edit_log), byte_bpe)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_by_id(edited_df, "text", "n_tokens")
    texts = {0: "before", 1: " ".join([*reversed(words), "hot"]), 3: "after"}
    tokenizer = Tokenizer.from_file(byte_bpe)
    assert actual == {
        doc_id: (text, len(tokenizer.encode(text))) for doc_id, text in texts.items()
    }


def test_apply_edits_handles_edge_cases(spark, byte_bpe):
    cases = {
        "Xabc": [(1, -5, -2, "X")],
        "abcX": [(1, 99, 200, "X")],
        "aXbc": [(1, 1, None, "X")] * 2,
        "abXc": [(1, 2, 0, "X")],
        "ac": [(1, 1, 2, None)],
        "abc": [(1, None, 2, "X")],
        "ZYXabc": [(1, 0, 0, "Z"), (1, 0, 0, "Y"), (None, 0, 0, "X")],
        "": [(1, 0, 3, "")],
        "back": [(1, 0, 3, ""), (2, 0, 0, "back")],
    }
    edit_log = [
        (doc_id, *edit) for doc_id, edits in enumerate(cases.values()) for edit in edits
    ]
    edit_log += [(None, 1, 0, 1, "X"), (99, 1, 0, 1, "X")]
    trees_df = build_trees(documents(spark, ["abc"] * len(cases)), byte_bpe)
    edited_df = apply_edits(trees_df, make_df(spark, EDITS_SCHEMA, edit_log), byte_bpe)
    assert collect_by_id(edited_df, "text") == dict(enumerate(cases))
