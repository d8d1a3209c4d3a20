"""End-to-end pipeline test on a synthetic corpus that exercises every stage."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from lanemeter.llm.corpus import SCHEMAS
from tests.llm.brute_force import group_rows
from tests.llm.support import EDGE_CASE_TEXTS, replace_words, generate_text
from tests.support import write_parquet


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, tmp_path, word_bpe
):
    benchmark_item = generate_text("item", 40)
    clean_texts = {n: generate_text(n, 200) for n in range(15)}
    texts = {
        **{
            doc_id: f"Home | About | Contact\n{text}"
            for doc_id, text in clean_texts.items()
        },
        20: clean_texts[0],
        21: replace_words(clean_texts[1], 2, 0),
        22: f"{generate_text(22, 100)} {benchmark_item}",
        23: f"{generate_text(23, 30)} me@example.com",
        **dict(enumerate(EDGE_CASE_TEXTS, 30)),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "source": "site"}
        for doc_id, text in texts.items()
    ]
    write_parquet(tmp_path / "documents.parquet", SCHEMAS["documents"], rows)
    write_parquet(
        tmp_path / "benchmark.parquet", SCHEMAS["benchmark"], [(0, benchmark_item)]
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).toArrow().to_pylist()
    actual = {
        doc_id: np.frombuffer(
            b"".join(piece["ids"] for piece in doc_pieces), "<u4"
        ).tolist()
        for doc_id, doc_pieces in group_rows(pieces, "doc_id", "piece").items()
    }
    expected_texts = clean_texts | {
        23: f"{generate_text(23, 30)} [EMAIL]",
        max(texts): EDGE_CASE_TEXTS[-1],
    }
    tokenizer = Tokenizer.from_file(word_bpe)
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in expected_texts.items()
    }
