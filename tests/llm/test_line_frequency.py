"""Tests for quality filtering and boilerplate removal on synthetic pages."""

import duckdb
import pyarrow as pa

from lanemeter import catalog
from lanemeter.llm.line_frequency import (
    BoilerplateThresholds,
    judge_documents,
    filter_documents,
    line_frequency_query,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import make_df, collect_sorted_rows

STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SOURCED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING, n_chars BIGINT"


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = pa.table(conn.sql(catalog.sql("line_frequency")))
    result_df = line_frequency_query(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)


def test_statistics_match_brute_force_on_edge_cases(spark):
    ngram = "v w x y z"
    boundary_texts = [
        f"{ngram} {generate_text(1, n_filler_words)} {ngram}"
        for n_filler_words in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a a a a a",
        "a a a a a a",
        "ab c d e f a bc d e f",
    ]
    actual = collect_by_id(judge_documents(documents(spark, texts)), *STAT_COLUMNS)
    assert actual == dict(enumerate(map(brute_force.text_statistics, texts)))
    assert [actual[len(EDGE_CASE_TEXTS) + n][-1] for n in (0, 1)] == [True, False]


def test_lines_are_counted_per_host_and_per_distinct_text(spark):
    def make_page(doc_id: int, source: str | None, n_words: int = 30) -> tuple:
        footer = f"Page {doc_id}: we use COOKIES on all the pages of this site, and you agree!"
        return (
            doc_id,
            f"{generate_text(doc_id, n_words)}\n---\n{footer}\n".swapcase(),
            source,
            0,
        )

    above_threshold = [
        make_page(0, "a"),
        make_page(1, "a"),
        make_page(2, "a", n_words=2),
        *(make_page(n, None) for n in (3, 4, 5)),
    ]
    at_threshold = [make_page(6, "b"), make_page(7, "b")]
    duplicates = [(n, *make_page(8, "c")[1:]) for n in range(8, 20)]
    pages_df = make_df(
        spark, SOURCED_DOCS_SCHEMA, above_threshold + at_threshold + duplicates
    )
    thresholds = BoilerplateThresholds(documents=2)

    actual = collect_by_id(
        judge_documents(pages_df, limits=thresholds),
        "removed_lines",
        "depleted",
        "kept",
    )
    stripped = ([2], False, True)
    unchanged = ([], False, True)
    expected = {n: stripped if n < 6 else unchanged for n in range(20)} | {
        2: ([2], True, False)
    }
    assert actual == expected

    filtered_docs = collect_by_id(
        filter_documents(pages_df, limits=thresholds), "text", "n_chars"
    )
    assert set(filtered_docs) == set(range(20)) - {2}
    assert filtered_docs[0][0] == f"{generate_text(0, 30)}\n---\n".swapcase()
    assert filtered_docs[6][0] == at_threshold[0][1]
    assert all(n_chars == len(text) for text, n_chars in filtered_docs.values())


def test_boilerplate_line_must_also_exceed_host_share_threshold(spark):
    texts = [
        generate_text(n, 20) + "\nrare" * (n < 5) + "\ncommon" * (n < 6)
        for n in range(20)
    ]
    result_df = judge_documents(
        documents(spark, texts), limits=BoilerplateThresholds(2, host_share=0.25)
    )
    removed_lines = collect_by_id(result_df, "removed_lines")
    assert [removed_lines[n] for n in (0, 5, 6)] == [[2], [1], []]
