"""Tests for how all operators handle null ids, duplicate rows, extra columns and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from lanemeter.llm import (
    corpus,
    decontamination,
    jaccard_join,
    licenses,
    line_frequency,
    personal_data,
    sharding,
    suffix_dedup,
    token_counts,
)
from lanemeter.llm.tokens import get_tokenizer_path
from tests.llm.support import generate_text
from tests.support import make_df, collect_sorted_rows

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """
    _block band block content digest document end first_id found host ids kept kind length line
    lines node order piece row score sequence_id shard size slot spans start tree words""".split()


def edited_trees(spark, docs, data_dir):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    edits_df = spark.sql(
        "SELECT 1 AS doc_id, 1 AS edit_no, 0 AS start, 9 AS end, 'x' AS replacement"
    )
    return token_counts.apply_edits(
        token_counts.build_trees(docs, tokenizer_path), edits_df, tokenizer_path
    )


def leaks(spark, docs, data_dir):
    benchmark_df = make_df(
        spark, corpus.SCHEMAS["benchmark"], [(1, generate_text(1, 20))]
    )
    return decontamination.find_leaks(docs, benchmark_df)


def wrap_document_operator(operator):
    return lambda spark, docs, data_dir: operator(docs)


STEPS = {
    "assign_shards": wrap_document_operator(sharding.assign_shards),
    "judge_documents": wrap_document_operator(line_frequency.judge_documents),
    "near_duplicate_groups": wrap_document_operator(jaccard_join.near_duplicate_groups),
    "find_leaks": leaks,
    "apply_edits": edited_trees,
    "remove_repeats": wrap_document_operator(suffix_dedup.remove_repeats),
    "scan_licenses": wrap_document_operator(licenses.scan_licenses),
    "find_personal_data": wrap_document_operator(personal_data.find_personal_data),
    **dict(corpus_pipeline.STAGES),
}
# The email address is synthetic test data.
BASELINE_ROWS = [
    (1, f"{generate_text(1, 40)} me@example.com", "en", "a", 1),
    (2, generate_text(2, 40), None, None, None),
    (3, generate_text(2, 40), "en", "b", 3),
    (4, None, "en", "a", None),
    (5, "", "en", "a", 0),
]
DUPLICATE_AND_NULL_ID_ROWS = [
    BASELINE_ROWS[0],
    BASELINE_ROWS[3],
    (2, None, "fr", "a", 0),
    (3, "😀", "fr", "a", 1),
    (None, generate_text(2, 40), "en", "a", 2),
]


@pytest.mark.parametrize("name", STEPS)
def test_handles_duplicate_and_null_ids_extra_columns_and_empty_input(
    spark, sample_dir, name
):
    schema = corpus.SCHEMAS["documents"]
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "odd.name"], create_map(lit(1), lit(2))
    )
    input_dfs = [
        make_df(spark, schema, BASELINE_ROWS),
        make_df(spark, schema, DUPLICATE_AND_NULL_ID_ROWS + BASELINE_ROWS).withColumns(
            extra_columns
        ),
        make_df(spark, schema, []),
    ]
    with ThreadPoolExecutor() as pool:
        baseline, dirty, empty = pool.map(
            lambda df: STEPS[name](spark, df, sample_dir).toArrow(), input_dfs
        )
    assert baseline.num_rows > 0
    assert collect_sorted_rows(dirty, *baseline.column_names) == collect_sorted_rows(
        baseline
    )
    assert (empty.num_rows, empty.column_names) == (0, baseline.column_names)
    if "lang" in baseline.column_names:
        assert dirty.column_names == input_dfs[1].columns
