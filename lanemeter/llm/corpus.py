"""Corpus table schemas and the document input and output helpers shared by all operators."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    transform,
)

from lanemeter.operators.joins import broadcast_if_small
from lanemeter.session import configured, staged
from lanemeter.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ID and keep the row whose text sorts first for each ID.

    The duplicate check reads only the IDs, so full rows are never shuffled if the IDs are unique.
    """
    valid_rows = df.filter(col(key).isNotNull())
    if valid_rows.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return valid_rows
    row_struct = struct("*")
    sort_key = struct(col("text").isNull(), "text", to_json(row_struct))
    candidates = valid_rows.select(
        key, row_struct.alias("row"), sort_key.alias("order")
    )
    return (
        candidates.groupBy(key).agg(min_by("row", "order").alias("row")).select("row.*")
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for each unique document; the text is non-null, valid UTF-8."""
    return deduplicate_by_id(documents.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text with invalid UTF-8 sequences replaced, or an empty string for null."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `doc_id` is not in `exclusions`."""
    excluded_ids = broadcast_if_small(staged(exclusions.select("doc_id")))
    unique_docs = deduplicate_by_id(documents)
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join documents to `findings` on `doc_id`, as the structs `document` and `found`.

    `found` is null for unmatched documents. Nesting prevents collisions between the caller's
    column names and the operator's.
    """
    nested_docs = deduplicate_by_id(documents).select(
        "doc_id", struct("*").alias("document")
    )
    return nested_docs.join(
        findings.select("doc_id", struct("*").alias("found")), "doc_id", "left"
    )


def replace_text(joined: DataFrame, new_text: Column) -> DataFrame:
    """Return the documents from `join_findings` with new text, updating `n_chars` if present."""
    column_names = joined.schema["document"].dataType.names
    replacements = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return joined.select("document", new_text.alias("text")).select(
        *(
            replacements.get(name.lower(), col("document")[name]).alias(name)
            for name in column_names
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def materialize(df: DataFrame) -> DataFrame:
    """Stage the result of a large shuffle and let Spark delete the shuffle files immediately."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(df.sparkSession, cleanup_conf):
        return staged(df)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class definition, which `pickle` omits."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


@dataclass
class _PickledPayload:
    data: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)
