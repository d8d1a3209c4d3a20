"""Detect licences by the digest of their canonical form.

Documents and known licences are normalized, loosely following the SPDX matching guidelines, and
joined on the SHA-256 of the result. Only exact matches of an entire text count: one changed word,
such as an added "not", makes a different licence. Each paragraph and line is looked up in addition
to the whole document, to detect notices embedded in other text.
"""

from collections.abc import Collection, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    explode,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sha2,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from lanemeter.llm import corpus, license_texts
from lanemeter.llm.corpus import let
from lanemeter.operators.frames import evaluate_once
from lanemeter.operators.joins import broadcast_if_small
from lanemeter.session import staged

# Spelling variants that do not change a licence, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorise": "authorize",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilise": "utilize",
    "whilst": "while",
}
SCOPES = ("document", "paragraph", "line")

_DECORATION = r"[^\n\p{L}\p{N}©(]*+"
_COPYRIGHT_LINE = (
    rf"(?md)^{_DECORATION}(?:copyright:?\h*+(?:©|\(c\)|\d{{4}}|[\[<{{])|©|\(c\)\h*+\d{{4}}).*+"
    rf"(?:\n{_DECORATION}all rights reserved{_DECORATION}$)?"
)
# Match "1." at the start of a line or "1)" anywhere, except in references such as "section 7."
_NOT_CITED = r"(?<!(?:article|clause|paragraph|section|version)\s{1,3})"
_LIST_NUMBER = (
    rf"^(?=[^\n\p{{L}}]*?\d){_NOT_CITED}[^\n\p{{L}}\p{{N}}]*+\d\d?\.\h"
    rf"|(?=\d\d?\))(?<![\p{{L}}\p{{N}}.-]){_NOT_CITED}\d+"
)


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return each document's canonical `digest`, matched `licenses` and widest matching `scope`.

    `catalogue` has `license_id` and `text`, for example from the SPDX list, and defaults to the
    licences in `license_texts`. Matching ignores case, punctuation, whitespace, comment markers,
    list numbers, copyright lines and `EQUIVALENT_SPELLINGS`. Licences with the same canonical text
    are all reported, deduplicated and sorted. If the whole document matches a licence, any sample
    notices inside it are not reported. Catalogue rows with a null or no words are ignored.

    A null or empty text has the digest of the empty string, no licences and a null scope. The
    package's conventions for ids and extra columns apply, and empty input returns no rows.
    """
    known_digests = (
        _build_default_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue_digests(catalogue)
    )
    joined = _digests(corpus.select_texts(documents)).join(
        broadcast_if_small(staged(known_digests.distinct())), "digest", "left"
    )
    is_doc_scope = col("scope") == 0
    is_match = col("license_id").isNotNull()
    widest_scope = F.min(when(is_match, col("scope")))
    doc_scope_licenses = when(
        widest_scope == 0, collect_set(when(is_doc_scope, col("license_id")))
    )
    return (
        joined.filter(is_doc_scope | is_match)
        .groupBy("doc_id")
        .agg(
            F.max(when(is_doc_scope, col("digest"))).alias("digest"),
            sort_array(doc_scope_licenses.otherwise(collect_set("license_id"))).alias(
                "licenses"
            ),
            get(lit(list(SCOPES)), widest_scope).alias("scope"),
        )
    )


def catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Return each row's `license_id` and canonical `digest`, skipping null ids and empty texts."""
    entries = catalogue.select(
        "license_id",
        _join_lines(_canonical_lines(corpus.text_or_empty())).alias("canonical"),
    )
    return entries.filter("license_id IS NOT NULL AND canonical != ''").select(
        "license_id", sha2("canonical", 256).alias("digest")
    )


def license_digests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that match each document as a whole or one of its paragraphs or lines."""
    return scan_licenses(corpus.read_corpus(spark, data_dir))


def _build_default_catalogue(spark: SparkSession) -> DataFrame:
    def to_dataframe(pairs: Iterable[tuple[str, str]], value_col: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table([*map(list, zip(*pairs))], ["license_id", value_col])
        )

    text_digests = catalogue_digests(to_dataframe(license_texts.known_texts(), "text"))
    return text_digests.union(to_dataframe(license_texts.DIGESTS, "digest"))


def _digests(texts: DataFrame) -> DataFrame:
    """Compute the `digest` of each text, paragraph and line; `scope` is an index into `SCOPES`."""
    lines = col("lines")
    paragraphs, single_lines = (
        array_remove(split(lines, sep), "") for sep in ("\n\n+", "\n")
    )
    units = array(array(lines), paragraphs, array_distinct(single_lines))
    return (
        evaluate_once(texts, lines=_canonical_lines(col("text")))
        .select("doc_id", posexplode(units).alias("scope", "units"))
        .select("doc_id", "scope", explode("units").alias("unit"))
        .select("doc_id", "scope", sha2(_join_lines(col("unit")), 256).alias("digest"))
    )


def _canonical_lines(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, preserving line breaks.

    Copyright lines, list numbers and punctuation are removed, and spelling variants are replaced.
    """
    lowercased = regexp_replace(lower(text), "&", " and ")
    stripped = regexp_replace(lowercased, f"{_COPYRIGHT_LINE}|{_LIST_NUMBER}", "")
    normalized = regexp_replace(stripped, r"(?! [a-z])[^\n\p{L}\p{N}]+", " ")
    lines = transform(split(normalized, "\n"), lambda line: trim(line))
    return let(array_join(lines, "\n"), _normalize_spelling)


def _normalize_spelling(words: Column) -> Column:
    """Replace spelling variants with their canonical form.

    Few texts contain a variant, so a single regex pre-check lets most skip the per-variant passes.
    """
    replaced = words
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        replaced = regexp_replace(replaced, variant.replace(" ", r"\s+"), canonical)
    return when(
        words.rlike(_build_alternation_pattern(EQUIVALENT_SPELLINGS)), replaced
    ).otherwise(words)


def _build_alternation_pattern(words: Collection[str]) -> str:
    """Build a regex matching any of `words`; a prefix lookahead rejects most positions early."""
    prefix = "".join(
        f"[{''.join(sorted({word[i] for word in words}))}]" for i in range(3)
    )
    return f"(?={prefix})(?:{'|'.join(words)})".replace(" ", r"\s+")


def _join_lines(lines: Column) -> Column:
    return array_join(array_remove(split(lines, "\n"), ""), " ")
