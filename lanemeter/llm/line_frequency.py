"""Quality filters: remove lines repeated across a host's documents, and drop low-quality documents.

Boilerplate such as menus, footers and cookie notices is detected by per-host document frequency.
Only line hashes are shuffled, after map-side partial aggregation, so neither a large host nor a
very common line causes task skew. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lanemeter.llm import corpus
from lanemeter.llm.corpus import let
from lanemeter.operators.frames import evaluate_once
from lanemeter.operators.joins import broadcast_if_small, join_totals
from lanemeter.session import staged

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and documents left too short by their removal.

    A line is removed if it appears in more than `documents` documents of its host, and in more
    than `host_share` of them. A document that loses lines is depleted if it retains fewer than
    `kept_letters` letters, or less than `kept_share` of its original letters.
    """

    documents: int = 10
    host_share: float = 0.005
    kept_letters: int = 30
    kept_share: float = 0.3


def judge_documents(
    documents: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return one row per document with its text statistics, boilerplate lines and quality flags.

    `base_failed` flags a text with fewer than ten words, or with over 20% of its words in repeated
    n-grams. `removed_lines` holds the zero-based boilerplate line indices. `depleted` is true if
    too little text remains without them, and `kept` is true if neither flag is set.

    Lines are normalized to lowercase letters for comparison; lines without letters are never
    removed. Identical texts count as one document, so duplicates do not turn the original into
    boilerplate. Documents with a null host are grouped as one host. A null or empty text has zero
    counts and fails. A count equal to a threshold passes. The package's conventions for ids and
    extra columns apply, and empty input returns no rows.
    """
    texts = _select_texts_with_host(documents, host)
    stats = text_statistics(texts).join(
        _summarize_removed_lines(texts, limits), "doc_id", "left"
    )
    depleted = coalesce("depleted", lit(False))
    return stats.select(
        *stats.drop("removed_lines", "depleted").columns,
        (~col("base_failed") & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
    )


def filter_documents(
    documents: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return the documents that pass `judge_documents`, with boilerplate lines removed."""
    results = judge_documents(documents, host, limits).select(
        "doc_id", "kept", "removed_lines"
    )
    accepted = corpus.join_findings(documents, staged(results)).filter("found.kept")

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(lines) - 1), "found.removed_lines"
        )
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    return corpus.replace_text(
        accepted, let(split("document.text", "\n"), remove_boilerplate)
    )


def text_statistics(texts: DataFrame) -> DataFrame:
    """Count the words, symbols and repetitions of each non-null `text`, and set `base_failed`."""
    tokenized = evaluate_once(
        texts.select("doc_id", "text"),
        words=regexp_extract_all("text", lit(WORD), 0),
        lines=F.filter(
            split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(col("words")),
    }
    stats = tokenized.select(
        "doc_id", *(c.cast("bigint").alias(name) for name, c in counts.items())
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return stats.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )


def line_frequency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its text statistics and per-host line frequencies."""
    return judge_documents(corpus.read_corpus(spark, data_dir))


def _select_texts_with_host(documents: DataFrame, host: str) -> DataFrame:
    return corpus.deduplicate_by_id(documents).select(
        "doc_id", xxhash64(host).alias("host"), corpus.text_or_empty().alias("text")
    )


def _summarize_removed_lines(
    texts: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Compute `removed_lines` and `depleted` for documents that contain boilerplate."""
    lines = staged(_hash_lines(texts))
    frequent_lines = broadcast_if_small(
        corpus.materialize(_find_frequent_lines(lines, limits))
    )
    removals = (
        lines.join(frequent_lines, "line", "left_semi")
        .groupBy("doc_id", "all_letters")
        .agg(
            sort_array(collect_list("line_no")).alias("removed_lines"),
            F.sum("letters").alias("lost"),
        )
    )
    remaining = col("all_letters") - col("lost")
    depleted = (remaining < limits.kept_letters) | (
        remaining < limits.kept_share * col("all_letters")
    )
    return removals.select("doc_id", "removed_lines", depleted.alias("depleted"))


def _hash_lines(texts: DataFrame) -> DataFrame:
    letters_only = regexp_replace(lower("text"), r"[^\n\p{L}\p{M}]+", "")
    with_lines = evaluate_once(
        texts, content=xxhash64("text"), lines=split(letters_only, "\n")
    )
    with_counts = evaluate_once(with_lines, all_letters=length(concat_ws("", "lines")))
    doc_columns = ["doc_id", "host", "content", "all_letters"]
    lines = with_counts.select(
        *doc_columns, posexplode("lines").alias("line_no", "normal")
    )
    return lines.filter(col("normal") != "").select(
        *doc_columns,
        "line_no",
        xxhash64("host", "normal").alias("line"),
        length("normal").alias("letters"),
    )


def _find_frequent_lines(lines: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    host_counts = lines.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    repeated_lines = (
        lines.groupBy("host", "line")
        .agg(count_distinct("content").alias("documents"))
        .filter(col("documents") > limits.documents)
    )
    return (
        join_totals(repeated_lines, host_counts, ["host"])
        .filter(col("documents") > limits.host_share * col("host_documents"))
        .select("line")
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated n-grams in O(n log n), sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda h, i: struct(h.alias("window"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sort_array(indexed), find_duplicate_starts), count_covered_words),
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    ngrams = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    return coalesce(
        when(size(words) > WINDOW_WORDS, let(ngrams, count_repeats)), lit(0)
    )
