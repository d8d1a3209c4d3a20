"""Detect and mask personal data (PII) using known formats and bootstrapped context patterns.

Validated email addresses, IP addresses, card numbers and phone numbers are the seeds. The words
around them become context patterns, such as `call me _`. Patterns and candidate identifiers form a
bipartite graph in which each side iteratively scores the other, and high-confidence patterns
discover identifiers in unknown formats. Uses only built-in Spark functions, and shuffles only the
matches and their contexts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode_outer,
    forall,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from lanemeter.llm import corpus
from lanemeter.llm.corpus import let
from lanemeter.operators.joins import join_totals
from lanemeter.session import checkpointed, staged

# Regexes for known formats. The lookbehinds and possessive quantifiers do not affect the matches.
# They keep Java's regex engine linear and avoid stack overflows on very long alphanumeric runs.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED = "identifier"
KINDS = (*FORMATS, DISCOVERED)

# Candidate identifiers: short groups of digits, or a token containing a digit, `@` or `_`.
_CANDIDATE = (
    r"(?<![\p{L}0-9._%@/+-])(?:"
    r"[+(]?[0-9]{1,4}+(?:(?:\)?[\x20-]|\x20?\()[0-9]{1,4}+(?![\p{L}0-9]|\.[0-9]))++"
    r"|(?=[\p{L}.%/+-]*+[0-9@_])[@+]?[\p{L}0-9]++(?:[._%@/+-]++[\p{L}0-9]++)*+)"
)
# False positives to exclude: short strings, dates, year ranges, amounts and version numbers.
_NON_IDENTIFIER_PATTERN = (
    r"^(?:.{0,5}|\d{4}([-/.])\d\d?\1\d\d?|\d\d?([-/.])\d\d?\2\d{2,4}|[12]\d{3}[-/][12]\d{3}"
    r"|\+?\d+\.\d+|v?\d{1,2}\.\d+\.\d+)$"
)
_CONTEXT_CHARS = 80
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how conservatively the seed set is expanded.

    A pattern's confidence is the total confidence of the distinct strings it matches, divided by
    their count plus the smoothing term `doubt`. It is accepted if it reaches `min_confidence` and
    at least `min_support` of those strings are known. A new string inherits the confidence of its
    best accepted pattern, so confidence decays with distance from the seeds.
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.75
    doubt: float = 1.0


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per document with its `spans`: kind, start and exclusive end, in code points.

    Each known format yields leftmost, non-overlapping matches; matches that fail validation are
    dropped. Discovered spans have the kind `identifier` and never overlap another span. Spans are
    ordered by kind as in `KINDS`, then by start. `seeds` may supply additional known identifiers
    in a `value` column. A string that looks like a card number or IP address but fails validation
    is a negative example for its patterns and is never discovered.

    Each distinct string counts once per pattern, and the confidence threshold is inclusive. A null
    or empty text has no spans. The package's conventions for ids and extra columns apply, and
    empty input returns no rows.
    """
    texts = corpus.select_texts(documents)
    span = struct("kind", "start", "end")
    ranked_span = struct(
        array_position(lit(list(KINDS)), col("kind")), span.alias("span")
    )
    spans_by_doc = (
        _find_spans(texts, seeds, bootstrap)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(ranked_span))["span"].alias("spans"))
    )
    all_documents = texts.select("doc_id").join(spans_by_doc, "doc_id", "left")
    return all_documents.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )


def mask_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a tag such as `[EMAIL]`.

    Overlapping spans are merged under the first one's tag. Null texts and texts without spans are
    unchanged.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_spans(corpus.select_texts(documents), seeds, bootstrap)
    gaps = spans.withColumn(
        "gap_start", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    redaction = when(
        col("gap_start") <= col("start"), struct("gap_start", "start", "kind")
    )
    redactions = gaps.groupBy("doc_id").agg(
        sort_array(collect_list(redaction)).alias("cuts"),
        F.max("end").alias("tail_start"),
    )

    def mask_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return concat_ws("", F.slice(characters, start + 1, end - start))

        def concat_gap_and_tag(redaction: Column) -> Column:
            tag = concat(lit("["), upper(redaction["kind"]), lit("]"))
            return concat(slice_text(redaction["gap_start"], redaction["start"]), tag)

        tail = slice_text(col("found.tail_start"), size(characters))
        return concat_ws("", transform("found.cuts", concat_gap_and_tag), tail)

    characters = split(corpus.text_or_empty("document.text"), "")
    text = when(col("found").isNull(), col("document.text"))
    return corpus.replace_text(
        corpus.join_findings(documents, redactions),
        text.otherwise(let(characters, mask_text)),
    )


def score_graph(
    graph: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Score a pattern-instance graph and return each accepted `instance` with its `confidence`.

    `graph` has one row per `pattern` and `instance`. Its `prior` is 1 for a seed, 0 for a
    negative example and null for an unlabeled string.
    """
    seeds = graph.filter(col("prior") == 1).select(
        "instance", col("prior").alias("confidence")
    )
    accepted = seeds.distinct()
    for _ in range(bootstrap.rounds):
        patterns = (
            join_totals(graph, accepted, ["instance"], "left")
            .groupBy("pattern")
            .agg(
                count("confidence").alias("support"),
                F.round(F.sum("confidence") / (count("*") + bootstrap.doubt), 9).alias(
                    "trust"
                ),
            )
            .filter(col("support") >= bootstrap.min_support)
            .filter(col("trust") >= bootstrap.min_confidence)
        )
        discovered = join_totals(
            graph.filter(col("prior").isNull()), patterns, ["pattern"]
        )
        accepted = checkpointed(
            seeds.unionByName(
                discovered.select("instance", col("trust").alias("confidence"))
            )
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
    return accepted


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data in every document, in both known and discovered formats."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", parts)

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    known_format_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED)
    return find_personal_data(corpus.read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in FORMATS),
        sha2(format_spans(known_format_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED).alias("n_discovered"),
    )


def _find_spans(
    texts: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return one row per span: `doc_id`, `kind`, `start` and `end`."""
    mentions = staged(_extract_mentions(texts))
    candidates = mentions.filter(col("kind") == DISCOVERED)
    graph = candidates.select(
        explode_outer("patterns").alias("pattern"), "instance", "prior"
    )
    if seeds is not None:
        seed_priors = seeds.select(
            _instance_hash(col("value")), lit(1.0).alias("given")
        ).distinct()
        graph = join_totals(graph, seed_priors, ["instance"], "left").select(
            "pattern", "instance", coalesce("given", "prior").alias("prior")
        )
    accepted = score_graph(checkpointed(graph.distinct()), bootstrap)
    discovered = join_totals(
        candidates.filter("NOT covered"), accepted, ["instance"], "left_semi"
    )
    spans = mentions.filter(col("kind") != DISCOVERED).unionByName(discovered)
    return spans.select("doc_id", "kind", "start", "end")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid known-format matches and all candidates, with offsets and context patterns."""
    regexes = FORMATS | {DISCOVERED: _CANDIDATE}
    matches = texts.filter(col("text").rlike("[0-9@_]")).select(
        "doc_id",
        inline(concat(*(_extract_matches(*entry) for entry in regexes.items()))),
    )
    kind, value = col("kind"), col("value")
    running_window = Window.partitionBy("doc_id", "kind").orderBy("match_no")
    with_offsets = matches.repartition("doc_id").withColumn(
        "end", F.sum(col("gap") + length(value)).over(running_window)
    )
    is_valid = when(kind == DISCOVERED, ~value.rlike(_NON_IDENTIFIER_PATTERN))
    for name, validator in _VALIDATORS.items():
        is_valid = is_valid.when(kind == name, validator(value))
    mentions = with_offsets.filter(is_valid).withColumn(
        "start", col("end") - length(value)
    )

    asc_window = Window.partitionBy("doc_id").orderBy("start")
    desc_window = Window.partitionBy("doc_id").orderBy(desc("start"))
    last_end = F.max(when(kind != DISCOVERED, col("end"))).over(asc_window)
    next_start = F.min(when(kind != DISCOVERED, col("start"))).over(desc_window)
    overlaps_known_format = (last_end > col("start")) | (next_start < col("end"))
    return mentions.select(
        "doc_id",
        "kind",
        "start",
        "end",
        coalesce(overlaps_known_format, lit(False)).alias("covered"),
        _instance_hash(value),
        _prior(value).alias("prior"),
        _context_patterns(col("before"), col("after")).alias("patterns"),
    )


def _extract_matches(kind: str, regex: str) -> Column:
    """Extract matches from `text`, each with its preceding gap length and surrounding context."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                lit(kind).alias("kind"),
                i.alias("match_no"),
                value.alias("value"),
                length(gaps[i]).alias("gap"),
                F.right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    values = regexp_extract_all("text", lit(regex), 0)
    return let(split("text", regex), lambda gaps: build_match_structs(values, gaps))


def _context_patterns(before: Column, after: Column) -> Column:
    """Build same-line patterns: one or two words before a match, two after, and one on each side."""

    def tokenize(context: Column, direction: int) -> Column:
        same_line = substring_index(lower(context), "\n", direction)
        return regexp_extract_all(same_line, lit(r"\p{L}+"), 0)

    def build_patterns(left: Column, right: Column) -> Column:
        words = {
            n: try_element_at(left if n < 0 else right, lit(n)) for n in (-2, -1, 1, 2)
        }
        words[0] = lit("_")
        templates = [(-1, 0), (-2, -1, 0), (0, 1, 2), (-1, 0, 1)]
        patterns = (
            concat(*(concat(words[n], lit(" ")) for n in template))
            for template in templates
        )
        return array_compact(array(*map(rtrim, patterns)))

    return let(
        tokenize(before, -1),
        lambda left: let(tokenize(after, 1), lambda right: build_patterns(left, right)),
    )


def _instance_hash(value: Column) -> Column:
    return xxhash64(lower(value)).alias("instance")


def _prior(value: Column) -> Column:
    """Return 1 if the whole value is valid in a known format, 0 if it is invalid, null if unknown."""
    validation_results = (
        when(value.rlike(f"^(?:{FORMATS[kind]})$"), validator(value))
        for kind, validator in _VALIDATORS.items()
    )
    return coalesce(*validation_results).cast("double")


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_digits(value)), ""), compute_luhn_term)
    luhn_sum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_digits(value)).between(16, 19), luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return when(length(_digits(value)).between(8, 15), True)


# Validators return true for a valid match, false for a false positive, and null for other numbers.
_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: lit(True),
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
}
