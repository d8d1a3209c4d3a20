"""Parse and strictly validate the JSON payloads of topic records.

Payloads are parsed as variants because, unlike `from_json`, this preserves each member's type and
rejects duplicate keys. Most payloads are in the producers' canonical format and take a fast path:
one regex validates them, and only the values that a job uses are extracted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get_json_object,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    unix_millis,
    when,
    xxhash64,
)

from lanemeter.functions.lanes import topic_lane
from lanemeter.functions.text import piece
from lanemeter.operators.frames import evaluate_once

# Required string members of a payload, mapped to their output column names.
TEXT_MEMBERS = {"to": "recipient", "subject": "subject", "body": "body"}
TIME_MEMBER = "createdAt"
_TIME_LIMIT = 10**18

# Control characters listed individually compile to a lookup table; a range is much slower.
_UNESCAPED = r'[^"\\{}]*+'.format("".join(rf"\x{code:02x}" for code in range(0x20)))
_JSON_STRING_PATTERN = rf'{_UNESCAPED}(?:\\["\\/bfnrt]{_UNESCAPED})*+'
_FAST_PATH_PATTERN = (
    rf'\A\{{ ?"to": ?"{_UNESCAPED}", ?"subject": ?"{_JSON_STRING_PATTERN}", ?"body": ?"{_JSON_STRING_PATTERN}", ?'
    r'"createdAt": ?[1-9][0-9]{0,17} ?\}\z'
)
_QUOTES_PER_MEMBER = 4


def decode_payloads(records: DataFrame) -> DataFrame:
    """Add `lane` and the decoded payload fields to each topic record.

    `reason` holds the first validation error, or null for a valid mail. `recipient`, `subject`,
    `body`, `created_ms` and `time_defaulted` are meaningful only for valid mails.
    A missing creation time defaults to the publish time.
    """
    is_fast_path = col("_usual")
    time_defaulted = ~is_fast_path & col("_time_type").isNull()
    created_ms = (
        when(is_fast_path, piece(piece("payload", ":", -1), "}", 1).try_cast("bigint"))
        .when(time_defaulted, unix_millis("published_at"))
        .otherwise(_parse_created_time())
    )
    text_cols = (
        when(is_fast_path, _extract_text_fast_path(member))
        .otherwise(_get_member(member, "string"))
        .alias(column)
        for member, column in TEXT_MEMBERS.items()
    )

    decoded = evaluate_once(records, _usual=col("payload").rlike(_FAST_PATH_PATTERN))
    # Spark estimates a variant at 2 KB. Adding it in a generator and dropping it in a projection
    # would shrink the mails' size estimate twentyfold and cause large tables to be broadcast.
    decoded = decoded.withColumn("_json", when(~is_fast_path, _parse_with_sentinel()))
    decoded = evaluate_once(decoded, _time_type=_member_type(TIME_MEMBER))
    decoded = evaluate_once(
        decoded, reason=when(is_fast_path, None).otherwise(_first_validation_error())
    )
    return decoded.select(
        *records.columns,
        topic_lane("topic").alias("lane"),
        "reason",
        *text_cols,
        created_ms.alias("created_ms"),
        time_defaulted.alias("time_defaulted"),
    )


def is_valid() -> Column:
    """Return whether a row from `decode_payloads` passed validation and can be sent."""
    return col("reason").isNull()


def _extract_text_fast_path(member: str) -> Column:
    """Extract a string member from a canonical payload, where the recipient has no escapes."""
    position = list(TEXT_MEMBERS).index(member) + 1
    raw_value = piece("payload", '"', position * _QUOTES_PER_MEMBER)
    if member == "to":
        return raw_value
    unescaped = get_json_object("payload", f"$.{member}")
    return when(col("payload").contains("\\"), unescaped).otherwise(raw_value)


def _parse_with_sentinel() -> Column:
    """Parse the payload inside a JSON array, followed by its hash as a sentinel.

    The parser ignores trailing content after the first value. The sentinel detects this: it is the
    second array element only if the payload has no trailing content.
    """
    sentinel = xxhash64("payload").cast("string")
    return try_parse_json(concat(lit("["), "payload", lit(","), sentinel, lit("]")))


def _first_validation_error() -> Column:
    has_sentinel = try_variant_get("_json", "$[1]", "bigint").eqNullSafe(
        xxhash64("payload")
    )
    is_single_object = has_sentinel & col("payload").rlike(r"\A[ \t\r\n]*\{")
    error = (
        when(col("payload").isNull(), "no_payload")
        .when(~is_single_object, "bad_json")
        .when(
            col("_time_type").isNotNull() & _parse_created_time().isNull(),
            "bad_created_at",
        )
    )
    for member in TEXT_MEMBERS:
        error = error.when(~_member_type(member).eqNullSafe("STRING"), f"bad_{member}")
    return error


def _get_member(name: str, data_type: str) -> Column:
    return try_variant_get("_json", f"$[0].{name}", data_type)


def _member_type(name: str) -> Column:
    """Return a member's type (e.g. STRING, or VOID for a JSON null), or null if it is absent."""
    return schema_of_variant(_get_member(name, "variant"))


def _parse_created_time() -> Column:
    """Return the creation time truncated to an integer; null unless a number or integer string."""
    time_type = col("_time_type")
    is_number = time_type.isin("BIGINT", "DOUBLE") | time_type.startswith("DECIMAL")
    is_int_str = (time_type == "STRING") & _get_member(TIME_MEMBER, "string").rlike(
        r"\A-?\d+\z"
    )
    time = _get_member(TIME_MEMBER, "bigint")
    return when(
        (is_number | is_int_str) & time.between(1 - _TIME_LIMIT, _TIME_LIMIT - 1), time
    )
