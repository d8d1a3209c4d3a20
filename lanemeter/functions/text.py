"""Text helpers shared by the parsers and the log writers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    instr,
    lit,
    nullif,
    regexp_extract,
    replace,
    substr,
    substring_index,
)

# The characters with the Unicode White_Space property, and the same set as a regex class.
WHITE_SPACE = "".join(
    chr(code)
    for code in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680)
    + (*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)
SPACE = r"\p{IsWhite_Space}"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first regex match; null if nothing matches or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def piece(text: Column | str, delimiter: str, position: int) -> Column:
    """Extract a field from a delimited string: 1 is the first, -1 the last. The field must exist.

    Unlike `split`, this operates directly on the bytes and does not allocate the other fields.
    """
    substring = substring_index(text, delimiter, position)
    if abs(position) == 1:
        return substring
    return substring_index(substring, delimiter, -1 if position > 0 else 1)


def drop_leading_chars(text: Column | str, num_chars: Column | int) -> Column:
    """Remove the first `num_chars` characters."""
    return substr(text, lit(num_chars + 1))


def extract_field_value(field: Column) -> Column:
    """Extract the trimmed value from a `Label: value` field."""
    return trimmed(drop_leading_chars(field, instr(field, ":")))


def replace_line_breaks(text: Column) -> Column:
    """Replace each CR and LF with a space so that the text stays on one log line."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def fill(template: str, *values: Column | str) -> Column:
    """Substitute columns into a template's `{}` placeholders, rendering nulls as `null`."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        column = col(value) if isinstance(value, str) else value
        parts += [coalesce(column.cast("string"), lit("null")), lit(literal)]
    return concat(*parts)
