"""Layout detection, row validation and parsing for CSV report files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_csv, lit, when

from lanemeter.operators.frames import evaluate_once

COUNT = "BIGINT"
SECONDS = "DECIMAL(12,2)"
TEXT = "STRING"
UNKNOWN_KIND = "unknown"

# Validation regex for each field type, matching quoted or unquoted values.
_FIELD_PATTERNS = {
    COUNT: r'(?:\d{1,18}|"\d{1,18}")',
    SECONDS: r'(?:-?\d{1,10}(?:\.\d\d?)?|"-?\d{1,10}(?:\.\d\d?)?")',
    TEXT: r'(?:"(?:[^"]++|"")*+"|[^",]*+)',
}


@dataclass(frozen=True)
class Field:
    """A CSV column: its header name in the file, and its name and type in tables."""

    heading: str
    name: str
    type: str


@dataclass(frozen=True)
class Layout:
    """A report schema, identified by its CSV header."""

    kind: str
    fields: tuple[Field, ...]

    @property
    def header(self) -> str:
        return ",".join(field.heading for field in self.fields)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def row_pattern(self) -> str:
        return (
            r"\A"
            + ",".join(_FIELD_PATTERNS[field.type] for field in self.fields)
            + r"\z"
        )


# Current and legacy report layouts. The error count was added to consumer reports later.
OLD_CONSUMER = Layout(
    "consumer",
    (
        Field("report_id", "report_no", COUNT),
        Field("topic", "topic", TEXT),
        Field("consumer", "consumer", TEXT),
        Field("total_mails", "total_mails", COUNT),
        Field("average_execution_time_(s)", "avg_s", SECONDS),
        Field("max_execution_time_(s)", "max_s", SECONDS),
        Field("grand_total_mails", "grand_total_mails", COUNT),
    ),
)
CONSUMER = Layout(
    "consumer", (*OLD_CONSUMER.fields, Field("total_errors", "total_errors", COUNT))
)
SUBJECT = Layout(
    "subject",
    (
        Field("report_id", "report_no", COUNT),
        Field("subject", "subject", TEXT),
        Field("concurrency", "concurrency", TEXT),
        Field("avg_time(sc)", "avg_s", SECONDS),
        Field("max_time(sc)", "max_s", SECONDS),
        Field("total_mails", "total_mails", COUNT),
        Field("total_errors", "total_errors", COUNT),
    ),
)
PRIORITY = Layout(
    "priority",
    (
        Field("report_id", "report_no", COUNT),
        Field("priority", "priority", TEXT),
        Field("avr_execution_time", "avg_s", SECONDS),
        Field("max_execution_time", "max_s", SECONDS),
    ),
)
LAYOUTS = (CONSUMER, OLD_CONSUMER, SUBJECT, PRIORITY)


def detect_layout(header: Column) -> Column:
    """Return the index in `LAYOUTS` that matches a file's header, or null if it is unknown.

    The layout is determined by the header, never by the file name.
    """
    return coalesce(
        *(when(header == layout.header, i) for i, layout in enumerate(LAYOUTS))
    )


def has_layout(*layouts: Layout) -> Column:
    """Return whether a line's file has one of the given layouts."""
    return coalesce(col("layout").isin(*map(LAYOUTS.index, layouts)), lit(False))


def file_kind() -> Column:
    """Return the report kind of a line's file."""
    kinds = (when(has_layout(layout), layout.kind) for layout in LAYOUTS)
    return coalesce(*kinds, lit(UNKNOWN_KIND))


def is_valid_row(layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Return whether a line matches its file's layout, or null for headers and empty lines."""
    line = col("line_text")
    matches = (
        when(has_layout(layout), line.rlike(layout.row_pattern)) for layout in layouts
    )
    return when((col("line_no") > 1) & (line != ""), coalesce(*matches, lit(False)))


def good_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Parse a report kind's valid rows into typed columns, with file, line, test and upload time.

    Each row is parsed with the schema for its file's header. Columns missing from an older layout
    are null.
    """
    layouts = _layouts_for_kind(kind)
    fields = dict.fromkeys(field for layout in layouts for field in layout.fields)
    parsed = {
        f"row{i}": when(
            has_layout(layout), from_csv("line_text", layout.schema, {"escape": '"'})
        )
        for i, layout in enumerate(layouts)
    }

    def coalesce_field(field: Field) -> Column:
        values = [
            col(row)[field.name]
            for row, layout in zip(parsed, layouts)
            if field in layout.fields
        ]
        # The CSV reader converts empty strings to null.
        return coalesce(*values, lit("" if field.type == TEXT else None)).alias(
            field.name
        )

    rows = evaluate_once(
        lines.filter(has_layout(*layouts) & is_valid_row(layouts)), **parsed
    )
    return rows.select(
        "file_id", "line_no", "test_id", "uploaded_at", *map(coalesce_field, fields)
    )


def bad_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Return a report kind's malformed rows, with their file ID and line number."""
    layouts = _layouts_for_kind(kind)
    rejected = lines.filter(has_layout(*layouts) & ~is_valid_row(layouts))
    return rejected.select("file_id", "line_no", "test_id", "line_text")


def _layouts_for_kind(kind: str) -> list[Layout]:
    return [layout for layout in LAYOUTS if layout.kind == kind]
