"""Append-only CSV reports. Each run's report is written once and is immutable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, translate, xxhash64, zeroifnull

from lanemeter.conflicts import raise_on_conflicts
from lanemeter.functions.numbers import exact_sum, format_two_decimals
from lanemeter.parsing.report_rows import SECONDS, Layout
from lanemeter.session import checkpointed
from lanemeter.sinks.tables import PartStore

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}


class CsvReport:
    """A directory of CSV files that share a report layout, each with a header row."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self._parts = PartStore(spark, path)
        self._layout = layout

    def read(self) -> DataFrame | None:
        """Read all rows using the layout's schema, or return None if nothing has been written."""
        if not self._parts.numbers():
            return None
        reader = self._parts.spark.read.schema(self._layout.schema).options(
            **_CSV_OPTIONS
        )
        return reader.csv(self._parts.path).drop("part")

    def next_report_id(self) -> int:
        """Return the highest report id plus one, or 0 if there are no reports."""
        df = self.read()
        return (
            0 if df is None else df.agg(zeroifnull(F.max("report_no") + 1)).first()[0]
        )

    def append(self, report: DataFrame, row_order: Sequence[str]) -> None:
        """Append the runs that have no report yet, using `run_id` as the report id."""
        new_rows = self.unreported(report)
        if self._parts.numbers() and new_rows.isEmpty():
            return
        formatted = self._printed(new_rows.orderBy("report_no", *row_order))
        self._parts.write(None, formatted.write.options(**_CSV_OPTIONS).csv)

    def unreported(self, report: DataFrame) -> DataFrame:
        """Return the rows of runs that have no report yet.

        Raises:
            ConflictError: If a report with the same id but different rows already exists.
        """
        incoming = report.withColumnRenamed("run_id", "report_no")
        existing = self.read()
        if existing is None:
            return incoming
        matched = checkpointed(
            self._digests(incoming, "new").join(
                self._digests(existing, "old"), "report_no"
            )
        )
        conflicts = matched.filter("new != old").select(
            col("report_no").alias("run_id")
        )
        raise_on_conflicts(
            conflicts,
            f"{self._parts.path} already has different reports for these runs",
        )
        return incoming.join(matched, "report_no", "left_anti")

    def _printed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                (
                    format_two_decimals(f.name) if f.type == SECONDS else col(f.name)
                ).alias(f.heading)
                for f in self._layout.fields
            )
        )

    def _digests(self, df: DataFrame, output_col: str) -> DataFrame:
        """Compute a checksum of each report's rows.

        Nulls are treated as empty strings and line endings are ignored, because a CSV round trip
        does not preserve those differences.
        """
        formatted = self._printed(df).toDF(
            *(field.name for field in self._layout.fields)
        )
        fields = (
            translate(concat_ws("", column), "\r\n", "") for column in formatted.columns
        )
        return formatted.groupBy("report_no").agg(
            exact_sum(xxhash64(*fields)).alias(output_col)
        )
