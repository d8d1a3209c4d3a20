"""Helpers for building small tables and for comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanemeter import files
from lanemeter.sources.tables import SCHEMAS, table_path


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts; dicts may omit columns.

    `schema` is a DDL string or the name of a known table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path: Path, schema: str, rows: Iterable[tuple | Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = _as_arrow(result)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_row_sort_key)


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            if Path(path).exists():
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        return pa.table(conn.sql(statement))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert_close(collect_sorted_rows(actual_table), collect_sorted_rows(expected_table))


def assert_close(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
        return a == b

    for row, expected_row in zip(actual, expected):
        assert all(map(values_match, row, expected_row)), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class Interrupted(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def dying_after_write(folder_ending: str) -> Iterator[None]:
    """Within the block, raise `Interrupted` after publishing a folder ending in `folder_ending`."""
    original_publishing = files.publishing

    @contextmanager
    def publish_then_fail(spark: SparkSession, folder: str) -> Iterator[str]:
        with original_publishing(spark, folder) as staging_dir:
            yield staging_dir
        if folder.endswith(folder_ending):
            raise Interrupted(folder)

    with mock.patch.object(files, "publishing", publish_then_fail):
        yield


def read_output_lines(output_dir: Path, pattern: str = "*.txt") -> list[str]:
    """Read lines from all matching files under `output_dir`, skipping staging files."""
    paths = (
        path
        for path in sorted(output_dir.rglob(pattern))
        if "_staging" not in str(path)
    )
    return [
        line for path in paths for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(v is None, float(f"{v:.9e}") if isinstance(v, float) else v) for v in row]
