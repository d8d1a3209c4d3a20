"""Idempotent Parquet writes that can be retried after a failure without creating duplicates.

Every write is committed atomically to a numbered directory, `part=N`. Writing an existing part
is a no-op, so a streaming job that uses batch ids as part numbers stores each batch exactly once.
Concurrent writers to the same path are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from lanemeter import files
from lanemeter.conflicts import raise_on_conflicts
from lanemeter.operators.frames import empty_dataframe
from lanemeter.operators.joins import semi_join_with_pushdown
from lanemeter.session import checkpointed, staged


class PartStore:
    """A directory of numbered, write-once parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def numbers(self) -> list[int]:
        """Return the existing part numbers in ascending order."""
        part_paths = files.matches(self.spark, self.folder("*"))
        return sorted(int(path.rpartition("=")[2]) for path in part_paths)

    def folder(self, part: int | str) -> str:
        """Return the part's directory path."""
        return f"{self.path}/part={part}"

    def has(self, part: int) -> bool:
        """Return whether the part exists."""
        return bool(files.matches(self.spark, self.folder(part)))

    def write(self, part: int | None, write_fn: Callable[[str], None]) -> int:
        """Write a part (default: the next) with `write_fn` unless it exists. Return its number."""
        if part is None:
            part = max(self.numbers(), default=-1) + 1
        if not self.has(part):
            with files.publishing(self.spark, self.folder(part)) as staging_path:
                write_fn(staging_path)
        return part


class Table(PartStore):
    """An append-only table of numbered parts, readable by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = list(partition_by)

    @classmethod
    def like(
        cls, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> "Table":
        """Return the table at `path`, using the schema of `df`."""
        return cls(df.sparkSession, path, df.schema, partition_by)

    def append(self, df: DataFrame, part: int | None = None) -> DataFrame:
        """Write `df` as a part and return that part read back from storage."""
        writer = df.to(self.schema).write.partitionBy(self.partition_by)
        return self.read([self.write(part, writer.parquet)])

    def append_new(
        self, df: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> DataFrame:
        """Append the rows whose key is not in the table yet, and return the whole table.

        `scope` must be cheap to read and contain every value of `df` for a subset of the key
        columns. It limits the lookup to matching rows, so load cost does not grow with the table.

        Raises:
            ConflictError: If a key already exists with different values.
        """
        if self.numbers():
            df, existing = df.to(self.schema), self.read()
            if scope is not None:
                existing = semi_join_with_pushdown(
                    existing, checkpointed(scope.distinct())
                )
            row_hash = xxhash64(*self.schema.names)
            stored_hash = col("_stored_values")
            hashes_by_key = existing.select(*keys, row_hash.alias("_stored_values"))
            joined = df.join(hashes_by_key, list(keys), "left")
            df = staged(joined.filter(~row_hash.eqNullSafe(stored_hash)))
            conflicts = df.filter(stored_hash.isNotNull()).select(*keys)
            raise_on_conflicts(
                conflicts, f"The input has changed since it was loaded into {self.path}"
            )
        self.append(df)
        return self.read()

    def read(
        self, parts: Sequence[int] | None = None, with_part: bool = False
    ) -> DataFrame:
        """Read the given parts, or all parts by default. `with_part` adds the `part` column."""
        schema = StructType([*self.schema, StructField("part", LongType())])
        paths = [
            self.folder(part) for part in (self.numbers() if parts is None else parts)
        ]
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        else:
            df = empty_dataframe(self.spark, schema)
        return df.select(*(schema if with_part else self.schema).names)

    def latest(self) -> DataFrame:
        """Read the latest part, for tables where every run writes a full snapshot."""
        return self.read(self.numbers()[-1:])
