"""Keyed Parquet tables that support batched upserts and deletes."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from lanemeter import files
from lanemeter.operators.frames import empty_dataframe, union_all
from lanemeter.operators.joins import join_totals, semi_join_with_pushdown
from lanemeter.sinks.tables import Table


class _PartRange(NamedTuple):
    """Consecutive parts of one compaction level, oldest first, and the table that stores them."""

    table: Table
    parts: list[int]


class UpsertTable:
    """A keyed merge-on-read table where a batch's cost scales with the keys it changes.

    Each batch is written as a part under `changes`. To limit the part count, every `fan_in` parts
    are compacted into one under `merged-1`, those into one under `merged-2`, and so on, so a row
    is rewritten only once per level. A compacted part takes the number of its last batch, and the
    parts it supersedes are left to the storage retention policy. Later, smaller parts are written
    under `after/<its number>`, so finding the active parts never lists the superseded ones.

    Without `merge`, a batch's rows for a key replace all earlier rows for that key, and keys must
    not be null. With `merge`, each key's rows are aggregated using those expressions, and a batch
    must have one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Sequence[Column] = (),
        fan_in: int = 16,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{schema}, removed BOOLEAN")
        self._merge = list(merge)
        self._fan_in = fan_in

    def next_batch(self) -> int:
        """Return the latest stored batch number plus one, or 0 if there are no batches."""
        return max(
            (span.parts[-1] + 1 for span in self._live_runs().values()), default=0
        )

    def upsert(
        self, df: DataFrame, batch: int | None = None, remove: DataFrame | None = None
    ) -> DataFrame:
        """Upsert a batch, delete the keys in `remove`, and return the batch's stored rows."""
        changes = df.withColumn("removed", lit(False))
        if remove is not None:
            if self._merge:
                raise ValueError(
                    "Keys cannot be removed from a table that merges its rows."
                )
            tombstones = remove.select(*self.keys, lit(True).alias("removed"))
            changes = union_all([changes, tombstones])
        batch = self.next_batch() if batch is None else batch
        stored = self._level(0, self._live_runs(batch)).append(changes, batch)
        self._merge_full_levels()
        return self._visible(stored)

    def read(
        self, before: float = math.inf, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current rows.

        Args:
            before: Exclude this batch and later ones, so that a replayed batch sees the same
                snapshot as its first attempt.
            matching: A materialized DataFrame with a subset of the key columns. Only matching
                keys are read.
        """
        return self._visible(
            self._combined([*self._live_runs(before).values()], matching)
        )

    def touched_by(self, batch: int, *key_cols: str) -> DataFrame:
        """Return the current rows that match a row of the batch on `key_cols`."""
        prior_spans = self._live_runs(batch)
        if not prior_spans and self.next_batch() == batch + 1:
            return self.read()
        return self.read(
            matching=self._level(0, prior_spans).read([batch]).select(*key_cols)
        )

    def _folder_after(self, part: int) -> str:
        return self._path if part < 0 else f"{self._path}/after/{part}"

    def _level(self, level: int, active: dict[int, _PartRange]) -> Table:
        """Return the table for this level's parts after the `active` parts of higher levels."""
        last_part = max(
            (span.parts[-1] for n, span in active.items() if n > level), default=-1
        )
        name = f"merged-{level}" if level else "changes"
        return Table(
            self._spark, f"{self._folder_after(last_part)}/{name}", self._schema
        )

    def _live_runs(self, before: float = math.inf) -> dict[int, _PartRange]:
        """Return the parts not superseded by compaction, keyed by level, highest first."""
        active, last_part = {}, -1
        while 0 not in active:
            parts_by_level = defaultdict(list)
            pattern = f"{self._folder_after(last_part)}/{{changes,merged-*}}/part=*"
            for path in files.matches(self._spark, pattern):
                *_, level_dir, part_dir = path.split("/")
                if (part := int(part_dir.partition("=")[2])) < before:
                    parts_by_level[int(level_dir.partition("-")[2] or 0)].append(part)
            if not parts_by_level:
                break
            level = max(parts_by_level)
            active[level] = _PartRange(
                self._level(level, active), sorted(parts_by_level[level])
            )
            last_part = active[level].parts[-1]
        return active

    def _merge_full_levels(self) -> None:
        while True:
            active = self._live_runs()
            level = next(
                (n for n, span in active.items() if len(span.parts) >= self._fan_in),
                None,
            )
            if level is None:
                return
            df = self._combined([active[level]])
            if level == max(active):
                df = df.filter(~col("removed"))
            target_table = self._level(level + 1, active)
            target_table.append(
                df.sortWithinPartitions(*self.keys), active[level].parts[-1]
            )

    def _combined(
        self, spans: list[_PartRange], matching: DataFrame | None = None
    ) -> DataFrame:
        """Merge the parts into the resulting rows for each key, including tombstones."""
        if not spans:
            return empty_dataframe(self._spark, self._schema)
        df = union_all(span.table.read(span.parts, with_part=True) for span in spans)
        if matching is not None:
            df = semi_join_with_pushdown(df, matching.distinct())
        oldest, *later_parts = (part for span in spans for part in span.parts)
        if not later_parts:
            return df
        if self._merge:
            return df.groupBy(*self.keys, "removed").agg(*self._merge)
        # The oldest part is usually by far the largest, so avoid shuffling it for a few changes.
        part = col("part")
        latest_by_key = (
            df.filter(part > oldest)
            .groupBy(*self.keys)
            .agg(F.max(part).alias("newest"))
        )
        joined = join_totals(df, latest_by_key, self.keys, "left")
        return joined.filter(part == coalesce("newest", part))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("removed")).select(*self._schema.names).drop("removed")
