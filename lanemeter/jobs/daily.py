"""Daily per-topic latency summary, updated incrementally from log files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, xxhash64

from lanemeter.conflicts import raise_on_conflicts
from lanemeter.functions.latency import (
    LATENCY_STATS_SCHEMA,
    mean_ms,
    latency_merge_aggregates,
    latency_aggregates,
)
from lanemeter.functions.numbers import DAY_MS, floor_to_multiple
from lanemeter.operators.joins import broadcast_if_small
from lanemeter.parsing import consumer_log
from lanemeter.session import checkpointed
from lanemeter.sinks.tables import Table
from lanemeter.sinks.upserts import UpsertTable
from lanemeter.sources.logs import read_log

_FILE_KEY = ["run_id", "log_file"]
_DAY_KEY = ["day_start_ms", "topic"]
_SUMMARY_SCHEMA = (
    f"day_start_ms BIGINT, topic STRING, min_ms BIGINT, {LATENCY_STATS_SCHEMA}"
)
_LEDGER_SCHEMA = f"run_id BIGINT, log_file STRING, last_line BIGINT, digest BIGINT, {_SUMMARY_SCHEMA}"


class DailyLatencyStore:
    """Persisted daily summary, with a ledger that tracks each file's contribution.

    Each batch is appended to the ledger atomically, then merged into the summary under the same
    batch ID. Lines in the ledger are never counted twice, and a load interrupted between the
    two steps is completed by the next load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = Table(spark, f"{path}/files", _LEDGER_SCHEMA)
        self._summary = UpsertTable(
            spark,
            f"{path}/summary",
            _SUMMARY_SCHEMA,
            _DAY_KEY,
            merge=_summary_merge_aggregates(),
        )

    def load(self, lines: DataFrame) -> None:
        """Ingest new files and any lines appended to previously loaded files.

        Raises:
            ConflictError: If a file's previously loaded deliveries have changed.
        """
        deliveries = consumer_log.deliveries(lines)
        self._ledger.append(
            self._new_entries(deliveries)
            if self._ledger.numbers()
            else _entries(deliveries)
        )
        for batch_id in range(
            self._summary.next_batch(), self._ledger.numbers()[-1] + 1
        ):
            self._summary.upsert(
                self._ledger.read([batch_id])
                .groupBy(*_DAY_KEY)
                .agg(*_summary_merge_aggregates()),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the mail count and the min, max and mean latency per day and topic."""
        return self._summary.read().select(
            *_DAY_KEY, "mails", "min_ms", "max_ms", mean_ms()
        )

    def _new_entries(self, deliveries: DataFrame) -> DataFrame:
        file_state = checkpointed(
            self._ledger.read()
            .groupBy(*_FILE_KEY)
            .agg(
                F.max("last_line").alias("known_line"),
                bit_xor("digest").alias("known_digest"),
            )
        )
        is_known = coalesce(col("line_no") <= col("known_line"), lit(False))
        joined = deliveries.join(broadcast_if_small(file_state), _FILE_KEY, "left")
        entries = checkpointed(
            _entries(joined, "known_digest", is_known.alias("is_known"))
        )
        known_by_file = entries.filter("is_known").groupBy(*_FILE_KEY, "known_digest")
        changed_files = known_by_file.agg(bit_xor("digest").alias("digest")).filter(
            "digest != known_digest"
        )
        raise_on_conflicts(
            changed_files.select(*_FILE_KEY),
            "These files were replaced after they had been counted",
        )
        return entries.filter("NOT is_known")


def daily_latency_job(
    spark: SparkSession, log: str, summary: str, run_id: int = 0
) -> DataFrame:
    """Incrementally merge consumer logs into the stored daily summary, and return the summary."""
    store = DailyLatencyStore(spark, summary)
    store.load(read_log(spark, log, run_id, join_parts=False))
    return store.read()


def _entries(deliveries: DataFrame, *extra_keys: Column | str) -> DataFrame:
    day = floor_to_multiple("sent_ms", DAY_MS).alias("day_start_ms")
    return deliveries.groupBy(*_FILE_KEY, day, "topic", *extra_keys).agg(
        F.max("line_no").alias("last_line"),
        bit_xor(xxhash64("line_no", "topic", "created_ms", "sent_ms")).alias("digest"),
        F.min("latency_ms").alias("min_ms"),
        *latency_aggregates(),
    )


def _summary_merge_aggregates() -> list[Column]:
    return [F.min("min_ms").alias("min_ms"), *latency_merge_aggregates()]
