"""Incrementally ingest growing log files, so that reports stay current without log rotation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from lanemeter import files
from lanemeter.conflicts import raise_on_conflicts
from lanemeter.functions.latency import (
    LATENCY_STATS_SCHEMA,
    mean_ms,
    latency_merge_aggregates,
    latency_aggregates,
)
from lanemeter.operators.frames import union_all
from lanemeter.parsing import consumer_log, queue_log
from lanemeter.parsing.transports import QUEUE, TOPIC
from lanemeter.session import staged
from lanemeter.sinks.tables import Table
from lanemeter.sinks.upserts import UpsertTable
from lanemeter.sources import tails
from lanemeter.sources.logs import with_file_names, with_line_text
from lanemeter.sources.tables import LOG_LINES_SCHEMA

_PARSERS = {TOPIC: consumer_log.parse, QUEUE: queue_log.parse}

# A tagged line's run can differ from its file's run, so the latter has its own column.
_FILE_KEY = ["file_run", "log_file"]
_LINES_SCHEMA = f"{LOG_LINES_SCHEMA}, file_run BIGINT, uri STRING, start_byte BIGINT, end_byte BIGINT"
_LINE_MARKER_TYPE = "STRUCT<span_start: BIGINT, span_end: BIGINT, digest: BIGINT>"
_POSITIONS_SCHEMA = f"""
    file_run BIGINT, log_file STRING, uri STRING, first_line {_LINE_MARKER_TYPE}, last_line {_LINE_MARKER_TYPE},
    stored_lines BIGINT, error_lines BIGINT, {LATENCY_STATS_SCHEMA}"""


class LogStore:
    """Store the lines ingested from one transport's growing log and each file's read position.

    A load commits its lines atomically, then derives the positions from the committed lines under
    the same batch ID. If it is interrupted between the two steps, the next load completes it.
    """

    def __init__(self, spark: SparkSession, path: str, transport: str = TOPIC):
        if transport not in _PARSERS:
            raise ValueError(f"The transport is {TOPIC} or {QUEUE}, not {transport}.")
        self._spark = spark
        self._parse = _PARSERS[transport]
        self.lines = Table(spark, f"{path}/lines.parquet", _LINES_SCHEMA)
        self._positions = UpsertTable(
            spark,
            f"{path}/positions",
            _POSITIONS_SCHEMA,
            _FILE_KEY,
            _position_merge_aggregates(),
        )

    def load(
        self, log: str, run_id: int = 0, range_bytes: int = tails.RANGE_BYTES
    ) -> None:
        """Ingest the lines completed since the last load, reading `range_bytes` per task.

        Raises:
            FileNotFoundError: If no path matches `log`.
            ConflictError: If a file was truncated, if its first or last stored line is no longer at
                the same offset, or if two files share a name. The other files are ingested first.
        """
        if not files.matches(self._spark, log):
            raise FileNotFoundError(f"There is no log at {log}.")
        self._record_positions()
        listed_files = with_file_names(tails.list_plain_files(self._spark, log), run_id)
        positions = self._positions.read().withColumnRenamed("uri", "known_uri")
        file_state = staged(
            listed_files.withColumnRenamed("run_id", "file_run").join(
                positions, _FILE_KEY, "full"
            )
        )
        conflicts = staged(_find_file_conflicts(file_state))

        valid_files = file_state.join(conflicts, _FILE_KEY, "left_anti").select(
            *_FILE_KEY,
            "uri",
            "size",
            zeroifnull("last_line.span_end").alias("next_byte"),
            zeroifnull("stored_lines").alias("stored_lines"),
        )
        self.lines.append(
            _as_log_lines(tails.read_appended_lines(valid_files, range_bytes))
        )
        self._record_positions()
        raise_on_conflicts(
            conflicts.withColumnRenamed("file_run", "run_id"),
            "These files cannot be followed",
        )

    def read(self) -> DataFrame:
        """Return each file's line count, read position, delivery and error counts, and latency."""
        return self._positions.read().select(
            col("file_run").alias("run_id"),
            "log_file",
            "stored_lines",
            col("last_line.span_end").alias("next_byte"),
            "mails",
            "error_lines",
            mean_ms(),
            "max_ms",
        )

    def _record_positions(self) -> None:
        batch_id = self._positions.next_batch()
        while self.lines.has(batch_id):
            lines = self._parse(self.lines.read([batch_id]))
            position_updates = lines.groupBy(*_FILE_KEY, "uri").agg(
                _boundary_line_marker(F.min, min_by).alias("first_line"),
                _boundary_line_marker(F.max, max_by).alias("last_line"),
                count("*").alias("stored_lines"),
                count_if("is_error").alias("error_lines"),
                *latency_aggregates(),
            )
            self._positions.upsert(position_updates, batch_id)
            batch_id += 1


def growing_log_job(
    spark: SparkSession, log: str, store: str, transport: str = TOPIC, run_id: int = 0
) -> DataFrame:
    """Ingest the lines appended to a log's files and return each file's read progress.

    Each file is read from its saved offset, and an unterminated last line is deferred to a later
    call. Lines are written to `<store>/lines.parquet`, which every report accepts as its log,
    including the live reports and the daily summary. Compressed files do not grow and are skipped.
    Truncated or replaced files are skipped and reported in an error after the others are ingested.
    """
    log_store = LogStore(spark, store, transport)
    log_store.load(log, run_id)
    return log_store.read()


def _find_file_conflicts(file_state: DataFrame) -> DataFrame:
    """Return the files that conflict with their stored state, with the reason in `problem`."""
    size = col("size")
    next_byte = col("last_line.span_end")
    # Spark omits empty files from listings, so a missing file may be truncated to zero bytes.
    empty_files = file_state.filter(size.isNull()).filter(
        tails.file_size("known_uri") == 0
    )
    conflicts_by_reason = {
        "shrank": file_state.filter(size < next_byte).union(empty_files),
        "replaced": _find_mismatched_markers(file_state.filter(size >= next_byte)),
        "ambiguous": file_state.groupBy(*_FILE_KEY).count().filter(col("count") > 1),
    }
    return union_all(
        df.select(*_FILE_KEY, lit(reason).alias("problem"))
        for reason, df in conflicts_by_reason.items()
    )


def _find_mismatched_markers(file_state: DataFrame) -> DataFrame:
    """Return the first- and last-line markers that no longer match the file at their offsets."""
    markers = file_state.select(
        *_FILE_KEY, "uri", inline(array("first_line", "last_line"))
    )
    current_lines = _as_log_lines(tails.read_lines_in_spans(markers.drop("digest")))
    return markers.subtract(
        current_lines.select(
            *_FILE_KEY, "uri", "start_byte", "end_byte", _line_digest()
        )
    )


def _as_log_lines(raw_lines: DataFrame) -> DataFrame:
    return with_line_text(raw_lines.withColumn("run_id", col("file_run")))


def _line_digest() -> Column:
    return xxhash64("run_id", "line_text")


def _boundary_line_marker(
    agg_fn: Callable[..., Column], agg_by_fn: Callable[..., Column]
) -> Column:
    """Build a group's first- or last-line marker, using numeric aggregates to avoid a sort."""
    return struct(
        agg_fn("start_byte").alias("span_start"),
        agg_fn("end_byte").alias("span_end"),
        agg_by_fn(_line_digest(), "start_byte").alias("digest"),
    )


def _position_merge_aggregates() -> list[Column]:
    return [
        max_by("uri", "last_line.span_end").alias("uri"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.sum("stored_lines").alias("stored_lines"),
        F.sum("error_lines").alias("error_lines"),
        *latency_merge_aggregates(),
    ]
