"""Partition ownership over time and pauses in sending during consumer handovers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, lit, struct, when

from lanemeter.functions.numbers import integer_divide
from lanemeter.operators.running import (
    BLOCK_BITS,
    max_of,
    with_running_aggregates,
    sum_of,
)
from lanemeter.parsing.mails import deduplicate_attempts, join_mail_columns
from lanemeter.plans.mails.partitions import PARTITION_KEYS
from lanemeter.session import staged
from lanemeter.sources.tables import read_tables

_SEND_ORDER = ["started_ms", "offset_no", "mail_id", "attempt_no"]
_SEGMENT_ORDER = ["start_ms", "stretch_no"]


def partition_handovers(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row per session: consecutive attempts by the same consumer on a partition.

    A returning consumer starts a new session. `pause_ms` is the gap since the previous session
    ended; it is negative if the two overlap and null for a partition's first session.
    """
    unique_attempts = deduplicate_attempts(
        attempts, "consumer_no", "started_ms", "finished_ms"
    )
    segments = staged(
        _build_segments(
            join_mail_columns(unique_attempts, records, *PARTITION_KEYS, "offset_no")
        )
    )

    running_aggs = {"before": max_of(struct(*_SEGMENT_ORDER, "consumer_no"))}
    with_previous = with_running_aggregates(
        segments, PARTITION_KEYS, _SEGMENT_ORDER, running_aggs, exclusive=True
    )
    is_new_session = ~col("consumer_no").eqNullSafe(col("before.consumer_no"))
    flagged = with_previous.withColumn("opens", is_new_session.cast("int")).drop(
        "before"
    )
    numbered = with_running_aggregates(
        flagged, PARTITION_KEYS, _SEGMENT_ORDER, {"spell_no": sum_of("opens")}
    )
    return _merge_segments(numbered)


def _build_segments(attempts: DataFrame) -> DataFrame:
    """Sessionize attempts within short time blocks so no task processes a whole topic partition."""
    block_keys = [*PARTITION_KEYS, "block"]
    block_window = Window.partitionBy(*block_keys).orderBy(*_SEND_ORDER)
    consumer_changed = ~col("consumer_no").eqNullSafe(
        lag("consumer_no").over(block_window)
    )
    return (
        attempts.withColumn("block", integer_divide("started_ms", 2**BLOCK_BITS))
        .withColumn("changes", consumer_changed.cast("int"))
        .withColumn("stretch_no", F.sum("changes").over(block_window))
        .groupBy(*block_keys, "stretch_no", "consumer_no")
        .agg(
            count("*").alias("attempts"),
            F.min("started_ms").alias("start_ms"),
            F.max("finished_ms").alias("end_ms"),
        )
        .drop("block")
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Aggregate segments by session, copying end times to the next session to avoid a self-join."""
    is_current_session = col("ahead") == 0
    exploded = segments.withColumn("ahead", explode(lit([0, 1]))).select(
        *PARTITION_KEYS,
        (col("spell_no") + col("ahead")).alias("spell_no"),
        when(
            is_current_session, struct("consumer_no", "attempts", "start_ms", "end_ms")
        ).alias("own"),
        when(~is_current_session, col("end_ms")).alias("earlier_end_ms"),
    )
    sessions = exploded.groupBy(*PARTITION_KEYS, "spell_no").agg(
        F.max("own.consumer_no").alias("consumer_no"),
        F.sum("own.attempts").alias("attempts"),
        F.min("own.start_ms").alias("start_ms"),
        F.max("own.end_ms").alias("end_ms"),
        (F.min("own.start_ms") - F.max("earlier_end_ms")).alias("pause_ms"),
    )
    return sessions.filter(col("attempts").isNotNull())


def partition_handovers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace which consumer served each partition over time, and the pause at each handover."""
    return partition_handovers(
        *read_tables(spark, data_dir, "topic_mails", "send_attempts")
    )
