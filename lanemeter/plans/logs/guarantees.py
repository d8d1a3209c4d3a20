"""At-least-once delivery checks and duplicate delivery detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from lanemeter.functions.numbers import clip_at_zero
from lanemeter.functions.text import trimmed
from lanemeter.operators.frames import union_all
from lanemeter.parsing import consumer_log
from lanemeter.parsing.mails import distinct_valid_mails
from lanemeter.sources.deliveries import read_topic_deliveries
from lanemeter.sources.tables import read_tables

# Logs have no mail id, so this composite key identifies a mail.
MAIL_JOIN_KEYS = ("run_id", "topic", "recipient", "created_ms")


def mails_with_join_keys(records: DataFrame, with_copies: bool = False) -> DataFrame:
    """Return each valid mail's id and its `MAIL_JOIN_KEYS` as they would appear in the log."""
    trimmed_cols = (trimmed(name).alias(name) for name in ("topic", "recipient"))
    return distinct_valid_mails(
        records, "run_id", *trimmed_cols, "created_ms", with_copies=with_copies
    )


def find_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Find mails with multiple delivery lines. One send time means only the line was duplicated.

    Grouping sets count lines by (mail, send time) and (mail, consumer) in a single aggregation,
    which is then rolled up per mail.
    """
    time_keys, consumer_keys = (
        [*MAIL_JOIN_KEYS, name] for name in ("sent_ms", "consumer")
    )
    return (
        deliveries.groupingSets([time_keys, consumer_keys], *time_keys, "consumer")
        .agg(count("*").alias("lines"))
        .groupBy(*MAIL_JOIN_KEYS)
        .agg(
            F.sum(when(col("sent_ms").isNotNull(), col("lines"))).alias("copies"),
            count("sent_ms").alias("send_times"),
            F.min("sent_ms").alias("first_sent_ms"),
            F.max("sent_ms").alias("last_sent_ms"),
            count("consumer").alias("consumers"),
        )
        .filter(col("copies") > 1)
    )


def reconcile_deliveries(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile published mails with logged deliveries for runs present in both inputs.

    The inputs are unioned and counted together to avoid join fan-out on duplicate keys.
    """
    deliveries = consumer_log.deliveries(lines).select(*MAIL_JOIN_KEYS, "sent_ms")
    counts_by_key = (
        union_all([mails_with_join_keys(records), deliveries])
        .groupBy(*MAIL_JOIN_KEYS)
        .agg(count("mail_id").alias("published"), count("sent_ms").alias("logged"))
    )
    published = col("published")
    logged = col("logged")
    extra_deliveries = clip_at_zero(logged - published)
    per_topic = counts_by_key.groupBy("run_id", "topic").agg(
        F.sum(published).alias("published"),
        F.sum(logged).alias("logged"),
        F.sum(least(published, logged)).alias("matched"),
        F.sum(clip_at_zero(published - logged)).alias("missing"),
        F.sum(when(published > 0, extra_deliveries).otherwise(0)).alias("resent"),
        F.sum(when(published == 0, extra_deliveries).otherwise(0)).alias("unexpected"),
    )
    common_runs = (
        records.select("run_id")
        .distinct()
        .join(lines.select("run_id").distinct(), "run_id")
    )
    return per_topic.join(common_runs, "run_id")


def duplicate_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mails that were delivered more than once."""
    return find_duplicate_deliveries(read_topic_deliveries(spark, data_dir))


def delivery_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at-least-once delivery by matching published mails with logged deliveries."""
    return reconcile_deliveries(
        *read_tables(spark, data_dir, "topic_mails", "consumer_log")
    )
