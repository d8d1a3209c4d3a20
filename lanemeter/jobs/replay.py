"""Replay topic mails, since topic consumers skip failed sends and may stop permanently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from lanemeter.functions.sending import is_delivered
from lanemeter.operators.copies import deduplicate_within_batches
from lanemeter.operators.joins import broadcast_if_small, join_totals
from lanemeter.parsing import consumer_log
from lanemeter.parsing.mails import deduplicate_attempts, deduplicate_mails
from lanemeter.plans.logs.guarantees import MAIL_JOIN_KEYS, mails_with_join_keys
from lanemeter.session import staged, new_scratch_path
from lanemeter.sinks.topics import publish_new_mails
from lanemeter.sources.logs import read_log
from lanemeter.sources.tables import read_with_schema, table_path

UNCONFIRMED = "unconfirmed"


def find_unconfirmed_mails(
    records: DataFrame, attempts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the records of valid mails with no delivery confirmed by an attempt or a log line.

    Adds the attempt count as `attempts`, and the last attempt's outcome and status as `reason` and
    `last_http_status`. Only the payloads of unconfirmed mails are shuffled.
    """
    last_attempt = F.max(struct("attempt_no", "outcome", "http_status"))
    attempt_stats = (
        deduplicate_attempts(attempts, "outcome", "http_status")
        .groupBy("mail_id")
        .agg(
            count("*").alias("tries"),
            F.max(is_delivered()).alias("done"),
            last_attempt.alias("last"),
        )
    )
    mails = join_totals(
        mails_with_join_keys(records, with_copies=True),
        attempt_stats,
        ["mail_id"],
        "left",
    )
    # Deduplicate deliveries on the map side only. Both sides then read directly from the join's
    # own shuffles, which lets adaptive query execution split partitions with a skewed join key.
    delivered_keys = deduplicate_within_batches(
        consumer_log.deliveries(lines).select(*MAIL_JOIN_KEYS), MAIL_JOIN_KEYS
    )
    unconfirmed = mails.filter("done IS NOT TRUE").join(
        delivered_keys, list(MAIL_JOIN_KEYS), "left_anti"
    )
    statuses = staged(
        unconfirmed.select(
            "mail_id",
            zeroifnull("tries").alias("attempts"),
            coalesce("last.outcome", lit(UNCONFIRMED)).alias("reason"),
            col("last.http_status").alias("last_http_status"),
        )
    )
    unique_statuses = staged(
        deduplicate_mails(statuses, "attempts", "reason", "last_http_status")
    )
    return records.join(broadcast_if_small(unique_statuses), "mail_id").distinct()


def topic_replay_job(
    spark: SparkSession,
    records: str,
    attempts: str,
    log: str,
    destination: str,
    run_id: int = 0,
) -> DataFrame:
    """Republish and return the valid topic mails that have no confirmed delivery.

    Records are written unchanged to one subdirectory per topic under `destination`, which a new
    topic consumer can use as its input. Mails already there are skipped, so a replay is safe to
    rerun or interrupt. `run_id` is the default run for untagged log lines.
    """
    mails = staged(
        find_unconfirmed_mails(
            read_with_schema(spark, records, "topic_mails"),
            read_with_schema(spark, attempts, "send_attempts"),
            read_log(spark, log, run_id, numbered=False),
        )
    )
    publish_new_mails(mails, destination, "topic")
    return mails.drop("partition_no", "offset_no", "published_at")


def topic_replay_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the topic mails that have no confirmed delivery."""
    input_paths = (
        table_path(data_dir, table)
        for table in ("topic_mails", "send_attempts", "consumer_log")
    )
    return topic_replay_job(spark, *input_paths, new_scratch_path(spark, "replay"))
