"""Streaming retries for queue mails, with a dead-letter table for those that exhaust their attempts.

Two queries write tables partitioned by status. The intake query makes the first attempt for every
mail. The retry query reads the `status=retry` partitions of both tables, including its own, and
resends those mails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from lanemeter.functions.sending import DELIVERED, is_delivered, queue_form_body
from lanemeter.operators.frames import union_all
from lanemeter.session import new_scratch_path
from lanemeter.sinks.tables import Table
from lanemeter.sources.feeds import FILES_PER_BATCH, Feed, as_feed, file_stream_options
from lanemeter.sources.tables import table_path
from lanemeter.streaming.provider import Provider, as_provider
from lanemeter.streaming.runner import BatchHandler, StreamingJob
from lanemeter.streaming.state import computed_once, deduplicate_stream

RETRY, AWAITING_RETRY = "retry", "awaiting_retry"
RECOVERED = "recovered"
DEAD_LETTER = "dead_letter"

_STAGES = ("intake", "retries", "requeued")

# Each state transition appends a new row for the mail, and `moves` is that row's version number.
_MAIL_SCHEMA = """
    mail_id BIGINT, queue_name STRING, form_body STRING, moves BIGINT, attempts_used BIGINT,
    last_attempt_no BIGINT, last_outcome STRING, last_http_status INT"""


def retry_job(
    spark: SparkSession,
    records: str | Feed,
    provider: str | Provider,
    output: str,
    follow: bool = False,
    max_attempts: int = 3,
) -> StreamingJob:
    """Send queue mails, retry failures, and dead-letter a mail after `max_attempts` attempts.

    Without `follow`, this blocks until no mail is left to process. The result has one row for each
    mail whose first attempt failed.
    """
    sender = as_provider(provider)

    def make_handler(stage: str) -> BatchHandler:
        table = _get_stage_table(spark, output, stage)
        return computed_once(
            lambda batch, batch_id: table.append(
                _attempt_delivery(batch, sender, max_attempts), batch_id
            )
        )

    queue_mails = as_feed(records, "queue_mails").open(spark)
    deduplicated_mails = deduplicate_stream(queue_mails, ["mail_id"])
    retry_stream = (
        spark.readStream.schema(_MAIL_SCHEMA)
        .options(**file_stream_options(FILES_PER_BATCH))
        .parquet(f"{output}/mails/*/part=*/status={RETRY}")
    )
    job = StreamingJob(spark, output, follow, lambda: read_failed_mails(spark, output))
    job.for_each_batch(
        "intake", _init_retry_state(deduplicated_mails), make_handler("intake")
    )
    job.for_each_batch(
        "retries", retry_stream, make_handler("retries"), always_follow=True
    )
    if not follow:
        _drain(job)
    return job


def read_failed_mails(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest status of each mail whose first attempt failed."""
    status = when(col("status") == RETRY, AWAITING_RETRY).otherwise(col("status"))
    return (
        _read_latest_state(spark, output)
        .filter(col("attempts_used") > 0)
        .filter(col("status") != DELIVERED)
        .withColumn("status", status)
        .select(
            "mail_id",
            "queue_name",
            "attempts_used",
            "status",
            "last_outcome",
            "last_http_status",
        )
    )


def read_dead_letters(spark: SparkSession, output: str) -> DataFrame:
    """Return the dead-lettered mails, each with its request body."""
    return _read_history(spark, output).filter(col("status") == DEAD_LETTER)


def requeue_waiting_job(spark: SparkSession, output: str) -> DataFrame:
    """Requeue a retry job's mails that received no response, and return them."""
    awaiting_retry = _read_latest_state(spark, output).filter(
        col("status") == AWAITING_RETRY
    )
    requeued = awaiting_retry.withColumns(
        {"moves": col("moves") + 1, "status": lit(RETRY)}
    )
    return _get_stage_table(spark, output, "requeued").append(requeued)


def _drain(job: StreamingJob) -> None:
    """Wait for the intake query to terminate, process all pending retries, then stop the job."""
    intake_query, retry_query = job.queries
    try:
        intake_query.awaitTermination()
        # The first call may return based on a file listing from before the intake's last write.
        retry_query.processAllAvailable()
        retry_query.processAllAvailable()
    finally:
        job.stop()


def _get_stage_table(spark: SparkSession, output: str, stage: str) -> Table:
    return Table(
        spark, f"{output}/mails/{stage}", f"{_MAIL_SCHEMA}, status STRING", ["status"]
    )


def _read_history(spark: SparkSession, output: str) -> DataFrame:
    return union_all(_get_stage_table(spark, output, stage).read() for stage in _STAGES)


def _read_latest_state(spark: SparkSession, output: str) -> DataFrame:
    history = _read_history(spark, output)
    latest = max_by(struct(*history.columns), "moves")
    return history.groupBy("mail_id").agg(latest.alias("latest")).select("latest.*")


def _init_retry_state(mails: DataFrame) -> DataFrame:
    return mails.select(
        "mail_id",
        "queue_name",
        queue_form_body().alias("form_body"),
        lit(0).alias("moves"),
        lit(0).alias("attempts_used"),
        lit(None).cast("bigint").alias("last_attempt_no"),
        lit(None).cast("string").alias("last_outcome"),
        lit(None).cast("int").alias("last_http_status"),
    )


def _attempt_delivery(
    mails: DataFrame, provider: Provider, max_attempts: int
) -> DataFrame:
    has_response = col("attempt_no").isNotNull()
    attempts = col("attempts_used") + has_response.cast("int")
    status = (
        when(~has_response, AWAITING_RETRY)
        .when(is_delivered(), when(attempts == 1, DELIVERED).otherwise(RECOVERED))
        .when(attempts >= max_attempts, DEAD_LETTER)
        .otherwise(RETRY)
    )
    last_response = {
        f"last_{name}": when(has_response, col(name)).otherwise(col(f"last_{name}"))
        for name in ("attempt_no", "outcome", "http_status")
    }
    return provider.send_once(mails).withColumns(
        {
            "moves": col("moves") + 1,
            "attempts_used": attempts,
            "status": status,
            **last_response,
        }
    )


def stream_retry_dead_letters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed queue mails and dead-letter them after three attempts."""
    inputs = (table_path(data_dir, table) for table in ("queue_mails", "send_attempts"))
    return retry_job(spark, *inputs, new_scratch_path(spark, "retries")).wait()
