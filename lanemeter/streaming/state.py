"""Helpers for stateful streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanemeter.operators.copies import deduplicate_within_batches
from lanemeter.streaming.runner import BatchHandler


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the stream by `keys`, regardless of how late duplicates arrive.

    The stateful operator shuffles all rows for a key to one task, so each micro-batch is
    deduplicated first to limit skew.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def computed_once(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache its batch, so that multiple reads update the state only once."""

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(_truncate_plan_at_cache(batch), batch_id)
        finally:
            batch.unpersist()

    return wrapper


def _truncate_plan_at_cache(batch: DataFrame) -> DataFrame:
    """Truncate a persisted batch's plan at the cached relation, preserving its partitioning.

    When a query references a partitioned batch several times, as in a self-join or union, Spark
    uses the cache only for the first reference. The others would rerun the stateful operator.
    """
    spark = batch.sparkSession
    plan = batch._jdf.queryExecution().withCachedData()
    if plan.outputOrdering().nonEmpty():
        # Reusing a sorted cache fails because its ordering refers to the first reference's columns.
        return batch
    cached_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        spark._jsparkSession, plan
    )
    return DataFrame(cached_jdf, spark)
