"""Start, await and stop the queries of a streaming job."""

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanemeter import files
from lanemeter.session import configured, is_local_mode

BatchHandler = Callable[[DataFrame, int], object]

# State grows with the number of mails, so store it on disk. Session settings take precedence.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark disables AQE for stateful streams, but batch handlers run regular jobs that need it to
# handle skew. Micro-batches are cached too briefly to benefit from compression.
_MICRO_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_MIN_CLUSTER_PARTITIONS = 200
_POLLING_DELAY_KEY = "spark.sql.streaming.pollingDelay"
_POOL_PROPERTY = "spark.scheduler.pool"
_POLL_SECONDS = 0.05
_QUERY_START_LOCK = threading.Lock()


class BatchDeclined(Exception):
    """Raised when a batch starts while the job is stopping. The batch is replayed on restart."""


class StreamingJob:
    """Manage a job's streaming queries and provide access to their output.

    Each query has a name and checkpoints to `progress/<name>`, committing a batch only after its
    output is written. It runs in the fair scheduler pool of the same name, so lanes do not block
    each other. `on_graceful_stop` is called once all queries have stopped, unless one of them
    failed or was interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        follow: bool,
        result: Callable[[], DataFrame],
        on_graceful_stop: Callable[[], object] | None = None,
    ):
        self.result = result
        self.queries: list[StreamingQuery] = []
        self._spark = spark
        self._output = output
        self._follow = follow
        self._stopping = threading.Event()
        self._on_graceful_stop = on_graceful_stop

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        wait_ms: int = 10,
        always_follow: bool = False,
    ) -> "StreamingJob":
        """Start a query that passes each micro-batch's new or updated rows to `handler`.

        In follow mode, the query sleeps for `wait_ms` only when no new data is available.
        """
        may_be_replay = bool(files.matches(self._spark, self._progress(name)))

        def handle_unless_stopping(batch: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            if self._stopping.is_set():
                raise BatchDeclined(batch_id)
            if may_be_replay:
                # Spark commits a batch's state only if the batch is evaluated. After a restart, the
                # handler may find its output already written and never trigger an action.
                batch.count()
                may_be_replay = False
            with configured(batch.sparkSession, _MICRO_BATCH_CONF):
                handler(batch, batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(
            handle_unless_stopping
        )
        return self._start(
            name, _apply_trigger(writer, self._follow or always_follow), wait_ms
        )

    def to_parquet(self, name: str, stream: DataFrame, path: str) -> "StreamingJob":
        """Start a query that appends the stream's rows to a Parquet table, exactly once."""
        writer = stream.writeStream.format("parquet").option("path", path)
        return self._start(name, _apply_trigger(writer, self._follow))

    def every(
        self, name: str, interval_ms: int, action: Callable[[], object]
    ) -> "StreamingJob":
        """Start a query that calls `action` every `interval_ms` while the job is running."""

        def on_tick(batch: DataFrame, batch_id: int) -> None:
            if not self._stopping.is_set():
                action()

        ticks = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(on_tick)
        return self._start(
            name, writer.trigger(processingTime=f"{interval_ms} milliseconds")
        )

    def wait(self) -> DataFrame:
        """Block until the job terminates or a stop is requested, then return its result.

        If one query fails, the others are stopped and its error is raised.
        """
        try:
            while not self._stopping.is_set() and not all(
                [*map(_has_ended, self.queries)]
            ):
                continue
        finally:
            self.stop()
        for query in self.queries:
            _has_ended(query)
        return self.result()

    def request_stop(self) -> None:
        """Reject new batches and unblock `wait`. Safe to call from a signal handler."""
        self._stopping.set()

    def stop(self, grace_seconds: float = 15) -> None:
        """Stop after a grace period for in-flight batches. Interrupted ones replay on restart."""
        self.request_stop()
        deadline = time.monotonic() + grace_seconds
        for query in self.queries:
            while _is_processing_data(query) and time.monotonic() < deadline:
                time.sleep(_POLL_SECONDS)
            if _is_processing_data(query):
                self._on_graceful_stop = None
            query.stop()
        callback, self._on_graceful_stop = self._on_graceful_stop, None
        if callback and not any(
            _is_failure(query.exception()) for query in self.queries
        ):
            callback()

    def _progress(self, name: str) -> str:
        return f"{self._output}/progress/{name}"

    def _start(
        self, name: str, writer: DataStreamWriter, wait_ms: int = 10
    ) -> "StreamingJob":
        try:
            with _QUERY_START_LOCK, _override_start_conf(self._spark, name, wait_ms):
                self.queries.append(
                    writer.start(checkpointLocation=self._progress(name))
                )
        except Exception:
            self._on_graceful_stop = None
            self.stop()
            raise
        return self


def _apply_trigger(writer: DataStreamWriter, follow: bool) -> DataStreamWriter:
    return writer if follow else writer.trigger(availableNow=True)


def _has_ended(query: StreamingQuery) -> bool:
    """Return whether the query terminates within one poll interval, raising if it failed."""
    try:
        return query.awaitTermination(_POLL_SECONDS)
    except StreamingQueryException as error:
        if _is_failure(error):
            raise
        return True


def _is_failure(error: StreamingQueryException | None) -> bool:
    # The JVM reports handler exceptions only as text, so match on the class name.
    return error is not None and f"{__name__}.{BatchDeclined.__name__}" not in str(
        error
    )


def _is_processing_data(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]


@contextmanager
def _override_start_conf(
    spark: SparkSession, pool: str, wait_ms: int
) -> Iterator[None]:
    """Apply the settings a query copies at startup, then restore the session's previous values."""
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(_POOL_PROPERTY)
    defaults = {
        **_ROCKSDB_STATE_CONF,
        "spark.sql.shuffle.partitions": _get_state_partition_count(spark),
    }
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    sc.setLocalProperty(_POOL_PROPERTY, pool)
    try:
        with configured(spark, {**unset, _POLLING_DELAY_KEY: f"{wait_ms}ms"}):
            yield
    finally:
        sc.setLocalProperty(_POOL_PROPERTY, previous_pool)


def _get_state_partition_count(spark: SparkSession) -> int:
    """Use one state partition per core, since every batch commits every partition.

    A minimum applies on a cluster, which may scale out later.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
