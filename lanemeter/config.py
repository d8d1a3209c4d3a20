"""Default lane settings, which can be overridden per job."""

from dataclasses import dataclass

from lanemeter.functions.lanes import DESTINATION_SUFFIX, HIGH, LOW, OTHER

POLLS_PER_MICRO_BATCH = 1000


@dataclass(frozen=True)
class TopicLane:
    """Topic lane settings: consumer count, batch size per poll, and wait time on an empty topic."""

    consumers: int
    batch: int
    wait_ms: int

    @classmethod
    def parse(cls, text: str) -> "TopicLane":
        """Parse a `consumers/batch/wait_ms` string such as `6/50/5`."""
        return cls(*map(int, text.split("/")))

    @property
    def records_per_batch(self) -> int:
        """Micro-batch size, covering many polls per consumer to amortize startup overhead."""
        return self.consumers * self.batch * POLLS_PER_MICRO_BATCH


@dataclass(frozen=True)
class QueueLane:
    """Queue lane settings: the queue to consume and the concurrency range reported in the log."""

    queue_name: str
    concurrency: str

    @classmethod
    def parse(cls, text: str) -> "QueueLane":
        """The settings in a text such as `high-priority-mails/5-10`."""
        return cls(*text.rsplit("/", 1))


TOPIC_LANES = {
    HIGH: TopicLane(consumers=6, batch=50, wait_ms=5),
    LOW: TopicLane(consumers=1, batch=200, wait_ms=10_000),
    OTHER: TopicLane(consumers=1, batch=200, wait_ms=10_000),
}
QUEUE_LANES = {
    HIGH: QueueLane(HIGH + DESTINATION_SUFFIX, concurrency="5-10"),
    LOW: QueueLane(LOW + DESTINATION_SUFFIX, concurrency="1-2"),
}
