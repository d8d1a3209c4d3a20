"""Append-only UTF-8 text logs, written in batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanemeter.sinks.tables import PartStore
from lanemeter.sources.logs import tagged_line


def append_log(
    lines: DataFrame,
    path: str,
    batch: int | None = None,
    tag_runs: bool = False,
    partition_by: Sequence[str] = (),
) -> str:
    """Append the `line_text` column to the log at `path` and return the batch's directory.

    Args:
        batch: The batch number, defaulting to the next one. Writing an existing batch is a no-op.
        tag_runs: Prefix each line with its `run_id`, so that `read_log` can distinguish runs
            that share a file.
        partition_by: Columns to partition the output by.
    """
    text = tagged_line() if tag_runs else lines["line_text"]
    writer = lines.select(text, *partition_by).write.partitionBy(list(partition_by))
    store = PartStore(lines.sparkSession, path)
    return store.folder(store.write(batch, writer.text))
