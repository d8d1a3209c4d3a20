"""Map-side deduplication for streams, which Spark does not provide natively."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch (10,000 rows of a task by default).

    Rows with a null in any key column are always kept.
    """
    keys = list(keys)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(batch, [(key, "ascending") for key in keys])
            columns = batch.select(keys).take(order).columns
            is_new_key = reduce(
                pc.or_, (pc.not_equal(column[1:], column[:-1]) for column in columns)
            )
            new_key_indices = order[1:].filter(
                pc.or_kleene(is_new_key, is_new_key.is_null())
            )
            yield batch.take(pa.concat_arrays([order[:1], new_key_indices]))

    return df.mapInArrow(deduplicate, df.schema)
