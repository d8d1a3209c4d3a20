"""Resolve pointer chains to their terminal nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from lanemeter.session import checkpointed

_MAX_DOUBLINGS = 48


def resolve_chain_ends(
    links: DataFrame, keys: Sequence[str], node_col: str, successor_col: str
) -> DataFrame:
    """Add `end`, the terminal node of each node's chain, and `steps`, the number of hops to it.

    A node is terminal if its successor is null. Uses pointer jumping: each iteration replaces a
    node's pointer with its target's pointer, so a chain of length n takes about log2(n) joins.
    """
    is_terminal = col(successor_col).isNull()
    state = checkpointed(
        links.withColumns(
            {
                "end": coalesce(successor_col, node_col),
                "steps": (~is_terminal).cast("bigint"),
                "_done": is_terminal,
            }
        )
    )
    for _ in range(_MAX_DOUBLINGS):
        unresolved = state.filter(~col("_done"))
        if unresolved.isEmpty():
            return state.drop("_done")
        next_hops = state.select(
            *keys,
            col(node_col).alias("end"),
            struct("end", "steps", "_done").alias("_onward")
        )
        advanced = unresolved.join(next_hops, [*keys, "end"]).withColumns(
            {
                "end": col("_onward.end"),
                "steps": col("steps") + col("_onward.steps"),
                "_done": col("_onward._done"),
            }
        )
        state = checkpointed(
            state.filter("_done").unionByName(advanced.drop("_onward"))
        )
    raise ValueError("The links contain a cycle.")
