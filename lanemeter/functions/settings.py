"""Column expressions for the five topic lane settings and the queue concurrency range."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, struct, when

from lanemeter.functions.text import SPACE, first_match

SETTING_COLUMNS = (
    "partition_count",
    "consumer_count",
    "thread_count",
    "batch_size",
    "poll_ms",
)

# Placeholder for a lane with no logged concurrency setting.
UNKNOWN = "Unknown"

# Concurrent requests per host: safe budget, warning threshold and system limit.
SOCKET_BUDGET = 800
SOCKET_WARNING = 1000
SOCKET_LIMIT = 1024


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def all_positive(*columns: str) -> Column:
    """Return whether all of the columns are positive; false if any is null."""
    return coalesce(reduce(and_, (col(name) > 0 for name in columns)), lit(False))


def format_settings() -> Column:
    """Format the five settings as a string such as `4/4/2/25/20`; null if any is missing."""
    return when(all_not_null(*SETTING_COLUMNS), concat_ws("/", *SETTING_COLUMNS))


def setting_entries() -> Column:
    """Build an array with one `(setting, value, others)` struct for each of the five settings.

    Two configurations differ in exactly one setting if they share an entry's `setting` and
    `others` but not its `value`, so they can be matched by grouping instead of pairwise comparison.
    """
    entries = [
        struct(
            lit(name).alias("setting"),
            col(name).alias("value"),
            concat_ws(
                "/", *(other for other in SETTING_COLUMNS if other != name)
            ).alias("others"),
        )
        for name in SETTING_COLUMNS
    ]
    return array(*entries)


def lane_sockets() -> Column:
    """Return a lane's maximum concurrent requests. Each consumer sends a full batch at once."""
    return col("consumer_count").cast("bigint") * col("batch_size")


def lower_bound(concurrency: Column | str) -> Column:
    """Parse the lower bound of a range such as `5-10`; null if it is not numeric."""
    return first_match(concurrency, r"\A(\d{1,9})(?:-|\z)", 1).cast("int")


def upper_bound(concurrency: Column | str) -> Column:
    """Parse the upper bound of a range such as `5-10`; null if it is missing or not numeric."""
    return first_match(concurrency, r"\A[^-]*-(\d{1,9})(?:-|\z)", 1).cast("int")


def parse_quantity(text: Column | str, unit: str) -> Column:
    """Parse an integer with an optional unit, such as `15 sec` or `31%`; null for other units."""
    pattern = rf"(?i)\A{SPACE}*+(\d{{1,9}}){SPACE}*+(?:\Q{unit}\E)?{SPACE}*+\z"
    return first_match(text, pattern, 1).cast("int")
