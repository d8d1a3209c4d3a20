"""Operators that turn a crawled corpus into training data for language models.

All operators handle edge cases the same way:

- `doc_id` identifies a document. Rows with a null `doc_id` are dropped.
- Rows are deduplicated by `doc_id`, keeping the row whose text sorts first, with nulls ordered
  last.
- Null text is treated as an empty string, and long texts are never truncated.
- Extra columns never affect a result. Operators that return documents pass them through, except
  that a column added by the operator overwrites an input column of the same name.

Task code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
