"""General-purpose DataFrame operators that are robust to data skew.

Some run NumPy on the executors. Their code is pickled by value, so executors do not need
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
