"""Exact distributed algorithms that stay parallel under heavy key skew.

Each replaces a Spark construct that would put a whole group into one task: a join on a hot key,
``percentile``, ``row_number`` or ``lag`` over a huge partition, or a self-join within a group.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
