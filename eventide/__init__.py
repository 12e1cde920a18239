"""eventide: event analytics on Spark SQL and Structured Streaming.

Operators are plain functions that take and return DataFrames.  Keys, order
columns, thresholds and durations are parameters.  Ordered operators (running
aggregates, previous/next row, global watermarks) are built on a two-level
prefix scan that splits every key into ranges of its order column, so a key
holding a large share of the rows is still spread over many tasks.
"""

import sys

# Functions and classes of this package that run on executors (pandas
# functions, data sources, writers) are shipped by value, so executors do not
# need the package installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass
