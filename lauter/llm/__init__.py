"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame and returns it with result columns added. A result column overwrites an input
column of the same name; all other columns pass through unchanged. Empty input produces empty output.
Invalid UTF-8 never causes a failure: substring deduplication, mixing and sharding compare the raw
bytes, and the other operators decode invalid bytes as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
