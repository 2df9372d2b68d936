"""Operators that prepare a text corpus for training language models.

All operators treat null text as empty and never split or truncate their input texts. Unused columns
pass through, and output columns overwrite existing columns of the same name. An empty input
produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
