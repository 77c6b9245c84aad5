"""Operators that turn a raw text corpus into training data for language models.

Nothing else in Tickloom imports this package. Its functions are pickled by value, so executors
need its dependencies installed, but not Tickloom itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
