"""Operators that turn a raw crawl into training data for language models. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need only NumPy, PyArrow and xxhash.
# A module referenced by task code is pickled in full, so import individual names from any module that depends on the
# rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
