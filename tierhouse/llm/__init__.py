"""Operators that turn crawled pages and raw documents into training data for language models.

Operators select their input columns by name and ignore any extra columns, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
