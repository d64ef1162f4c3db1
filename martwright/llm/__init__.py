"""Operators that turn a raw text corpus into training data: filtering, deduplication, mixing and tokenising.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns are ignored, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
