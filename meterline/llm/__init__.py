"""Preparing text and vectors for language-model training: sharding, scoring, deduplication, search and mixing.

Functions of this package travel to Spark's tasks by value, so executors need no installed
copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
