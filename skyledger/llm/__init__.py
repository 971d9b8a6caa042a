"""Corpus preparation for language-model training, on Spark DataFrames.

Functions that run inside tasks are pickled by value, so executors need no
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
