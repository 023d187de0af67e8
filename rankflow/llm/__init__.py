"""Preparation of text corpora for language-model training: scoring, filtering and packing.

All operators process texts without truncation and return no rows for empty input. Extra input
columns may have any name: operators that return the documents pass them through, unless an output
column of the same name overwrites them. Other operators ignore them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
