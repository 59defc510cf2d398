"""Prepare text corpora for language model training: filter, deduplicate, scan, mix and pack.

See ``documents`` for the edge-case handling shared by all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
