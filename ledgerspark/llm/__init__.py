"""Prepare text corpora for language model training: deduplication, scoring, mixing, formatting and packing.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
