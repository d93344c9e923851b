"""Streaming and batch price-tick analytics on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side functions by value, so this package does not need to be installed
# on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
