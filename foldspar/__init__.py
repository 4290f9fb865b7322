"""Feature engineering, statistics and out-of-fold validation for tabular data on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few numpy helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
