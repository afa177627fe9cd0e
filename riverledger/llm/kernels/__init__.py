"""Python kernels that run inside Spark tasks. Each processes a few texts or one tile; Spark partitions the work."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
