"""Python kernels that run inside tasks, for the six operations that Spark SQL cannot express.

These are the ordered traversal of a block of rivers, well-known binary (WKB) decoding, map tile rendering and reading,
contraction of a graph partition, packing a batch of time steps into lists, and whole-file operations. Each kernel
processes a bounded amount of data, which Spark partitions and distributes.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
