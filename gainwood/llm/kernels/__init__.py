"""NumPy and Arrow kernels that the corpus operators run on batches of texts inside Spark tasks."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with the tasks, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
