"""NumPy and Arrow kernels for ``mapInArrow``, the only Python code that runs on executors.

They perform map-side aggregation where SQL cannot, or where it would first explode each row by tree,
attribute or word, which benchmarked several times slower. Spark partitions the input to these
kernels, then shuffles and merges their output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with the tasks, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
