"""NumPy and Arrow kernels that process one chunk, bucket or shard inside a Spark task.

They are pickled by value with the task that uses them, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
