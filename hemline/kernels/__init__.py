"""NumPy and Arrow kernels that process one batch or tile inside a Spark task.

The modules are pickled by value and shipped with each task, so executors do not need this package installed.
"""

from pyspark import cloudpickle

from hemline.kernels import associations, frequent, prototypes, vectors

for _module in (associations, frequent, prototypes, vectors):
    cloudpickle.register_pickle_by_value(_module)
