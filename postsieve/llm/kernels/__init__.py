"""NumPy and Arrow kernels that run inside Spark tasks, each on a bounded subset of the rows.

They are pickled by value with the tasks that call them, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
