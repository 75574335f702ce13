"""Executor-side kernels that operate on Arrow and numpy arrays of bounded size.

This package is pickled by value with each job, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
