"""Spark jobs that build maps and alarms from mobile radiation detector readings."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
