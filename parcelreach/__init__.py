"""Spark analysis of residential access to campuses by walking, driving and transit."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
