"""Supervised-learning jobs on Spark: prepare tables and images, fit models, evaluate them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executors need only NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
