"""Statistical models and iterative algorithms for returns and window metrics."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its UDFs are shipped with the tasks. Executors need NumPy, pandas and PyArrow,
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
