"""PySpark jobs for forecasting, classification, regression and recommendation on large tables."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
