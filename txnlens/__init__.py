"""Clean, enrich, profile and model card payments on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the NumPy helpers used in tasks are serialized with them.
# Executors then need NumPy, pandas and PyArrow, but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
