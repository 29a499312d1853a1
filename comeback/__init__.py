"""Early-signal retention analysis on Apache Spark.

Predict whether each entity will be retained from its first few events in a timestamped activity log.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need NumPy, pandas
# and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
