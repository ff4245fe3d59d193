"""Sales models for revenue forecasting, customer segmentation and anomaly detection."""

import sys

from pyspark import cloudpickle

# Pickle this package's few NumPy functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
