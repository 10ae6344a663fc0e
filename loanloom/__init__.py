"""Loanloom: prepare, model, score and monitor a lending portfolio on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
