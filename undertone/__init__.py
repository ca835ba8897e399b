"""Latent semantic analysis of reader comments on Spark: clean, factorize, search and classify."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used by tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
