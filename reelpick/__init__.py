"""Movie recommendation jobs on Spark: loading, statistics, similarity, latent factors and live recommendations."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
