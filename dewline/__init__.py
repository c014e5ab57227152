"""Analytics for climate sensor telemetry on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy and Arrow helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
