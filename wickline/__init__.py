"""Technical indicators and market analytics for price bars, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few Python functions that run on executors are serialized with the task,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
