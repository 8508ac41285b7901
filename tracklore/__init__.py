"""Clean, join and analyse a music catalog, award nominations and artist profiles on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that the few Python functions that run in tasks are shipped
# with the job and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
