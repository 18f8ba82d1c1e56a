"""Rating analytics on Spark: load, profile, split, model and score user-movie ratings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few NumPy functions used in tasks are serialized with them, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
