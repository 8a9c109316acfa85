"""General-purpose DataFrame operators that are robust to data skew."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so that executors do not need halfstar installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
