"""Training-data operators: cleaning, de-duplicating, scoring, searching and encoding text at corpus size."""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Spark's Python workers; sending them by
# value means that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
