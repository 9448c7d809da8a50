"""Spark jobs for audio feature extraction, clustering and music recommendations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so they are serialized with each task. Executors then
# need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
