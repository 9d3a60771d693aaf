"""Corpus operators. Their Python functions travel to the workers by value, so executors don't need this package."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
