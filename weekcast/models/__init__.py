"""Training, evaluation, persistence and scoring of demand models."""

import sys

from pyspark import cloudpickle

# Pickle the numeric helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
