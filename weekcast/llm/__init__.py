"""Prepare text corpora for language model training: cleaning, deduplication, decontamination and packing."""

import sys

from pyspark import cloudpickle

# Pickle the numeric helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
