"""Operators that turn a raw corpus into training data: cleaning, deduplication, scanning, mixing and packing."""

from pyspark import cloudpickle

import footfall

# Pickle the library's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(footfall)
