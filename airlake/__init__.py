"""Collect, clean, store and analyse air-quality readings with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python functions that run in tasks by value, so executors do not need airlake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
