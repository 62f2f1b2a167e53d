"""Screen stock-option trade ideas on Spark."""

import sys

from pyspark import cloudpickle

from strikesieve.settings import Screen
from strikesieve.sources.inputs import Inputs
from strikesieve.sources.warehouse import Warehouse

__all__ = ["Inputs", "Screen", "Warehouse"]

# Pickle the Python helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
