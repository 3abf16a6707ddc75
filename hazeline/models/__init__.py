"""Regression models, tuning and diagnostics. A fitted model's ``transform`` adds a ``prediction`` column."""

import sys

from pyspark import cloudpickle

# Pickle the array helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
