"""Operators that turn a table of raw documents into training data for language models.

Operators read only ``doc_id`` and ``text``, so extra input columns cannot collide with internal ones. Where an operator
accepts ``keep``, those columns or expressions are passed through to its output.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
