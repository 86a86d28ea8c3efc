"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless documented otherwise, operators read the
``doc_id`` and ``text`` columns and ignore all others, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
