"""Operators that turn a corpus of documents into training data for language models.

Each module defines DataFrame operators and the jobs that apply them to the tables in a data
directory. Documents have an integer ``doc_id`` column and a ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors only need third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
