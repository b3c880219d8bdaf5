"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Row-wise operators add their output
columns to the input, replacing any with the same names. Other operators read only the columns
they specify. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
