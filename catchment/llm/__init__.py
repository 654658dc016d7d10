"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns; some also read ``lang`` or ``source``.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
