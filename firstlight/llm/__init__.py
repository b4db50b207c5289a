"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` columns and handle edge cases consistently:

* Null text is treated as empty. A null ``doc_id`` is passed through like any other.
* Each input row produces one output row, including duplicates. Empty input produces empty output.
* Texts are never truncated, regardless of length.
* Other columns are ignored, regardless of name. Operators that filter or rewrite documents
  pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
