"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator reads ``doc_id`` and ``text`` and ignores all other
columns, regardless of name. IDs must be integers; hash other types first, for example with
``xxhash64``. Null text is treated as empty, and text is never truncated. Each input row produces
one output row, even with duplicate rows or null or duplicate IDs, and empty input produces empty
output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
