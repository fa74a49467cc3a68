"""Text preparation for language model training: profiling, filtering, deduplication, formatting, packing, archiving.

Unless documented otherwise, an operator takes a ``docs`` DataFrame with an integer ``doc_id`` and a string ``text``,
and ignores other columns. Null text is treated as empty, and empty input produces empty output. A document is
identified by both its ID and its content, so rows with a null or duplicate ID are still evaluated individually.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
