"""Text preparation for language model training: extraction, cleaning, deduplication, mixing and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, a null id is a valid id, texts are never truncated, extra columns have no effect
regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
